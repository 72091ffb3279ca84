"""Shared DuckDB SQL builders for the reference queries.

The SQL favors simplicity, using global windows and correlated subqueries, and shares no logic
with the Spark jobs it validates.
"""

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, StringType

from martwright.marketplace import MARKETPLACE
from martwright.model import TableSpec
from martwright.queries.inputs import GO_LIVE
from martwright.queries.summaries import ID_COLUMNS

BEFORE_GO_LIVE = f"export_date < DATE '{GO_LIVE}'"
SINCE_GO_LIVE = f"export_date >= DATE '{GO_LIVE}'"


def squeezed(expr: str) -> str:
    return rf"trim(regexp_replace(lower({expr}), '[\s\p{{Z}}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')"


def cleaned(expr: str) -> str:
    """Build SQL to normalize text. Valid for Latin, Greek and Cyrillic without ligatures or a final capital sigma."""
    tokens = rf"regexp_extract_all({squeezed(expr)}, '[\p{{Ll}}\p{{Lu}}\p{{Lt}}]+|[^\p{{Ll}}\p{{Lu}}\p{{Lt}}]+')"
    capitalized_initial = "CASE run[1] WHEN 'ß' THEN 'Ss' ELSE upper(run[1]) END"
    return f"array_to_string(list_transform({tokens}, lambda run: {capitalized_initial} || run[2:]), '')"


def parse_timestamp_sql(expr: str) -> str:
    matches_format = rf"regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d?')"
    in_range = f"{expr} NOT LIKE '%/0000 %' AND {expr} NOT LIKE '% 24:%'"
    return f"(CASE WHEN {matches_format} AND {in_range} THEN try_strptime({expr}, '%m/%d/%Y %H:%M') END)"


def any_invalid_timestamp(columns: Iterable[str]) -> str:
    return (
        "("
        + " OR ".join(
            f"{name} IS NOT NULL AND {parse_timestamp_sql(name)} IS NULL"
            for name in columns
        )
        + ")"
    )


def complete(columns: Iterable[str]) -> str:
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns) + ")"


def cents(amount: str) -> str:
    return f"(CASE WHEN isfinite({amount}) THEN round({amount} * 100)::BIGINT END)"


def sum_or_zero(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::BIGINT"


def listed(items: Iterable[str]) -> str:
    return ", ".join(items)


def same(left: str, right: str, columns: Iterable[str]) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def first(
    table: str, keys: Iterable[str], where: str = "true", order: str = "row_no"
) -> str:
    """Build a subquery that selects the first row per key."""
    row_number = f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY {order})"
    return f"(SELECT * FROM {table} WHERE {where} QUALIFY {row_number} = 1)"


def nan_to_null(spec: TableSpec) -> str:
    """Build a subquery that reads a raw table and replaces NaN with null."""
    exprs = [
        (
            f"CASE WHEN NOT isnan({field.name}) THEN {field.name} END AS {field.name}"
            if field.dataType == DoubleType()
            else field.name
        )
        for field in spec.schema
    ]
    return f"(SELECT row_no, export_date, {listed(exprs)} FROM raw_{spec.name})"


def text_columns(spec: TableSpec) -> list[str]:
    return [field.name for field in spec.schema if field.dataType == StringType()]


def key_maps(
    suffix: str = "map", where: str = "true", order: str = "min(row_no)"
) -> str:
    """Build the key map CTEs, named `<id column>_<suffix>`."""
    return listed(
        f"""{spec.own_id}_{suffix} AS (
            SELECT row_number() OVER (ORDER BY {order}) - 1 AS surrogate_id, {spec.own_id} AS hashed_id
            FROM raw_{spec.name} WHERE {where} GROUP BY {spec.own_id})"""
        for spec in MARKETPLACE
        if spec.own_id
    )


def filled(spec: TableSpec, where: str = "true", voted: bool = True) -> str:
    """Build a subquery that deduplicates, fills defaults and adds a `<column>_is_time` flag per string column."""
    exprs = [
        (
            f"coalesce({name}, {spec.defaults[name]!r}) AS {name}"
            if name in spec.defaults
            else name
        )
        for name in spec.schema.names
    ]
    for name in text_columns(spec):
        is_time = (
            f"2 * count({parse_timestamp_sql(name)}) OVER () >= count(*) OVER ()"
            if voted
            else name in spec.time_columns
        )
        exprs.append(f"{is_time} AS {name}_is_time")
    deduplicated = first(nan_to_null(spec), spec.dedup_key or spec.schema.names, where)
    return f"(SELECT row_no, {listed(exprs)} FROM {deduplicated})"


def conformed(
    spec: TableSpec, where: str = "true", voted: bool = False, maps: str = "map"
) -> str:
    """Build a subquery for a conformed table. Requires the key map CTEs.

    If `voted` is true, timestamp columns are inferred from the data and returned as strings.
    """
    exprs = {name: name for name in spec.schema.names}
    for name in text_columns(spec):
        if voted:
            exprs[name] = (
                f"CASE WHEN {name}_is_time THEN {parse_timestamp_sql(name)}::VARCHAR ELSE {cleaned(name)} END"
            )
        else:
            exprs[name] = (
                parse_timestamp_sql(name)
                if name in spec.time_columns
                else cleaned(name)
            )
    exprs |= {name: f"{name}_map.surrogate_id" for name in spec.id_columns}
    lookup_joins = " ".join(
        f"LEFT JOIN {name}_{maps} {name}_map ON {name} IS NOT DISTINCT FROM {name}_map.hashed_id"
        for name in spec.id_columns
    )
    select_list = listed(f"{expr} AS {name}" for name, expr in exprs.items())
    subquery = f"(SELECT row_no, {select_list} FROM {filled(spec, where, voted)} {lookup_joins})"
    return first(subquery, spec.dedup_key or exprs, complete(exprs))


def build_conformed_ctes(voted: bool) -> str:
    """Build CTEs for the key maps and the conformed tables, naming each table after its source."""
    return listed(
        [
            key_maps(),
            *[f"{spec.name} AS {conformed(spec, voted=voted)}" for spec in MARKETPLACE],
        ]
    )


def ids(spec: TableSpec) -> str:
    return listed(
        name if name in spec.id_columns else f"NULL::BIGINT AS {name}"
        for name in ID_COLUMNS
    )
