"""DuckDB SQL equivalents of the queries in `warehouse`, for loads that read tables rather than files."""

from martwright.marketplace import MARKETPLACE
from martwright.model import TableSpec
from martwright.queries.common_sql import (
    BEFORE_GO_LIVE,
    SINCE_GO_LIVE,
    conformed,
    ids,
    key_maps,
    listed,
    sum_or_zero,
    union,
)

_WITH_MAPS = f"""
WITH {key_maps("first_map", BEFORE_GO_LIVE)},
{key_maps(order=f"min(row_no) FILTER ({BEFORE_GO_LIVE}) NULLS LAST, min(row_no)")}
"""


def _build_two_run_query(
    spec: TableSpec, second_run_filter: str, preferred_run: int
) -> str:
    """Build SQL that merges a table's rows from two runs, keeping `preferred_run` for load keys present in both."""
    return f"""(
    SELECT '{spec.name}' AS source_name, row_no, run_no, {ids(spec)} FROM (
        SELECT *, 1 AS run_no FROM {conformed(spec, BEFORE_GO_LIVE, maps="first_map")}
        UNION ALL
        SELECT *, 2 AS run_no FROM {conformed(spec, second_run_filter)})
    QUALIFY rank() OVER (PARTITION BY {listed(spec.load_key)} ORDER BY run_no <> {preferred_run}) = 1)"""


def _build_changes_query(spec: TableSpec) -> str:
    """Build SQL that diffs a table's incremental and initial rows by comparing sorted row lists per load key."""
    compared_cols = listed(
        name for name in spec.schema.names if name not in spec.withheld
    )
    grouped_select = f"SELECT {listed(spec.load_key)}, list_sort(list(struct_pack({compared_cols}))) AS rows FROM"
    return f"""
    SELECT '{spec.name}' AS source_name, count(*) FILTER (stored.rows IS NULL) AS new_keys,
        count(*) FILTER (stored.rows <> delivered.rows) AS changed_keys,
        count(*) FILTER (stored.rows = delivered.rows) AS unchanged_keys,
        {sum_or_zero("CASE WHEN stored.rows IS NULL THEN len(delivered.rows) END")} AS new_rows,
        {sum_or_zero("CASE WHEN stored.rows <> delivered.rows THEN len(stored.rows) END")} AS stale_rows
    FROM ({grouped_select} {conformed(spec, SINCE_GO_LIVE)} GROUP BY ALL) delivered
    LEFT JOIN ({grouped_select} {conformed(spec, BEFORE_GO_LIVE, maps="first_map")} GROUP BY ALL) stored
        USING ({listed(spec.load_key)})"""


INCREMENTAL_LOAD = _WITH_MAPS + union(
    _build_two_run_query(spec, "true", 1) for spec in MARKETPLACE
)

UPSERT_WAREHOUSE = _WITH_MAPS + union(
    _build_two_run_query(spec, SINCE_GO_LIVE, 2) for spec in MARKETPLACE
)

PREVIEW_LOAD = _WITH_MAPS + union(map(_build_changes_query, MARKETPLACE))
