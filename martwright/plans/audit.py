"""Audit reports for the transform's silent effects: rejected rows and dangling foreign keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    get,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from martwright.columns import ROW_NO, col, cols, data_columns
from martwright.functions.times import is_invalid_timestamp
from martwright.model import Model, TableSpec, get_id_owner_tables
from martwright.operators.cleaning import clean_columns
from martwright.operators.dedup import select_first_per_key
from martwright.operators.joins import find_hot_keys, join_on_keys
from martwright.operators.missing import fill_defaults, replace_nan_with_null
from martwright.operators.shaping import (
    explode_entries,
    create_literal_df,
    union_with_source_label,
)
from martwright.plans.conform import (
    Tables,
    TimeColumns,
    resolve_time_columns,
    get_cleanable_columns,
    cleaning_can_create_duplicates,
    get_dedup_columns,
    get_owner_tables,
)
from martwright.runtime import map_concurrently


class _RejectReason(NamedTuple):
    reason: str
    column_name: str | None = None


_DUPLICATE = _RejectReason("duplicate")
_DUPLICATE_AFTER_CLEANING = _RejectReason("duplicate_after_cleaning")


def rejected_rows(
    model: Model, staged: Tables, time_columns: TimeColumns | None = None
) -> DataFrame:
    """Return every staged row that `conform_tables` drops, with its `raw_values` as JSON.

    `reason` is the first match among 'duplicate', 'unknown_parent', 'missing_value', 'bad_time'
    and 'duplicate_after_cleaning'. `column_name` is the first column that fails that check.
    """
    parents, time_columns = get_owner_tables(model, staged), resolve_time_columns(
        model, staged, time_columns
    )
    specs = {spec.name: spec for spec in model}
    return union_with_source_label(
        map_concurrently(
            lambda name: _find_rejected_rows(
                staged[name], specs[name], parents, time_columns[name]
            ),
            staged,
        )
    )


def dangling_references(model: Model, tables: Tables) -> DataFrame:
    """Count the `child_rows` and the orphaned rows and ids for each foreign key of the conformed tables.

    Child rows are aggregated by id before the join, so a hot parent key contributes only one row.
    """
    group_keys = ["source_name", "column_name"]
    child_specs = [spec for spec in model if spec.foreign_keys]
    foreign_keys = [
        (spec.name, name) for spec in child_specs for name in spec.foreign_keys
    ]
    owner_specs = get_id_owner_tables(model)

    references = union_with_source_label(
        {
            spec.name: tables[spec.name].select(
                explode_entries(
                    {"column_name": key, "id": col(key)} for key in spec.foreign_keys
                )
            )
            for spec in child_specs
        }
    )
    parent_ids = {
        key: tables[owner_specs[key].name].select(col(key).alias("id"))
        for _, key in foreign_keys
    }
    all_parent_ids = union_with_source_label(parent_ids, "column_name")
    id_counts = references.groupBy(*group_keys, "id").agg(count("*").alias("rows"))
    id_counts = id_counts.join(
        all_parent_ids.distinct().withColumn("present", lit(True)),
        ["column_name", "id"],
        "left",
    )

    # Add zero-count placeholders so that foreign keys of empty tables still appear in the report.
    placeholders = [(*foreign_key, 0, True) for foreign_key in foreign_keys]
    schema = "source_name string, column_name string, rows bigint, present boolean"
    id_counts = id_counts.unionByName(
        create_literal_df(references.sparkSession, schema, placeholders),
        allowMissingColumns=True,
    )
    is_dangling = F.col("present").isNull()
    return id_counts.groupBy(group_keys).agg(
        F.sum("rows").alias("child_rows"),
        F.sum(when(is_dangling, F.col("rows")).otherwise(0)).alias("dangling_rows"),
        count_if(is_dangling).alias("dangling_ids"),
    )


def validate_referential_integrity(model: Model, tables: Tables) -> None:
    """Raise a `ValueError` if any foreign key value is missing from its parent table."""
    violations = (
        dangling_references(model, tables).filter(F.col("dangling_rows") > 0).collect()
    )
    if violations:
        details = ", ".join(
            f"{row.source_name}.{row.column_name} ({row.dangling_rows})"
            for row in violations
        )
        raise ValueError(f"Rows point at missing parents: {details}")


def _find_rejected_rows(
    raw_df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    time_columns: Sequence[str],
) -> DataFrame:
    """Find a table's rejected rows. Only keys and an integer reason code are shuffled before the final join."""
    columns = data_columns(raw_df)
    dedup_columns = get_dedup_columns(raw_df, spec)
    cleanable_columns = get_cleanable_columns(
        fill_defaults(raw_df, spec.defaults), spec
    )
    fk_columns = [name for name in columns if name in spec.foreign_keys]
    fk_checks = {
        _RejectReason("unknown_parent", name): isnull(col(f"_has_{name}"))
        for name in fk_columns
    }
    value_checks = _build_value_checks(
        spec, columns, [name for name in cleanable_columns if name in time_columns]
    )
    reasons = [_DUPLICATE, *fk_checks, *value_checks, _DUPLICATE_AFTER_CLEANING]
    passed_checks_code = lit(reasons.index(_DUPLICATE_AFTER_CLEANING))

    def get_first_failure_code(
        checks: Mapping[_RejectReason, Column], default_code: Column
    ) -> Column:
        return coalesce(
            *[
                when(is_invalid, reasons.index(reason))
                for reason, is_invalid in checks.items()
            ],
            default_code,
        )

    checked_df = replace_nan_with_null(raw_df).withColumn(
        "_fault", get_first_failure_code(value_checks, passed_checks_code)
    )
    deduped_df = select_first_per_key(
        checked_df,
        dedup_columns,
        ["_fault", *[name for name in fk_columns if name not in dedup_columns]],
    )
    hot_keys = find_hot_keys(raw_df, *fk_columns)
    for name in fk_columns:
        parent_ids = (
            parents[name]
            .select(col(name))
            .distinct()
            .withColumn(f"_has_{name}", lit(True))
        )
        deduped_df = join_on_keys(
            deduped_df, parent_ids, [name], nulls_match=True, hot=hot_keys
        )
    deduped_df = deduped_df.withColumn(
        "_fault", get_first_failure_code(fk_checks, F.col("_fault"))
    )

    # A first occurrence that passes all checks is rejected only if cleaning makes it duplicate an earlier row.
    labeled_df = raw_df.join(
        deduped_df.select(ROW_NO, "_fault"), ROW_NO, "left"
    ).fillna({"_fault": reasons.index(_DUPLICATE)})
    if cleaning_can_create_duplicates(raw_df, spec):
        defaults = {
            name: default
            for name, default in spec.defaults.items()
            if name in dedup_columns
        }
        filled_df = fill_defaults(
            deduped_df.filter(F.col("_fault") == passed_checks_code), defaults
        )
        cleaned_df = clean_columns(
            filled_df,
            [name for name in cleanable_columns if name in dedup_columns],
            time_columns,
        )
        rejected_df = labeled_df.join(
            select_first_per_key(cleaned_df, dedup_columns, []).select(ROW_NO),
            ROW_NO,
            "left_anti",
        )
    else:
        rejected_df = labeled_df.filter(F.col("_fault") != passed_checks_code)
    return rejected_df.select(
        ROW_NO,
        get(lit([entry.reason for entry in reasons]), "_fault").alias("reason"),
        get(lit([entry.column_name for entry in reasons]), "_fault")
        .cast("string")
        .alias("column_name"),
        to_json(struct(*cols(columns)), {"ignoreNullFields": "false"}).alias(
            "raw_values"
        ),
    )


def _build_value_checks(
    spec: TableSpec, columns: Sequence[str], time_columns: Sequence[str]
) -> dict[_RejectReason, Column]:
    """Build row-level checks for missing values and invalid timestamps, taking defaults into account."""
    required_columns = [
        name for name in columns if name not in (*spec.id_columns, *spec.defaults)
    ]
    time_exprs = {
        name: coalesce(col(name), lit(spec.defaults.get(name)).cast("string"))
        for name in time_columns
    }
    return {
        **{
            _RejectReason("missing_value", name): isnull(col(name))
            for name in required_columns
        },
        **{
            _RejectReason("bad_time", name): is_invalid_timestamp(expr)
            for name, expr in time_exprs.items()
        },
    }
