"""Deterministic deduplication.

All operators use map-side partial aggregation, so even a key with billions of duplicates shuffles
only one row per task. All comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit, min_by, struct, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from martwright.columns import ROW_NO, col, cols, data_columns, quoted
from martwright.functions.text import concat_flag_names
from martwright.operators.missing import is_complete, replace_nan_with_null

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: str = ROW_NO,
    *,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Return the earliest row per key, unchanged. `dropDuplicates` would keep an arbitrary one.

    If `lookup` is given, its non-key columns are added as in a left join on the same keys. They are
    computed in the same aggregation, so no second shuffle or salting is needed.
    """
    return _deduplicate(df, keys, order, "min_by", lookup)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: str = ROW_NO,
    *,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Return the latest row per key. See `keep_first`."""
    return _deduplicate(df, keys, order, "max_by", lookup)


def select_first_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply `keep_first`, reading and shuffling only `row_no`, the keys and the given columns."""
    return keep_first(df.select(cols([ROW_NO, *keys, *columns])), keys)


def select_first_per_id(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Apply `select_first_per_key` by id. Rows with a null id identify no entity and are dropped."""
    return select_first_per_key(
        df.filter(col(id_column).isNotNull()), [id_column], columns
    )


def distinct_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate on all data columns, returning the first `row_no` and the row count as `copies`."""
    columns = data_columns(df)
    counts_df = (
        replace_nan_with_null(df)
        .groupBy(cols(columns))
        .agg(F.min(ROW_NO).alias(ROW_NO), count("*").alias("copies"))
    )
    return counts_df.select(ROW_NO, *cols(columns), "copies")


def coalesce_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge duplicates into one row per key, taking the earliest non-missing value of each column.

    `copies` counts the merged rows, and `filled_columns` counts the values filled in from later rows.
    """
    value_columns = [name for name in data_columns(df) if name not in keys]
    non_null_row_nos = {
        name: when(col(name).isNotNull(), F.col(ROW_NO)) for name in value_columns
    }
    filled_flags = [
        when(F.min(non_null_row_nos[name]) > F.min(ROW_NO), 1).otherwise(0)
        for name in value_columns
    ]
    return (
        replace_nan_with_null(df)
        .groupBy(cols(keys))
        .agg(
            *[
                min_by(col(name), non_null_row_nos[name]).alias(name)
                for name in value_columns
            ],
            count("*").alias("copies"),
            sum(filled_flags, lit(0)).alias("filled_columns"),
        )
    )


def summarize_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize what `keep_first` would discard for each duplicated key.

    Returns the row count (`copies`), the distinct row count (`versions`), `first_row_no`, the columns
    that differ (`conflicts`), and whether the first row is incomplete while a later one is complete
    (`hides_complete`).
    """
    value_columns = [name for name in data_columns(df) if name not in keys]
    is_row_complete = is_complete(df)
    # Wrap values in a struct so that `min` and `max` do not ignore nulls.
    conflict_flags = {
        name: F.min(struct(col(name))) != F.max(struct(col(name)))
        for name in value_columns
    }
    return (
        distinct_with_counts(df)
        .groupBy(cols(keys))
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min(ROW_NO).alias("first_row_no"),
            concat_flag_names(conflict_flags).alias("conflicts"),
            (bool_or(is_row_complete) & ~min_by(is_row_complete, ROW_NO)).alias(
                "hides_complete"
            ),
        )
        .filter(F.col("copies") > 1)
    )


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    agg_func: str,
    lookup: DataFrame | None,
) -> DataFrame:
    # Aggregating fixed-width columns individually lets Spark use hash aggregation. Any string column forces
    # sort aggregation, where aggregating the whole row as one struct is a third faster.
    value_types = {
        quoted(field.name): field.dataType
        for field in df.schema
        if field.name not in keys
    }
    if all(
        isinstance(data_type, _FIXED_WIDTH_TYPES) for data_type in value_types.values()
    ):
        row_expr = f"struct({', '.join(f'{agg_func}({name}, {quoted(order)}) AS {name}' for name in value_types)})"
    else:
        row_expr = f"{agg_func}(struct({', '.join(value_types)}), {quoted(order)})"
    select_exprs = [
        f"_row.{name}" if name in value_types else name
        for name in map(quoted, df.columns)
    ]
    if lookup is None:
        return (
            df.groupBy(cols(keys))
            .agg(expr(f"{row_expr} AS _row"))
            .selectExpr(*select_exprs)
        )

    lookup_columns = [name for name in lookup.columns if name not in keys]
    merged = df.unionByName(lookup, allowMissingColumns=True).groupBy(cols(keys))
    merged = merged.agg(
        expr(f"{row_expr} AS _row"),
        *[F.max(col(name)).alias(name) for name in lookup_columns],
    )
    return merged.filter(f"_row.{quoted(order)} IS NOT NULL").selectExpr(
        *select_exprs, *map(quoted, lookup_columns)
    )
