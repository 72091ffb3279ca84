"""Schema-agnostic table cleaning that infers which string columns hold timestamps from their values."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    xxhash64,
)

from martwright.columns import ROW_NO, col, cols, text_columns
from martwright.functions.text import clean_text
from martwright.functions.times import is_invalid_timestamp, is_time, parse_time
from martwright.operators.dedup import keep_first
from martwright.operators.shaping import explode_entries

# At this precision the HLL estimate has a 0.8% standard error, so a 0.8 ratio leaves a margin of 25 standard errors.
_HLL_PRECISION = 14
_MIN_DISTINCT_RATIO = 0.8


def meets_timestamp_threshold(valid_count: Column, row_count: Column) -> Column:
    """Check that at least half of the rows hold a valid timestamp. Nulls count toward the total."""
    return (row_count > 0) & (2 * valid_count >= row_count)


def profile_timestamp_columns(
    df: DataFrame,
    columns: Sequence[str],
    *,
    by: Sequence[str] = (),
    once_per: Sequence[str] = (),
) -> DataFrame:
    """Return `row_count`, `valid_count` and the inferred `is_time` flag for each given string column.

    All rows are scanned, because sampling could change a table's schema between runs. `by` profiles
    each group separately. With `once_per`, only the first row per key is counted; this deduplication
    shuffles one boolean flag per column instead of the strings.
    """
    flag_columns = {name: f"_valid_{i}" for i, name in enumerate(columns)}
    flagged_df = df.withColumns(
        {flag: is_time(col(name)) for name, flag in flag_columns.items()}
    )
    if once_per:
        flagged_df = keep_first(
            flagged_df.select(
                ROW_NO, *cols(by), *cols(once_per), *flag_columns.values()
            ),
            once_per,
        )
    counts_df = flagged_df.groupBy(cols(by)).agg(
        count("*").alias("_rows"),
        *[count_if(flag).alias(flag) for flag in flag_columns.values()],
    )
    column_stats = explode_entries(
        {"column_name": name, "row_count": F.col("_rows"), "valid_count": F.col(flag)}
        for name, flag in flag_columns.items()
    )
    meets_threshold = meets_timestamp_threshold(
        F.col("valid_count"), F.col("row_count")
    )
    return counts_df.select(*cols(by), column_stats).withColumn(
        "is_time", meets_threshold
    )


def infer_timestamp_columns(
    df: DataFrame, columns: Sequence[str], once_per: Sequence[str]
) -> list[str] | None:
    """Return the columns that meet the timestamp threshold on the first row per key, or None if `df` is empty.

    One scan without a shuffle classifies most columns: if their invalid or valid values number fewer
    than half of the distinct keys, it does not matter which duplicates are kept. Only borderline
    columns are deduplicated and checked with `profile_timestamp_columns`.
    """
    key_count = hll_sketch_estimate(
        hll_sketch_agg(xxhash64(*cols(once_per)), _HLL_PRECISION)
    )
    row_count, key_count, *counts = df.agg(
        count("*"), key_count, *map(count_if, map(is_time, cols(columns)))
    ).first()
    if row_count == 0:
        return None
    valid_counts = dict(zip(columns, counts))
    threshold = _MIN_DISTINCT_RATIO * key_count / 2
    timestamp_columns = {
        name for name in columns if row_count - valid_counts[name] <= threshold
    }
    borderline_columns = [
        name
        for name in columns
        if name not in timestamp_columns and valid_counts[name] >= threshold
    ]
    if borderline_columns:
        profiles = profile_timestamp_columns(
            df, borderline_columns, once_per=once_per
        ).collect()
        timestamp_columns |= {
            profile.column_name for profile in profiles if profile.is_time
        }
    return [name for name in columns if name in timestamp_columns]


def has_invalid_timestamp(columns: Sequence[str]) -> Column:
    """Check whether any of the given columns holds a string that is not a valid timestamp."""
    return reduce(
        operator.or_, [is_invalid_timestamp(col(name)) for name in columns], lit(False)
    )


def drop_invalid_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(~has_invalid_timestamp(columns))


def clean_columns(
    df: DataFrame, columns: Sequence[str], timestamp_columns: Sequence[str] = ()
) -> DataFrame:
    """Clean the given string columns, parsing those in `timestamp_columns` and normalizing the rest."""
    cleaned = {
        name: (
            parse_time(col(name))
            if name in timestamp_columns
            else clean_text(col(name))
        )
        for name in columns
    }
    return df.withColumns(cleaned) if cleaned else df


def clean_table(
    df: DataFrame, timestamp_columns: Sequence[str] | None = None
) -> DataFrame:
    """Convert every string column to timestamps or normalized text. Other columns are unchanged.

    If `timestamp_columns` is not given, it is inferred from the data, which costs one scan.
    """
    columns = text_columns(df)
    if columns and timestamp_columns is None:
        timestamp_columns = [
            row.column_name
            for row in profile_timestamp_columns(df, columns).collect()
            if row.is_time
        ]
    return clean_columns(df, columns, timestamp_columns or ())
