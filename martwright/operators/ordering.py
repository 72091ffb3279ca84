"""Row numbering, ranking and medians that never sort a whole table or a large group in one task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lead,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    shiftright,
    spark_partition_id,
    split,
    when,
)

from martwright.columns import ROW_NO, col, cols
from martwright.operators.joins import HotKeys, find_hot_keys, join_on_keys
from martwright.runtime import materialize

# `monotonically_increasing_id` stores a row's position in the low bits and the partition id in the high bits.
POSITION_BITS = 33
_MAX_PARTITIONS = 1 << 20


class NumberedRows(NamedTuple):
    rows: DataFrame
    next_number: int


def add_row_numbers(
    df: DataFrame,
    output_column: str,
    order: Sequence[str | Column] = (),
    start: int = 0,
) -> NumberedRows:
    """Add consecutive row numbers from `start`, sorted by `order` if given.

    Rows are range-partitioned and sorted within partitions. Each row's number is its position in its
    partition plus the sizes of the preceding partitions, so only one count per partition is collected.
    The result is materialized, which keeps the numbers stable even if executors are lost later.
    """
    if order:
        order = [
            col(sort_key) if isinstance(sort_key, str) else sort_key
            for sort_key in order
        ]
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        df.withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(col(output_column), POSITION_BITS).cast("int")
    position = col(output_column).bitwiseAND((1 << POSITION_BITS) - 1)

    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=start
        )
    )
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return NumberedRows(
        indexed_df.withColumn(output_column, offset_array[partition_id] + position),
        offsets[-1],
    )


def generate_unique_ids(start: int) -> Column:
    """Generate a unique id of at least `start` for each row, without a pass to count the rows first.

    Ids are interleaved across partitions, which uses far less of the id range than a block per partition.
    """
    partition_id = spark_partition_id()
    position = monotonically_increasing_id().bitwiseAND((1 << POSITION_BITS) - 1)
    limit_error = raise_error(
        lit(f"Rows in more than {_MAX_PARTITIONS} partitions can't be numbered")
    )
    return (
        position * _MAX_PARTITIONS
        + when(partition_id < _MAX_PARTITIONS, partition_id).otherwise(limit_error)
        + start
    )


def sorted_distinct(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values with their 1-based sort position, `sort_no`. Nulls sort last."""
    values_df = df.select(col(column)).distinct()
    return add_row_numbers(
        values_df, "sort_no", [col(column).asc_nulls_last()], start=1
    ).rows.select("sort_no", col(column))


def rank_descending(
    df: DataFrame, value_column: str, output_column: str, tie_breaker: str
) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a higher value in `value_column`.

    `tie_breaker` does not affect ranks. It lets a large set of tied rows span multiple tasks.
    """
    numbered_df = add_row_numbers(
        df, "_place", [col(value_column).desc(), tie_breaker], start=1
    ).rows
    ranks_df = numbered_df.groupBy(col(value_column)).agg(
        F.min("_place").alias(output_column)
    )
    hot = find_hot_keys(numbered_df, value_column)
    return join_on_keys(
        numbered_df, ranks_df, [value_column], nulls_match=True, hot=hot
    ).drop("_place")


def with_group_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot: HotKeys,
    *,
    previous: str | None = None,
    following: str | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group (`place`) and the `group_size`.

    `previous` and `following` name the columns to lag and lead, returned as `previous` and `following`.
    If no group is `hot`, a single window is used. Otherwise rows are numbered using range partitioning,
    which can split a group across partitions, and adjacent rows are self-joined on row number.
    """
    offset_specs = [
        (alias, source, offset)
        for alias, source, offset in [
            ("previous", previous, -1),
            ("following", following, 1),
        ]
        if source is not None
    ]
    if not hot[tuple(keys)]:
        group_window = Window.partitionBy(*cols(keys))
        ordered_window = group_window.orderBy(*cols(order))
        return df.select(
            "*",
            row_number().over(ordered_window).cast("bigint").alias("place"),
            count("*").over(group_window).alias("group_size"),
            *[
                lead(col(source), offset).over(ordered_window).alias(alias)
                for alias, source, offset in offset_specs
            ],
        )

    numbered_df = add_row_numbers(df, "_number", [*keys, *order]).rows
    group_stats_df = numbered_df.groupBy(cols(keys)).agg(
        F.min("_number").alias("place"), count("*").alias("group_size")
    )
    sequenced_df = join_on_keys(
        numbered_df, group_stats_df, keys, nulls_match=True, hot=hot
    )
    sequenced_df = sequenced_df.withColumn(
        "place", F.col("_number") - F.col("place") + 1
    )
    for alias, source, offset in offset_specs:
        shifted_df = numbered_df.select(
            *cols(keys),
            (F.col("_number") - offset).alias("_number"),
            col(source).alias(alias),
        )
        sequenced_df = join_on_keys(
            sequenced_df, shifted_df, ["_number", *keys], nulls_match=True
        )
    return sequenced_df.drop("_number")


def lower_medians(
    df: DataFrame, keys: Sequence[str], value_column: str, hot: HotKeys
) -> DataFrame:
    """Return each group's exact `median` and `group_size`, ignoring nulls. Even counts use the lower middle value."""
    values_df = df.filter(col(value_column).isNotNull()).select(
        *cols(keys), col(value_column).alias("median"), ROW_NO
    )
    sequenced_df = with_group_sequence(values_df, keys, ["median", ROW_NO], hot)
    median_position = shiftright(F.col("group_size") + 1, 1)
    return sequenced_df.filter(F.col("place") == median_position).select(
        *cols(keys), "median", "group_size"
    )
