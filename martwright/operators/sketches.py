"""Data sketches for approximate queries over very large key sets, with known error bounds."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from martwright.columns import col, cols
from martwright.operators.joins import find_hot_keys, join_on_keys
from martwright.operators.shaping import (
    explode_entries,
    create_literal_df,
    union_with_source_label,
)
from martwright.runtime import materialize

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14
# Split-block Bloom filter: 32 keys per 512-bit block, each setting 8 bits, give about 0.1% false positives.
_BLOOM_WORDS = [f"word_{i}" for i in range(8)]
_BLOOM_KEYS_PER_BLOCK = 32
# A proportion estimated from a sample of this size has a standard error below 0.008.
_CONTAINMENT_SAMPLE_SIZE = 4096


def build_hll_sketches(
    df: DataFrame, columns: Sequence[str], period_column: str
) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of the distinct non-null values per `column_name` and period."""
    sketches = df.groupBy(col(period_column)).agg(
        *[
            hll_sketch_agg(_value_hash(col(name)), _HLL_PRECISION).alias(name)
            for name in columns
        ]
    )
    return sketches.select(
        col(period_column),
        explode_entries({"column_name": name, "sketch": col(name)} for name in columns),
    )


def estimate_distinct_growth(sketches: DataFrame, period_column: str) -> DataFrame:
    """Estimate per-period (`in_period`) and cumulative (`so_far`) distinct counts from the sketches alone."""
    cumulative_window = Window.partitionBy("column_name").orderBy(col(period_column))
    return sketches.select(
        "column_name",
        col(period_column),
        hll_sketch_estimate("sketch").alias("in_period"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "so_far"
        ),
    )


def approx_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the `row_count` and an observed value per group and `percentile_no`, within 0.01% rank error."""
    percentile_expr = percentile_approx(
        col(value_column), [percentile / 100 for percentile in percentiles], 10_000
    )
    summaries = df.groupBy(cols(group_keys)).agg(
        count(col(value_column)).alias("_rows"), percentile_expr.alias("_found")
    )
    per_percentile = explode_entries(
        {
            "percentile_no": percentile,
            "row_count": F.col("_rows"),
            value_column: F.col("_found")[i],
        }
        for i, percentile in enumerate(percentiles)
    )
    return summaries.select(*cols(group_keys), per_percentile)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find the non-null values that occur in at least a `min_support` fraction of rows, per `column_name`.

    The first pass keeps 2 / `min_support` counters per column and has no false negatives. The second
    counts only those candidates, so the long tail of values is never shuffled.
    """
    candidates = df.select(cols(columns)).toDF(*map(str, range(len(columns))))
    candidates = candidates.stat.freqItems(candidates.columns, min_support / 2).first()
    unpivot_expr = explode_entries(
        {
            "column_name": name,
            "key_value": when(col(name).isin(values), col(name).cast("string")),
        }
        for name, values in zip(columns, candidates)
    )
    counts = (
        df.select(unpivot_expr)
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("row_count"))
    )
    counts = counts.withColumn(
        "total_rows", F.sum("row_count").over(Window.partitionBy("column_name"))
    )
    return counts.filter(
        F.col("key_value").isNotNull()
        & (F.col("row_count") / F.col("total_rows") >= min_support)
    )


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys as a DataFrame with one row per block and about 2.5 bytes per key.

    Using a DataFrame lets the filter be built, stored and probed in parallel, with no size limit.
    """
    hashes = df.select(_key_hash(keys).alias("_hash"))
    key_count = hashes.agg(
        hll_sketch_estimate(hll_sketch_agg("_hash", _HLL_PRECISION))
    ).first()[0]
    block_count = max(1, math.ceil(key_count / _BLOOM_KEYS_PER_BLOCK))
    blocks = hashes.groupBy(pmod("_hash", lit(block_count)).alias("block_no")).agg(
        *[
            bit_or(mask).alias(word)
            for word, mask in _bloom_bits(F.col("_hash")).items()
        ]
    )
    return blocks.withColumn("block_count", lit(block_count).cast("bigint"))


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add a column that flags keys in `bloom_filter`, with rare false positives and no false negatives."""
    first_block = bloom_filter.select("block_count").first()
    hashed_df = df.withColumn("_hash", _key_hash(keys))
    hashed_df = hashed_df.withColumn(
        "_block", pmod("_hash", lit(first_block.block_count if first_block else 1))
    )
    blocks = bloom_filter.withColumnRenamed("block_no", "_block")
    joined_df = join_on_keys(
        hashed_df, blocks, ["_block"], hot=find_hot_keys(hashed_df, "_block")
    )
    bit_checks = [
        F.col(word).bitwiseAND(mask) != 0
        for word, mask in _bloom_bits(F.col("_hash")).items()
    ]
    return joined_df.select(
        *cols(df.columns),
        coalesce(reduce(operator.and_, bit_checks), lit(False)).alias(output_column),
    )


def containment(
    column_dfs: Mapping[str, DataFrame], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each (child, parent) pair of one-column tables, the share of the child's values in the parent.

    A fixed number of each column's distinct values is drawn by hash and looked for in all columns in
    full. Unlike an intersection of two sketches, the error doesn't grow when the parent dwarfs the child.
    The share is null for a child without values.
    """
    hashes = union_with_source_label(
        {
            name: df.dropna().select(xxhash64("*").alias("value"))
            for name, df in column_dfs.items()
        },
        "holder",
    )
    # Both broadcasts are small: one row per column, then about `_CONTAINMENT_SAMPLE_SIZE` rows per column.
    cardinalities = hashes.groupBy("holder").agg(
        hll_sketch_estimate(hll_sketch_agg("value")).alias("size")
    )
    is_sampled = pmod("value", greatest("size", lit(1))) < _CONTAINMENT_SAMPLE_SIZE
    samples = (
        hashes.join(broadcast(cardinalities), "holder")
        .filter(is_sampled)
        .select(F.col("holder").alias("child"), "value")
    )
    samples = materialize(samples.distinct())

    matches = hashes.join(broadcast(samples), "value").distinct()
    match_counts = matches.groupBy("child", F.col("holder").alias("parent")).agg(
        count("*").alias("found")
    )
    sample_sizes = samples.groupBy("child").agg(count("*").alias("sampled"))
    pairs_df = create_literal_df(
        hashes.sparkSession, "child string, parent string", pairs
    )
    return (
        pairs_df.join(match_counts, ["child", "parent"], "left")
        .join(sample_sizes, "child", "left")
        .select(
            "child",
            "parent",
            (coalesce("found", lit(0)) / F.col("sampled")).alias("containment"),
        )
    )


def _value_hash(value: Column) -> Column:
    return when(value.isNotNull(), xxhash64(value))


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns together with their null flags, since `xxhash64` skips nulls."""
    return xxhash64(*cols(keys), *[col(name).isNull() for name in keys])


def _bloom_bits(key_hash: Column) -> dict[str, Column]:
    """Return a single-bit mask per word, each selected by a different six bits of a secondary hash."""
    secondary_hash = xxhash64(key_hash)
    one = lit(1).cast("bigint")
    return {
        word: call_function(
            "shiftleft",
            one,
            shiftright(secondary_hash, 6 * i).bitwiseAND(63).cast("int"),
        )
        for i, word in enumerate(_BLOOM_WORDS)
    }
