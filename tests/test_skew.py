"""Skew tests: with one key in a third of all rows, results stay correct and no task receives all of that key's rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    greatest,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from martwright.operators.dedup import keep_first
from martwright.operators.history import compute_scd2_changes
from martwright.operators.joins import find_hot_keys, join_on_keys
from martwright.operators.keys import assign_surrogate_keys, remap_keys
from martwright.operators.ordering import lower_medians, rank_descending
from tests.support import assert_rows_equal, get_executed_plan

ROW_COUNT = 90_000

pytestmark = pytest.mark.usefixtures("like_large_data")


@pytest.fixture(params=[7, None], ids=["value", "null"])
def skewed(spark, request) -> DataFrame:
    key = (
        when(col("id") % 3 == 0, request.param)
        .otherwise(col("id") % 5000)
        .cast("bigint")
    )
    return spark.range(ROW_COUNT).select(col("id").alias("row_no"), key.alias("k"))


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_only_the_hot_key(skewed):
    hot_keys = find_hot_keys(skewed, "k", "row_no", ["k", "row_no"])
    assert [len(values) for values in hot_keys.values()] == [1, 0, 0]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [True, False])
def test_salted_join_matches_unsalted_join(spark, skewed, how, nulls_match):
    lookup_df = spark.range(4000).select(
        nullif("id", lit(1)).cast("int").alias("k"), (col("id") * 2).alias("v")
    )
    salted_df = join_on_keys(
        skewed,
        lookup_df,
        ["k"],
        how,
        nulls_match=nulls_match,
        hot=find_hot_keys(skewed, "k"),
    )
    unsalted_df = join_on_keys(skewed, lookup_df, ["k"], how, nulls_match=nulls_match)
    fingerprint = [count("*"), bit_xor(xxhash64(*unsalted_df.columns))]
    assert salted_df.columns == unsalted_df.columns
    assert_rows_equal(salted_df.agg(*fingerprint), unsalted_df.agg(*fingerprint))


def test_remapping_spreads_hot_key_across_partitions(skewed):
    key_maps = {"k": assign_surrogate_keys(skewed, "k")}
    assert largest_partition_share(remap_keys(skewed, key_maps, hot={})) > 1 / 3
    assert largest_partition_share(remap_keys(skewed, key_maps)) < 1 / 5


def test_deduplication_uses_partial_aggregation_before_shuffle(skewed):
    map_side_plan = get_executed_plan(keep_first(skewed, ["k"])).split("Exchange")[-1]
    assert "partial_min" in map_side_plan


def test_skewed_groups_avoid_window_functions(skewed):
    medians_df = lower_medians(
        skewed.withColumn("v", col("row_no")), ["k"], "v", find_hot_keys(skewed, "k")
    )
    assert "Window" not in get_executed_plan(medians_df)
    exact_median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY row_no)").cast(
        "bigint"
    )
    assert_rows_equal(medians_df, skewed.groupBy("k").agg(exact_median, count("*")))

    updates_df = skewed.selectExpr(
        "*", "DATE '2024-01-01' AS export_date", "floor(row_no / 30000) AS city"
    )
    versions_df = compute_scd2_changes(updates_df, ["k"], ["city"])
    assert "Window" not in get_executed_plan(versions_df)
    assert_rows_equal(
        versions_df.select("k", "version_no"),
        updates_df.select("k", col("city") + 1).distinct(),
    )


def test_ranking_with_many_ties_is_correct_and_balanced(spark):
    df = spark.range(ROW_COUNT).withColumn("v", greatest("id", lit(ROW_COUNT // 3)))
    ranked_df = rank_descending(df, "v", "rank", "id")
    assert largest_partition_share(ranked_df) < 1 / 5
    assert ranked_df.filter(col("rank") == ROW_COUNT - col("v")).count() == ROW_COUNT
