import math
import random
import statistics
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, when
from pyspark.sql.types import StructType

from martwright.analytics.checks import price_outliers
from martwright.operators import dedup, keys, matching, ordering, shaping, sketches
from martwright.operators.cleaning import clean_table, infer_timestamp_columns
from martwright.operators.components import with_component
from martwright.operators.history import compute_scd2_changes
from martwright.operators.missing import drop_incomplete, fill_defaults
from martwright.operators.profiling import null_columns
from martwright.operators.repairs import suggest_parents
from martwright.operators.similarity import find_fuzzy_match_edges
from tests import brute_force
from tests.support import assert_rows_equal


def test_dedup_keeps_whole_row_including_nulls(spark):
    df = spark.createDataFrame(
        [
            (9, "b", "late"),
            (1, "b", None),
            (2, None, "x"),
            (3, None, "y"),
            (4, "B", "z"),
        ],
        "row_no long, k string, v string",
    )
    assert_rows_equal(
        dedup.keep_first(df, ["k"]), [(1, "b", None), (2, None, "x"), (4, "B", "z")]
    )
    assert_rows_equal(
        dedup.keep_last(df, ["k"]), [(9, "b", "late"), (3, None, "y"), (4, "B", "z")]
    )


def test_lookup_behaves_like_null_safe_left_join(spark):
    df = spark.createDataFrame(
        [(2, "a"), (1, "a"), (3, None), (4, "new")], "row_no long, k string"
    )
    target_df = spark.createDataFrame(
        [("a", 10), (None, 20), ("unasked", 30)], "k string, v long"
    )
    assert_rows_equal(
        dedup.keep_first(df, ["k"], lookup=target_df),
        [(1, "a", 10), (3, None, 20), (4, "new", None)],
    )
    assert_rows_equal(
        matching.deduplicate_new_rows(df, target_df.union(target_df), ["k"]),
        [(4, "new")],
    )


def test_distinct_with_counts_treats_nan_as_null(spark):
    df = spark.createDataFrame(
        [(5, math.nan), (2, None), (3, 1.0)], "row_no long, v double"
    )
    assert_rows_equal(dedup.distinct_with_counts(df), [(2, None, 2), (3, 1.0, 1)])


def test_missing_values(spark):
    data = [(1.0, None, "n/a"), (2.0, math.nan, ""), (3.0, 0.0, None)]
    df = spark.createDataFrame(data, "x double, y double, z string")
    assert_rows_equal(null_columns(df), [("y", 2, 2), ("z", 3, 1)])
    assert_rows_equal(
        drop_incomplete(fill_defaults(df, {"y": 7})),
        [(1.0, 7.0, "n/a"), (2.0, 7.0, "")],
    )


def test_unknown_columns_raise(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="secret"):
        shaping.drop_columns(df, "secret")
    with pytest.raises(ValueError, match="weight"):
        fill_defaults(df, {"weight": 0})
    with pytest.raises(ValueError, match="id"):
        shaping.align_to_schema(df, StructType.fromDDL("other long"))


def test_timestamp_inference_accepts_half_valid_and_counts_nulls_as_invalid(spark):
    ts_text = "3/7/2024 9:05"
    data = [(ts_text, ts_text), (ts_text, None), ("junk", None), (None, None)]
    df = spark.createDataFrame(data, "`tie.a` string, `b c` string")
    parsed = datetime(2024, 3, 7, 9, 5)
    assert_rows_equal(
        clean_table(df), [(parsed, ts_text), (parsed, None), (None, None), (None, None)]
    )
    assert clean_table(df.limit(0)).dtypes == df.dtypes


def test_timestamp_inference_ignores_later_duplicates(spark):
    ts_text = "3/7/2024 9:05"
    first_rows = [
        (i, i, ts_text, "junk", ts_text if i % 2 else None, ts_text, "junk")
        for i in range(10)
    ]
    duplicates = [
        (i, 0, "junk", ts_text, None, ts_text, "junk") for i in range(10, 100)
    ]
    columns = ["buried", "inflated", "tie", "always", "never"]
    df = spark.createDataFrame(first_rows + duplicates, ["row_no", "k", *columns])
    assert infer_timestamp_columns(df, columns, ["k"]) == ["buried", "tie", "always"]
    assert infer_timestamp_columns(df.limit(0), columns, ["k"]) is None


def test_price_overflowing_bigint_cents_is_outlier(spark):
    data = [
        (i, "o", i, "p", price)
        for i, price in enumerate([10.0, 10.0, 11.0, 1e16, 1e17])
    ]
    items_df = spark.createDataFrame(
        data, ["row_no", "order_id", "order_item_id", "product_id", "price"]
    )
    assert_rows_equal(
        price_outliers(items_df),
        [(3, "p", 10**18, 1100, "high"), (4, "p", 2**63 - 1, 1100, "high")],
    )


def test_suggest_parents_requires_unique_candidate(spark):
    prefix, other_id = "0123456789abcdef", "f" * 32
    parent_df = spark.createDataFrame(
        [(id_,) for id_ in [prefix + "a1", prefix + "b2", other_id, other_id, None]],
        "id string",
    )
    # The malformed IDs are synthetic test data.
    malformed_ids = [
        other_id.upper(),
        f" {other_id}\t",
        other_id[:20],
        other_id[:20],
        other_id[:15],
        prefix,
        prefix + "a",
        prefix + "a1x",
    ]
    child_df = spark.createDataFrame(
        [(id_,) for id_ in [*malformed_ids, "0", " ", other_id, None]], "id string"
    )
    assert_rows_equal(
        suggest_parents(child_df, parent_df, "id"),
        [
            (other_id.upper(), 1, 1, other_id),
            (f" {other_id}\t", 1, 1, other_id),
            (other_id[:20], 2, 1, other_id),
            (other_id[:15], 1, 1, other_id),
            ("0", 1, 2, None),
            (" ", 1, 0, None),
            (prefix, 1, 2, None),
            (prefix + "a", 1, 1, prefix + "a1"),
            (prefix + "a1x", 1, 0, None),
        ],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_assigned_in_first_seen_order(
    spark, like_large_data, partitions
):
    data = zip([-5, 0, 3, 2**62, 2**62 + 1], ["z", "a", "z", None, "m"])
    df = spark.createDataFrame(data, "row_no long, id string")
    assert_rows_equal(
        keys.assign_surrogate_keys(df.repartition(partitions), "id"),
        [(0, "z"), (1, "a"), (2, None), (3, "m")],
    )


def test_remap_keys_preserves_column_order_and_nulls_unknown_ids(spark):
    key_map = spark.createDataFrame(
        [(0, "z"), (1, None)], "surrogate_id long, hashed_id string"
    )
    df = spark.createDataFrame(
        [(1, "z", "a"), (2, "Z", "b"), (3, None, "c")],
        "row_no long, id string, v string",
    )
    assert_rows_equal(
        keys.remap_keys(df, {"id": key_map}), [(1, 0, "a"), (2, None, "b"), (3, 1, "c")]
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark, like_large_data):
    numbered_df, next_number = ordering.add_row_numbers(
        spark.range(5000).repartition(5), "no", [desc("id")], start=10
    )
    assert numbered_df.rdd.getNumPartitions() == 8
    assert next_number == 5010
    assert_rows_equal(numbered_df, [(value, 5009 - value) for value in range(5000)])


def test_sorted_distinct_uses_code_point_order(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["b", None, "📦", "a ", "a", "B", "～", "a"]], "v string"
    )
    assert_rows_equal(
        ordering.sorted_distinct(df, "v"),
        enumerate(["B", "a", "a ", "b", "～", "📦", None], 1),
    )


def test_matching_with_null_and_duplicate_keys(spark):
    staged_df = spark.createDataFrame(
        [(1, "new"), (None, "new"), (2, "new")], "k long, v string"
    )
    target_df = spark.createDataFrame(
        [(1, "old", 7), (1, "older", 8), (None, "old", 9)], "k long, v string, own long"
    )
    assert_rows_equal(matching.new_rows(staged_df, target_df, ["k"]), [(2, "new")])
    assert_rows_equal(
        matching.filter_existing_rows(staged_df, target_df, ["k"]),
        [(1, "new"), (None, "new")],
    )
    assert_rows_equal(
        matching.filter_existing_rows(staged_df, target_df, ["k"], nulls_match=False),
        [(1, "new")],
    )

    joined_df = matching.match_indicator(staged_df, target_df, ["k"])
    matches = [(1, "new", "old", 7), (1, "new", "older", 8), (None, "new", "old", 9)]
    assert_rows_equal(
        joined_df,
        [*[(*row, "both") for row in matches], (2, "new", None, None, "left_only")],
    )
    assert shaping.select_columns_by_suffix(
        joined_df, "_final", ["match_state"]
    ).columns == ["v_final", "match_state"]
    assert shaping.drop_columns_by_suffix(
        joined_df, "_final", ["match_state"]
    ).columns == ["k", "v", "own"]


def test_source_column_with_final_suffix_is_not_dropped_or_shadowed(spark):
    df = spark.createDataFrame([(1, 2, 3)], "k long, price long, price_final long")
    assert_rows_equal(matching.new_rows(df, df.limit(0), ["k"]), df)
    with pytest.raises(ValueError, match="price_final"):
        matching.matched_rows(df, df, ["k"])


@pytest.mark.parametrize("hot_values", [[], [123]], ids=["window", "ranges"])
def test_window_and_range_group_ordering_match_python(
    spark, like_large_data, hot_values
):
    rng = random.Random(2)
    data = [
        (i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randrange(20))
        for i in range(300)
    ]
    df = spark.createDataFrame(data, "row_no long, g string, v long")
    hot_keys = {("g",): hot_values}
    expected, medians = [], []
    for group in ("a", "b", "c", None):
        group_rows = [row for row in data if row[1] == group]
        padded = [None, *[v for *_, v in group_rows], None]
        expected += [
            (*row, i, len(group_rows), padded[i - 1], padded[i + 1])
            for i, row in enumerate(group_rows, 1)
        ]
        medians.append((group, statistics.median_low(padded[1:-1]), len(group_rows)))
    assert_rows_equal(
        ordering.with_group_sequence(
            df, ["g"], ["row_no"], hot_keys, previous="v", following="v"
        ),
        expected,
    )
    assert_rows_equal(ordering.lower_medians(df, ["g"], "v", hot_keys), medians)


def test_incremental_scd2_upserts_match_full_load(spark, folder):
    rng, start = random.Random(3), date(2024, 1, 1)
    data = [
        (
            i,
            start + timedelta(rng.randrange(6)),
            rng.randrange(8),
            rng.choice(["x", "y", None]),
        )
        for i in range(120)
    ]
    df = spark.createDataFrame(
        data, "row_no long, export_date date, k long, city string"
    )
    history_table = folder.table("history")
    for day in (0, 2, 4):
        batch_df = df.filter(
            col("export_date").between(
                start + timedelta(day), start + timedelta(day + 1)
            )
        )
        changes_df = compute_scd2_changes(
            batch_df, ["k"], ["city"], history_table.read() if day else None
        )
        history_table.upsert(changes_df, ["k", "version_no"])
    assert_rows_equal(history_table.read(), compute_scd2_changes(df, ["k"], ["city"]))


def test_connected_components_of_long_chains_and_random_graph(spark):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [(i, i + 1) for i in range(300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(300)]
    components_df = with_component(
        spark.range(1300), "id", spark.createDataFrame(edges, "a long, b long")
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for node, component in brute_force.connected_components(
                range(1300), edges
            ).items()
        ],
    )


@pytest.mark.parametrize(
    "crowd", [0, 1, 1000], ids=["patterns", "mixed", "comparisons"]
)
def test_fuzzy_match_components_equal_all_pairs_components(spark, crowd):
    rng = random.Random(5)
    # Blocks use disjoint alphabets, so each name identifies its block and other blocks can't mask a missing edge.
    alphabets = [
        [chr(0x1F300 + 3 * block + i) for i in range(3)] for block in range(300)
    ]
    blocks = [
        {"".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(5)}
        for letters in alphabets
    ]
    df = spark.createDataFrame(
        [(i, name) for i, names in enumerate(blocks) for name in names],
        "b long, n string",
    )
    expected_edges = [
        pair
        for names in blocks
        for pair in combinations(names, 2)
        if brute_force.edit_distance(*pair) <= 2
    ]
    names = set().union(*blocks)
    edges = find_fuzzy_match_edges(df, "n", "b", crowd).collect()
    assert all(brute_force.edit_distance(*edge) <= 2 for edge in edges)
    assert brute_force.connected_components(
        names, edges
    ) == brute_force.connected_components(names, expected_edges)


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, folder, tmp_path):
    bloom_table = folder.table("bloom")
    bloom_table.replace(sketches.build_bloom_filter(spark.range(200_000), ["id"]))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 3 * 200_000
    )
    positives_df = sketches.probe_bloom_filter(
        spark.range(400_000), ["id"], bloom_table.read(), "maybe"
    ).filter("maybe")
    assert positives_df.filter("id < 200000").count() == 200_000
    assert positives_df.count() < 201_000


def test_containment_of_small_child_in_large_parent(spark):
    columns = {
        "small": spark.range(-10, 30),
        "huge": spark.range(500_000),
        "even": spark.range(0, 800_000, 2),
    }
    pairs = [("small", "huge"), ("huge", "even"), ("even", "huge"), ("none", "huge")]
    ratios = {
        row[:2]: row[2]
        for row in sketches.containment(
            {**columns, "none": spark.range(0)}, pairs
        ).collect()
    }
    expected = [
        0.75,
        pytest.approx(0.5, abs=0.04),
        pytest.approx(0.625, abs=0.04),
        None,
    ]
    assert [ratios[pair] for pair in pairs] == expected


def test_finds_frequent_values_in_long_tail_distribution(spark):
    value_col = (
        when(col("id") % 100 == 0, -1)
        .when(col("id") > 98_000, -2)
        .otherwise(col("id"))
        .alias("v")
    )
    frequent_df = sketches.find_frequent_values(
        spark.range(100_000).select(value_col), ["v"], 0.01
    )
    assert_rows_equal(
        frequent_df, [("v", "-1", 1000, 100_000), ("v", "-2", 1980, 100_000)]
    )
