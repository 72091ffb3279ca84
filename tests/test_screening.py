"""Tests that bitmap prefiltering drops already-loaded snapshot rows before any shuffle."""

import pytest

from martwright.marketplace import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
)
from martwright.operators.bitmaps import Bitmap, filter_by_bitmap, prefilter_by_values
from martwright.plans.conform import conform_table
from martwright.plans.key_maps import build_key_maps
from martwright.queries.inputs import earlier, read_raw
from martwright.runtime import materialize
from tests.support import assert_rows_equal, get_executed_plan, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("like_large_data")


@pytest.mark.parametrize("most_words", [0, 100])
def test_bitmap_filter_is_exact_and_shuffles_only_for_large_sets(spark, most_words):
    members = [-(2**63), -65, -1, 0, 63, 63, 64, 2**63 - 1]
    non_members = [-64, -2, 1, 31, 62, 127, 2**40]
    df, members_df = (
        spark.createDataFrame(zip([*data, None]), "no long")
        for data in (members + non_members, members)
    )
    filtered_df = filter_by_bitmap(df, members_df, "no", most_words=most_words)
    assert_rows_equal(filtered_df, zip([*members, None]))
    assert_rows_equal(
        filter_by_bitmap(df, members_df, "no", listed=False, most_words=most_words),
        zip([*non_members, None]),
    )
    assert ("hashpartitioning" in get_executed_plan(filtered_df)) == (most_words == 0)


@pytest.mark.parametrize(
    "spec", [ORDERS, ORDER_ITEMS, ORDER_REVIEWS], ids=lambda spec: spec.name
)
def test_snapshot_prefilter_does_not_change_result(spark, awkward_dir, spec):
    df = read_raw(spark, awkward_dir, spec)
    time_columns = spec.time_columns
    key_maps = build_key_maps(dict.fromkeys(spec.id_columns, df))
    stored_df = materialize(
        conform_table(earlier(df), spec, key_maps, time_columns).filter(
            "order_id % 2 = 0"
        )
    )
    prefiltered_df = conform_table(
        df, spec, key_maps, time_columns, stored=stored_df, mostly_stored=True
    )
    assert "_bits" in get_executed_plan(prefiltered_df)
    assert prefiltered_df.collect() and stored_df.collect()
    assert_rows_equal(
        prefiltered_df,
        conform_table(df, spec, key_maps, time_columns, stored=stored_df),
    )


@pytest.mark.parametrize(("most_words", "most_others"), [(1, 9000), (1000, 500)])
def test_value_prefilter_has_no_false_negatives_at_any_size(
    spark, most_words, most_others
):
    df = spark.range(10_000).selectExpr("id", "md5(string(nullif(id, 0))) AS text")
    filtered_df = prefilter_by_values(
        df, df.filter("id BETWEEN 1 AND 999"), "text", most_words=most_words
    )
    assert_rows_equal(filtered_df.filter("id < 1000"), df.filter("id < 1000"))
    assert filtered_df.count() - 1000 <= most_others
    assert count_shuffled_rows(filtered_df) == 0


@pytest.mark.parametrize(
    ("spec", "values"),
    [
        (CUSTOMERS, ["'person'", "1L", "'town'", "'xy'"]),
        (ORDER_PAYMENTS, ["1L", "'cash'", "2L", "3D"]),
        (ORDER_ITEMS, ["1L", "'product'", "'seller'", "'3/7/2024 9:05'", "2D", "3D"]),
    ],
    ids=["customers", "order_payments", "order_items"],
)
def test_snapshot_shuffle_volume_scales_with_new_rows(spark, spec, values):
    # The IDs and values are synthetic.
    df = (
        spark.range(2000)
        .selectExpr("id", "md5(string(id))", *values)
        .toDF("row_no", *spec.schema.names)
    )
    key_maps = build_key_maps(dict.fromkeys(spec.id_columns, df))
    time_columns = spec.time_columns
    stored_df = materialize(
        conform_table(df.filter("row_no >= 50"), spec, key_maps, time_columns)
    )
    new_df = conform_table(
        df,
        spec,
        key_maps,
        time_columns,
        stored=stored_df,
        mostly_stored=True,
        any_partitioning=True,
    )
    assert_rows_equal(new_df.select("row_no"), zip(range(50)))
    assert count_shuffled_rows(new_df) < 400


@pytest.mark.parametrize("most_words", [0, 100])
def test_bitmap_tracks_membership_per_group(spark, most_words):
    members = [(1, "a"), (2, "b"), (3, None)]
    non_members = [(1, "b"), (2, None), (3, "a"), (65, "a"), (None, "a")]
    df, members_df = (
        spark.createDataFrame(data, "no long, part string")
        for data in (members + non_members, members)
    )
    flagged_df = Bitmap(members_df, "no", ["part"], most_words=most_words).mark(
        df, "is_listed"
    )
    assert_rows_equal(
        flagged_df, [(*row, row in members) for row in members + non_members]
    )
