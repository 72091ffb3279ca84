"""Test the physical plans that the jobs would use on large tables."""

import re

import pytest

from martwright.marketplace import CUSTOMERS, GEOLOCATION, ORDER_ITEMS, PRODUCTS
from martwright.operators.matching import new_rows
from martwright.plans.conform import conform_table
from martwright.queries import (
    cleaning,
    conforming,
    files,
    keys,
    maintenance,
    profiles,
    reports,
)
from martwright.queries.inputs import read_raw
from martwright.sources.csv_files import parse_csv_records
from martwright.sources.csv_pieces import read_chunks
from martwright.sources.json_files import parse_json_records, read_json_texts
from martwright.sources.scans import create_batch_reader
from tests.support import get_executed_plan, write_files

pytestmark = pytest.mark.usefixtures("like_large_data")


def shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("run", "expected"),
    [
        (cleaning.normalize_text, 0),
        (cleaning.parse_timestamps, 0),
        (files.csv_scan_reviews, 0),
        (files.json_scan_products, 0),
        (cleaning.dedup_keep_first, 1),
        (keys.new_rows, 1),
        (conforming.conform_customers, 1),
    ],
)
def test_plan_has_no_unnecessary_shuffles(spark, sample_dir, run, expected):
    assert shuffles(get_executed_plan(run(spark, sample_dir))) == expected


@pytest.mark.parametrize(
    "run",
    [
        conforming.conform_order_items,
        profiles.sorted_distinct,
        reports.seller_scorecard,
        reports.revenue_rollup,
    ],
)
def test_plan_has_no_python_single_partition_cartesian_or_broadcast_nodes(
    spark, sample_dir, run
):
    assert not re.findall(
        "Python|SinglePartition|Cartesian|Broadcast",
        get_executed_plan(run(spark, sample_dir)),
    )


def test_target_scan_is_pruned_to_key_columns(spark, sample_dir):
    customers_df = read_raw(spark, sample_dir, CUSTOMERS)
    assert "ReadSchema: struct<customer_id:string>" in get_executed_plan(
        new_rows(customers_df, customers_df, CUSTOMERS.load_key)
    )


def test_order_items_avoid_sort_aggregate_and_reuse_partitioning_for_anti_join(
    spark, sample_dir
):
    conformed_df = conforming.conform_order_items(spark, sample_dir)
    target_df = (
        spark.range(100)
        .selectExpr("id AS order_id", "id % 3 AS order_item_id")
        .repartition(2)
        .checkpoint()
    )
    new_df = new_rows(conformed_df, target_df, ORDER_ITEMS.load_key, nulls_match=False)
    assert "SortAggregate" not in get_executed_plan(conformed_df)
    assert (
        shuffles(get_executed_plan(new_df))
        == shuffles(get_executed_plan(conformed_df)) + 1
    )


def test_parsing_shuffles_only_json_document_cells(spark, tmp_path):
    csv_paths = write_files(
        tmp_path / "csv", {"a.csv": ",".join(CUSTOMERS.schema.names) + "\nc,p,1,x,y\n"}
    )
    assert (
        shuffles(
            get_executed_plan(
                parse_csv_records(read_chunks(spark, csv_paths), CUSTOMERS.schema)
            )
        )
        == 0
    )
    json_texts = read_json_texts(
        create_batch_reader(
            spark, write_files(tmp_path / "json", {"a.json": '{"product_id": ["p"]}'})
        )
    )
    assert (
        shuffles(get_executed_plan(parse_json_records(json_texts, PRODUCTS.schema)))
        == 1
    )


def test_existing_order_items_are_filtered_before_product_and_seller_lookups(
    spark, sample_dir
):
    def build_key_map(size: int):
        return spark.range(size).selectExpr(
            "string(id) AS hashed_id", "id AS surrogate_id"
        )

    key_maps = {
        "order_id": build_key_map(101),
        "product_id": build_key_map(102),
        "seller_id": build_key_map(103),
    }
    target_df = spark.range(104).selectExpr("id AS order_id", "id AS order_item_id")
    new_df = conform_table(
        read_raw(spark, sample_dir, ORDER_ITEMS),
        ORDER_ITEMS,
        key_maps,
        (),
        stored=target_df,
    )
    plan = new_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Range \(0, (\d+)", plan) == ["101", "104", "102", "103"]


def test_partitions_by_quarter_without_join(spark, awkward_dir, monkeypatch):
    plans = []
    original_materialize = maintenance.materialize_as_parquet

    def capture_plan_and_materialize(df, *partition_by):
        plans.append(get_executed_plan(df))
        return original_materialize(df, *partition_by)

    monkeypatch.setattr(maintenance, "MARKETPLACE", (GEOLOCATION,))
    monkeypatch.setattr(
        maintenance,
        "read_all_raw",
        lambda *args: {GEOLOCATION.name: read_raw(*args, GEOLOCATION)},
    )
    monkeypatch.setattr(
        maintenance, "materialize_as_parquet", capture_plan_and_materialize
    )
    maintenance.compact_warehouse(spark, awkward_dir)
    assert list(map(shuffles, plans)) == [1]
