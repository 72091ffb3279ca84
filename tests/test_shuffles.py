"""Tests for how often a load shuffles its rows. All IDs and values are synthetic."""

import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from martwright.marketplace import CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS
from martwright.model import TableSpec
from martwright.plans import load
from martwright.plans.conform import conform_table
from martwright.plans.key_maps import build_key_maps
from martwright.queries.maintenance import retract_delivery
from tests import awkward_data
from tests.support import assert_rows_equal, get_executed_plan, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("like_large_data")

PAYMENT_VALUES = ("'cash'", "2L", "3D")
ORDER_ITEM_VALUES = ("'product'", "'seller'", "'3/7/2024 9:05'", "2D", "3D")
CHILD_TABLE_CASES = pytest.mark.parametrize(
    ("spec", "values"),
    [(ORDER_PAYMENTS, PAYMENT_VALUES), (ORDER_ITEMS, ORDER_ITEM_VALUES)],
    ids=["order_payments", "order_items"],
)


def create_source_df(
    spark: SparkSession, spec: TableSpec, row_count: int, *exprs: str
) -> DataFrame:
    return (
        spark.range(row_count)
        .selectExpr("id", *exprs)
        .toDF("row_no", *spec.schema.names)
    )


@CHILD_TABLE_CASES
def test_deduplicates_without_extra_shuffle(spark, spec, values):
    order_id_expr = (
        "CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE md5(string(id % 100)) END"
    )
    df = create_source_df(
        spark, spec, 2000, order_id_expr, "id % 1800 DIV 100", *values
    )
    key_maps = build_key_maps(dict.fromkeys(spec.id_columns, df))
    conformed_df = conform_table(
        df, spec, key_maps, spec.time_columns, any_partitioning=True
    )
    assert_rows_equal(
        conformed_df.select("row_no", "order_id"), [(i, i % 100) for i in range(1800)]
    )
    assert count_shuffled_rows(conformed_df) <= 2100 * len(spec.id_columns)


@CHILD_TABLE_CASES
@pytest.mark.parametrize("hot_id", ["'large'", "NULL"])
def test_hot_order_is_salted_across_partitions(spark, spec, values, hot_id):
    df = create_source_df(
        spark,
        spec,
        40_000,
        f"IF(id < 30000, {hot_id}, string(id % 100))",
        "id % 5000",
        *values,
    )
    key_maps = build_key_maps(dict.fromkeys(spec.id_columns, df))
    conformed_df = conform_table(
        df, spec, key_maps, spec.time_columns, any_partitioning=True
    )
    expected = [(i, 0) for i in range(5000)] + [
        (i, 1 + i % 100) for i in range(30_000, 35_000)
    ]
    assert_rows_equal(conformed_df.select("row_no", "order_id"), expected)
    assert "_salt" in get_executed_plan(conformed_df)
    order_partitions = conformed_df.selectExpr(
        "order_id", "spark_partition_id()"
    ).collect()
    assert (
        len(
            {
                partition_id
                for order_id, partition_id in order_partitions
                if order_id == 0
            }
        )
        == 8
    )


def test_flags_restored_rows_without_shuffle(spark, tmp_path):
    data_dir = awkward_data.write(tmp_path, rows=0)
    sellers_path = tmp_path / "raw_sellers.parquet"
    exports = [
        {
            "row_no": i,
            "export_date": date(2024, month, 1),
            "seller_id": seller_id,
            "seller_zip_code_prefix": 1,
        }
        for i, (seller_id, month) in enumerate(
            [("a", 2), ("b", 2), ("c", 2), ("b", 3), ("c", 3), ("c", 4)]
        )
    ]
    pq.write_table(
        pa.Table.from_pylist(exports, pq.read_schema(sellers_path)), sellers_path
    )
    result_df = retract_delivery(spark, data_dir)
    assert not re.search(r"hashpartitioning\([^)]*row_no", get_executed_plan(result_df))
    assert_rows_equal(
        result_df.select("row_no", "run_no", "restored"),
        [(0, 1, False), (1, 1, True), (5, 3, False)],
    )


@CHILD_TABLE_CASES
def test_finds_earliest_complete_run_without_extra_shuffle(spark, spec, values):
    # Four runs of the same 500 orders. In the first run, every other order has a null in its last column.
    nullable_expr = "IF(id < 500 AND id % 2 = 0, NULL, 3D)"
    df = create_source_df(
        spark, spec, 2000, "md5(string(id % 500))", "1L", *values[:-1], nullable_expr
    )
    df = df.selectExpr("*", "int(row_no DIV 500) AS run_no")
    key_maps = build_key_maps(dict.fromkeys(spec.id_columns, df))
    conformed_df = conform_table(
        df,
        spec,
        key_maps,
        spec.time_columns,
        run_by_run=True,
        first_run_wins=True,
        any_partitioning=True,
    )
    assert_rows_equal(
        conformed_df.select("row_no"), zip([*range(1, 500, 2), *range(500, 1000, 2)])
    )
    assert count_shuffled_rows(conformed_df) <= 2000 * len(spec.id_columns) + 502


def test_reading_upserted_table_does_not_shuffle_latest_rows(spark, folder):
    table = folder.table("lines")
    table.append(spark.range(20).selectExpr("id", "id AS k"))
    table.upsert(
        spark.range(20, 2000, numPartitions=1).selectExpr("id", "id % 10 AS k"), ["k"]
    )
    df = table.read()
    assert_rows_equal(df.select("id"), zip(range(10, 2000)))
    assert count_shuffled_rows(df) <= 40


def test_withheld_text_is_blanked_but_still_null_checked(spark, folder, monkeypatch):
    seen_values = set()

    def conform_spy(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        seen_values.update(row.customer_unique_id for row in df.collect())
        return conform_table(df, *args, **kwargs)

    monkeypatch.setattr(load, "conform_table", conform_spy)
    df = create_source_df(
        spark,
        CUSTOMERS,
        3,
        "string(id)",
        "md5(string(nullif(id, 1)))",
        "1L",
        "'town'",
        "'xy'",
    )
    warehouse = load.Warehouse.in_folder([CUSTOMERS], folder)
    warehouse.load({CUSTOMERS.name: df}, 1, upsert=True)
    assert seen_values == {"", None}
    assert_rows_equal(warehouse.read()[CUSTOMERS.name].select("row_no"), [(0,), (2,)])
