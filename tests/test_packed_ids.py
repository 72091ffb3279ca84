"""Test that hashed IDs round-trip through their binary encoding. All IDs are synthetic test data."""

import re

from martwright.functions.ids import id_to_binary, id_from_binary
from martwright.marketplace import ORDER_PAYMENTS
from martwright.operators.keys import assign_surrogate_keys
from martwright.plans.conform import conform_table
from tests.support import assert_rows_equal, get_executed_plan

IDS = [
    "0a" * 16,
    "ab",
    "AB",
    "ab\n",
    "ab ",
    "0ab",
    "00ab",
    "6162",
    "00",
    "01",
    "\0",
    "\1",
    "",
    "ç'\"",
    None,
]


def test_binary_encoding_halves_hex_id_size_without_collisions(spark):
    encoded_df = spark.createDataFrame([(id_,) for id_ in IDS], "id string").withColumn(
        "packed", id_to_binary("id")
    )
    rows = encoded_df.withColumn("text", id_from_binary("packed")).collect()
    assert [row.text for row in rows] == IDS
    assert len(rows[0].packed) == 17
    assert len({bytes(row.packed) for row in rows[:-1]}) == len(IDS) - 1


def test_conform_table_joins_on_binary_ids(spark):
    payments = [(i, id_, 1, "cash", 1, 1.0) for i, id_ in enumerate(IDS)]
    df = spark.createDataFrame(payments, ["row_no", *ORDER_PAYMENTS.schema.names])
    conformed_df = conform_table(
        df, ORDER_PAYMENTS, {"order_id": assign_surrogate_keys(df, "order_id")}, ()
    )
    assert re.search(r"unhex\(order_id", get_executed_plan(conformed_df))
    assert_rows_equal(
        conformed_df.select("row_no", "order_id"), [(i, i) for i in range(len(IDS))]
    )
