"""Tests for which tables a load collects to the driver for broadcast joins."""

from martwright.marketplace import ORDER_PAYMENTS
from martwright.plans.conform import conform_table
from martwright.runtime import materialize_as_parquet
from tests.support import assert_rows_equal, get_executed_plan


def test_multi_megabyte_key_map_is_not_broadcast(spark):
    key_map_df = materialize_as_parquet(
        spark.range(50_000).selectExpr("md5(string(id)) hashed_id", "id surrogate_id")
    )
    payments_df = spark.range(3).selectExpr(
        "id", "md5(string(id))", "1L", "'cash'", "2L", "3D"
    )
    payments_df = payments_df.toDF("row_no", *ORDER_PAYMENTS.schema.names)
    conformed_df = conform_table(
        payments_df, ORDER_PAYMENTS, {"order_id": key_map_df}, ()
    )
    assert "Broadcast" not in get_executed_plan(conformed_df)
    assert_rows_equal(conformed_df.select("order_id"), [(0,), (1,), (2,)])
