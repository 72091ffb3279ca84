"""SQL database jobs return the same rows when executors cannot access driver memory, as on a cluster."""

from martwright.queries import databases, databases_sql
from tests.result_shapes import validate_and_collect
from tests.support import assert_rows_equal, run_sql


def test_stages_sellers(spark, data_dir, like_a_cluster):
    staged_rows = validate_and_collect(
        "sql_stage_sellers", databases.sql_stage_sellers(spark, data_dir)
    )
    assert_rows_equal(
        staged_rows, run_sql(data_dir, databases_sql.SQL_STAGE_SELLERS).fetchall()
    )


def test_upserts_sellers(spark, data_dir, like_a_cluster):
    stored_rows = validate_and_collect(
        "sql_upsert_sellers", databases.sql_upsert_sellers(spark, data_dir)
    )
    assert_rows_equal(
        stored_rows, run_sql(data_dir, databases_sql.SQL_UPSERT_SELLERS).fetchall()
    )
