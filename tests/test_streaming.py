"""Tests that streaming results do not depend on micro-batch boundaries or on where a batch fails."""

from contextlib import suppress
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    lit,
    posexplode,
    unix_date,
    when,
    xxhash64,
)

from martwright.operators.joins import find_hot_keys
from martwright.queries import streams, streams_sql
from martwright.sources.parquet_tables import ParquetTable
from martwright.streaming import pairing, running
from martwright.streaming.event_time import match_within_days
from tests.support import assert_rows_equal, run_sql


def interrupt_after_commits(monkeypatch, table_count: int) -> set[str]:
    """Fail the second delivery right after a table commits, once for each of the first `table_count` tables."""
    original_commit = ParquetTable._commit
    original_drain = running.drain
    interrupted_tables, deliveries = set(), []

    def commit_and_fail(table, version):
        original_commit(table, version)
        if (
            len(deliveries) == 2
            and table.path not in interrupted_tables
            and len(interrupted_tables) < table_count
        ):
            interrupted_tables.add(table.path)
            raise InterruptedError

    def drain_with_retries(writer, checkpoint):
        deliveries.append(checkpoint)
        for _ in range(table_count):
            with suppress(StreamingQueryException):
                return original_drain(writer, checkpoint)
        return original_drain(writer, checkpoint)

    monkeypatch.setattr(ParquetTable, "_commit", commit_and_fail)
    monkeypatch.setattr(running, "drain", drain_with_retries)
    return interrupted_tables


@pytest.mark.parametrize(
    ("run", "tables"),
    [
        (streams.stream_load_new_items, 1),
        (streams.stream_upsert_customers, 1),
        (streams.stream_assign_keys, 2),
        (streams.stream_match_payments, 2),
        (streams.stream_hold_orphans, 4),
        (streams.stream_quality_windows, 1),
        (streams.stream_category_revenue, 2),
    ],
)
def test_row_batch_replay_is_idempotent(spark, data_root, monkeypatch, run, tables):
    data_dir = str(data_root / "sf0.001")
    interrupted_tables = interrupt_after_commits(monkeypatch, tables)
    assert_rows_equal(
        run(spark, data_dir),
        run_sql(data_dir, getattr(streams_sql, run.__name__.upper())).fetchall(),
    )
    assert len(interrupted_tables) == tables


@pytest.mark.parametrize(
    ("run", "tables"),
    [(streams.stream_stage_files, 3), (streams.stream_refresh_warehouse, 5)],
)
def test_file_batch_replay_is_idempotent(spark, awkward_dir, monkeypatch, run, tables):
    with monkeypatch.context() as patch:
        patch.setattr(
            streams, "Replay", lambda folder: running.Replay(folder, deliveries=1)
        )
        single_batch_df = run(spark, awkward_dir)
    interrupted_tables = interrupt_after_commits(monkeypatch, tables)
    assert_rows_equal(run(spark, awkward_dir), single_batch_df)
    assert len(interrupted_tables) >= tables


def test_stream_stream_join_salts_hot_keys_and_evicts_old_state(spark, folder):
    def create_input_df(row_count: int, hot_key: int):
        day = date_add(
            lit("1969-12-01").cast("date"), (col("id") * 90 / row_count).cast("int")
        )
        key = when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
        return spark.range(row_count).select(
            col("id").alias("row_no"), day.alias("export_date"), key.alias("k")
        )

    inputs = {
        "left": create_input_df(30_000, 9_999),
        "right": create_input_df(27_000, 20_001),
    }
    hot_keys = {f"{name}_hot": find_hot_keys(df, "k") for name, df in inputs.items()}
    assert all(keys[("k",)] for keys in hot_keys.values())

    def build_writer(left, right):
        joined_df = match_within_days(left, right, "k", 7, **hot_keys)
        return joined_df.writeStream.format("parquet").option(
            "path", f"{folder.path}/pairs"
        )

    running.Replay(folder).tables(inputs, unix_date("export_date"), build_writer)
    expected_df = inputs["left"].alias("l").join(inputs["right"].alias("r"), "k")
    expected_df = expected_df.filter(
        F.abs(datediff("l.export_date", "r.export_date")) <= 7
    ).select("l.row_no", "r.row_no")
    assert_rows_equal(
        spark.read.parquet(f"{folder.path}/pairs").select(
            "left.row_no", "right.row_no"
        ),
        expected_df,
    )
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{folder.path}/progress")
    )
    assert state_df.count() < 30_000 / 5


def test_interval_join_salts_key_that_becomes_hot_and_evicts_old_rows(
    spark, folder, monkeypatch
):
    def create_input_df(row_count: int, key_expr: str):
        date_expr = (
            f"date_add(DATE '1969-12-01', int(id * 90 / {row_count})) AS export_date"
        )
        return spark.range(row_count).selectExpr(
            "id AS row_no", date_expr, f"{key_expr} AS k"
        )

    hot_key_counts = []

    def match_and_record(*args, left_hot, **kwargs):
        hot_key_counts.append(len(left_hot[("k",)]))
        return match_within_days(*args, left_hot=left_hot, **kwargs)

    monkeypatch.setattr(pairing, "match_within_days", match_and_record)
    inputs = {
        "left": create_input_df(60_000, "if(id < 42000, id, 45000)"),
        "right": create_input_df(54_000, "nullif(id, 5)"),
    }
    job = pairing.StreamIntervalJoin(
        "k", 7, folder.table("pairs"), folder.table("recent")
    )
    running.Replay(folder).tables(inputs, unix_date("export_date"), job.writer)

    expected_df = inputs["left"].alias("l").join(inputs["right"].alias("r"), "k")
    expected_df = expected_df.filter(
        F.abs(datediff("l.export_date", "r.export_date")) <= 7
    ).select("l.row_no", "r.row_no")
    assert_rows_equal(
        job.pairs.read().select("left.row_no", "right.row_no"), expected_df
    )
    assert (hot_key_counts[0], hot_key_counts[-1]) == (0, 1)
    assert job.recent.count() < 114_000 / 10


def test_interval_join_waits_for_lagging_stream(spark, folder):
    df = spark.range(40).selectExpr(
        "id AS row_no", "DATE '2024-01-01' + int(id) AS export_date", "id % 7 AS k"
    )
    inputs = {
        "left": df.withColumn("lag", lit(0)),
        "right": df.withColumn("lag", lit(100)),
    }
    job = pairing.StreamIntervalJoin(
        "k", 7, folder.table("pairs"), folder.table("recent")
    )
    running.Replay(folder).tables(inputs, col("row_no") + col("lag"), job.writer)
    expected = [
        (left, right)
        for left in range(40)
        for right in (left - 7, left, left + 7)
        if 0 <= right < 40
    ]
    assert_rows_equal(job.pairs.read().select("left.row_no", "right.row_no"), expected)


def test_revenue_exceeding_bigint_sums_exactly_across_batches(
    spark, data_root, tmp_path
):
    items_file, products_file = (
        f"raw_{name}.parquet" for name in ("order_items", "products")
    )
    spark.read.parquet(str(data_root / "sf0.001" / products_file)).write.parquet(
        str(tmp_path / products_file)
    )
    fixed_dates = {
        "export_date": lit("2024-03-07").cast("date"),
        "ship_due_at": lit("3/7/2024 9:05"),
    }
    template_df = (
        spark.read.parquet(str(data_root / "sf0.001" / items_file))
        .limit(1)
        .withColumns(fixed_dates)
    )
    prices = posexplode(lit([1e17, 1e17, 1e17, -1e17, -1e17, -1e17, 2.5])).alias(
        "row_no", "price"
    )
    items_df = (
        template_df.drop("row_no", "price")
        .select("*", prices)
        .withColumn("order_item_id", col("row_no"))
    )
    items_df.to(template_df.schema).write.parquet(str(tmp_path / items_file))
    assert_rows_equal(
        streams.stream_category_revenue(spark, str(tmp_path)).select(
            "line_count", "revenue_cents"
        ),
        [(7, 250)],
    )


def test_hot_key_on_both_sides_emits_each_pair_once(spark):
    df = spark.range(30).selectExpr(
        "id AS row_no", "DATE '2024-01-01' AS export_date", "id % 2 AS k"
    )
    hot_keys = {("k",): [df.filter("k = 1").select(xxhash64("k")).first()[0]]}
    joined_df = match_within_days(
        df, df, "k", 7, left_hot=hot_keys, right_hot=hot_keys
    ).select("left.row_no", "right.row_no")
    assert_rows_equal(
        joined_df,
        [(left, right) for left in range(30) for right in range(left % 2, 30, 2)],
    )


@pytest.mark.parametrize(("rows", "stores"), [(7, 8), (5_000_000, 50), (10**12, 200)])
def test_state_partitions_scale_with_state_size_and_config_is_restored(
    spark, request, rows, stores
):
    conf_key = "spark.sql.shuffle.partitions"
    request.addfinalizer(partial(spark.conf.set, conf_key, spark.conf.get(conf_key)))
    spark.conf.set(conf_key, "200")
    with running.state_sized_for(spark, rows):
        assert spark.conf.get(conf_key) == str(stores)
    assert spark.conf.get(conf_key) == "200"
