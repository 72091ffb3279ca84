"""Tests for behavior specific to a shared SQLite database file, beyond the common table interface."""

import sqlite3
from contextlib import closing
from datetime import date, datetime

import pytest
from pyspark import TaskContext

from martwright.runtime import map_concurrently
from martwright.sources.filesystem import Location
from martwright.sources.sqlite_tables import SqliteDatabase, shared_database
from tests.support import assert_rows_equal


@pytest.fixture
def database(spark):
    with shared_database(spark) as connection:
        yield SqliteDatabase(spark, connection)


def test_values_and_types_round_trip(spark, database):
    schema = '`a "b".c` string, n long, i int, x double, flag boolean, day date, at timestamp_ntz, raw binary'
    values = [
        (
            "007",
            -(2**63),
            -1,
            0.1 + 0.2,
            True,
            date(1582, 10, 10),
            datetime(2024, 3, 7, 9, 5, 1, 7),
            b"\x00\xff",
        ),
        (
            "a\x00b ",
            2**63 - 1,
            2**31 - 1,
            float("inf"),
            False,
            date(9999, 12, 31),
            datetime(2017, 10, 15),
            b"",
        ),
        ("", 0, 0, 3.0, None, None, None, None),
        (None,) * 8,
    ]
    df = spark.createDataFrame(values, schema)
    table = database.table("upload")
    table.replace(df)
    assert table.read().schema == table.schema() == df.schema
    assert sorted(map(repr, table.read().collect())) == sorted(map(repr, df.collect()))


@pytest.mark.parametrize(
    ("column", "message"),
    [
        ("double('NaN') AS x", "NaN in x"),
        ("array(1) AS x", "array"),
        ("1 AS _ROWID_", "hide"),
    ],
)
def test_rejects_data_that_cannot_round_trip(spark, database, column, message):
    with pytest.raises(Exception, match=message):
        database.table("t").replace(spark.sql(f"SELECT {column}"))


def test_tasks_write_and_read_one_file_concurrently(spark, database):
    df = spark.range(0, 25_000, 1, 20).selectExpr(
        "nullif(id % 7, 0) AS row_no", "string(id div 2) AS text"
    )
    map_concurrently(lambda name: database.table(name).append(df), "abc")
    for name in "abc":
        assert database.table(name).read().rdd.glom().map(len).collect() == [
            8333,
            8333,
            8334,
        ]
        assert_rows_equal(database.table(name).read(), df)


def test_task_retry_does_not_lose_or_duplicate_rows(spark, database):
    def generate_rows_and_fail_once(_):
        yield from ((i,) for i in range(50_000))
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    table = database.table("t")
    table._save(
        spark.sparkContext.parallelize([0], 1)
        .flatMap(generate_rows_and_fail_once)
        .toDF("n long"),
        "overwrite",
    )
    assert_rows_equal(table.read(), spark.range(50_000))


def test_upsert_rolls_back_delete_when_insert_fails(spark, database):
    database.execute(
        "CREATE TABLE t (k TEXT, n INTEGER CHECK (n > 0))",
        "INSERT INTO t VALUES ('a', 1)",
    )
    with pytest.raises(sqlite3.IntegrityError):
        database.table("t").upsert(spark.sql("SELECT 'a' AS k, -1L AS n"), ["k"])
    assert_rows_equal(database.table("t").read(), [("a", 1)])
    assert database.first_row("SELECT COUNT(*) FROM sqlite_master") == [1]


def test_delete_uses_index_for_key_lookup(spark, database, monkeypatch):
    original_execute = SqliteDatabase.execute
    plan_steps = []

    def explain_and_execute(self, *statements):
        if statements[0].startswith("DELETE"):
            with closing(self.connection.connect()) as conn:
                plan_steps.extend(
                    step[-1]
                    for step in conn.execute(f"EXPLAIN QUERY PLAN {statements[0]}")
                )
        original_execute(self, *statements)

    monkeypatch.setattr(SqliteDatabase, "execute", explain_and_execute)
    database.table("t").upsert(spark.sql("SELECT 'a' AS k"), ["k"])
    assert any(step.startswith("SEARCH k USING COVERING INDEX") for step in plan_steps)


def test_database_file_is_deleted_on_exit_and_not_recreated(spark):
    with shared_database(spark) as connection:
        table = SqliteDatabase(spark, connection).table("t")
        table.replace(spark.range(3))
    with pytest.raises(sqlite3.OperationalError, match="unable to open"):
        table.count()
    assert not list(connection.path.parent.glob(f"{connection.path.name}*"))


def test_rejects_unmounted_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    with pytest.raises(RuntimeError, match="mounted"), shared_database(spark):
        pass
