"""Tests that Parquet and SQL tables behave consistently. IDs that resemble SQL injection are synthetic test data."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, nullif, raise_error, when

from martwright.sources import parquet_tables
from martwright.sources.databases import Connection, embedded_database
from martwright.sources.sql_tables import Database, SqlTable
from martwright.sources.sqlite_tables import SqliteDatabase, shared_database
from tests.support import assert_rows_equal

SCHEMA = "k string, n bigint, v string"


@pytest.fixture
def database(spark):
    with embedded_database(spark) as connection:
        yield Database(spark, connection)


@pytest.fixture
def sqlite(spark):
    with shared_database(spark) as connection:
        yield SqliteDatabase(spark, connection)


@pytest.fixture(params=["folder", "database", "sqlite"])
def table(request):
    return request.getfixturevalue(request.param).table("order_Items")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(2)


def test_missing_table_has_no_schema_or_rows(table):
    assert table.schema() is None
    assert table.count() == 0


def test_replace_overwrites_rows_and_schema_and_round_trips_values(spark, table, rows):
    table.replace(rows(("a", 1, "old")))
    values = [
        (1, "", datetime(2017, 10, 15, 0, 30)),
        (2, None, None),
        (3, "é📦 ' \" ; ", datetime(1582, 10, 10)),
    ]
    values.append((2**63 - 1, "long " * 20_000, datetime(9999, 12, 31)))
    table.replace(
        spark.createDataFrame(
            values, "row_no long, `free text` string, at timestamp_ntz"
        )
    )
    assert_rows_equal(table.read(), values)


def test_append_matches_columns_by_name(spark, table, rows):
    table.append(rows(("a", 1, "x")))
    table.append(spark.createDataFrame([(2, "b")], "n int, k string"))
    with pytest.raises(ValueError, match="surplus"):
        table.append(spark.createDataFrame([("c", 1)], "k string, surplus int"))
    assert_rows_equal(table.read(), [("a", 1, "x"), ("b", 2, None)])


def test_identity_values_are_generated_and_never_reused(table, rows):
    table.create(rows().schema, identity="no")
    table.append(rows(("a", 1, "x"), ("b", 1, "x")))
    first, second = sorted(row.no for row in table.read().collect())
    table.delete(rows(("a", 1, ""), ("b", 1, "")).select("k"))
    table.append(rows(("c", 1, "x"), ("d", 1, "x")).withColumn("no", lit(1)))
    third, fourth = sorted(row.no for row in table.read().collect())
    assert 0 < first < second < third < fourth == table.highest("no")


def test_added_columns_are_null_in_existing_rows(spark, table, rows):
    table.append(rows(("a", 1, "x")))
    evolved_df = spark.sql(
        "SELECT 'b' AS k, true AS `is new`, timestamp_ntz'2024-03-07 09:05' AS at"
    )
    table.add_columns(evolved_df.schema.fields)
    table.append(evolved_df)
    assert_rows_equal(
        table.read(),
        [
            ("a", 1, "x", None, None),
            ("b", None, None, True, datetime(2024, 3, 7, 9, 5)),
        ],
    )


def test_delete_matches_composite_keys_exactly_and_ignores_null_keys(table, rows):
    retained_rows = [
        ("a", 2, "x"),
        ("b", 1, "x"),
        ("A", 1, "x"),
        ("a ", 1, "x"),
        (None, 1, "x"),
        ("a", None, "x"),
    ]
    table.replace(
        rows(
            *retained_rows,
            ("a", 1, "x"),
            ("a", 1, "copy"),
            ("x'; DROP TABLE t; --", 1, "x"),
        )
    )
    keys_df = rows(
        ("a", 1, ""),
        ("a", 1, ""),
        ("b", 2, ""),
        (None, 1, ""),
        ("x'; DROP TABLE t; --", 1, ""),
    )
    table.delete(keys_df.select("k", "n"))
    assert_rows_equal(table.read(), retained_rows)


def test_upsert_replaces_all_rows_per_key_and_is_idempotent(table, rows):
    retained_rows = [("a", 2, "old"), ("", 1, "old"), ("a ", 1, "old")]
    table.replace(
        rows(
            *retained_rows,
            ("a", 1, "old"),
            ("a", 1, "older"),
            (None, 1, "old"),
            (None, None, "old"),
        )
    )
    updates = [
        ("a", 1, None),
        (None, 1, "new"),
        (None, 1, "newer"),
        (None, None, "new"),
        ("z", None, "new"),
    ]
    for _ in range(2):
        table.upsert(rows(*updates), ["k", "n"])
        assert_rows_equal(table.read(), retained_rows + updates)


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows(("0", 0, "old")))
    failing_col = when(col("id") == 99, raise_error(lit("stop"))).otherwise(
        col("id").cast("string")
    )
    failing_df = spark.range(100).select(failing_col.alias("k"))
    for write in (
        table.append,
        table.replace,
        table.delete,
        lambda df: table.upsert(df, ["k"]),
    ):
        with pytest.raises(PySparkException, match="stop"):
            write(failing_df)
    with pytest.raises(InterruptedError), table.adding(
        rows(("0", 1, "new")), replacing=["k"]
    ):
        raise InterruptedError
    assert_rows_equal(table.read(), [("0", 0, "old")])


def test_small_parquet_upsert_avoids_full_rewrite_and_preserves_snapshots(
    spark, folder
):
    table = (folder / "a space").table("t")
    table.append(
        spark.range(0, 50_000, 1, 10).selectExpr(
            "md5(string(id)) AS k", "id AS n", "'old' AS v"
        )
    )
    snapshot_df = table.read()
    storage_before = table.storage()
    table.upsert(snapshot_df.filter("n % 1000 = 0").withColumn("v", lit("new")), ["k"])
    assert (
        table.storage().bytes < 1.05 * storage_before.bytes
        and not table.obsolete_folders()
    )
    assert_rows_equal(snapshot_df.groupBy("v").count(), [("old", 50_000)])
    for _ in range(2):
        assert_rows_equal(
            table.read().groupBy("v").count(), [("old", 49_950), ("new", 50)]
        )
        assert table.count() == 50_000
        table.compact(order=["k"])
        assert table.storage().files == 1 and len(table.obsolete_folders()) == 2


def test_obsolete_folders_lists_only_unreferenced_folders(spark, folder, rows):
    table = folder.table("t")
    table.append(rows(("gone", 1, "x")))
    table.replace(rows(("a", 1, "x"), ("b", 2, "x"), ("c", 3, "x")))
    with pytest.raises(InterruptedError), table.adding(rows(("failed", 1, "x"))):
        raise InterruptedError
    for column in ("k", "n"):
        table.delete(rows(("a", 2, "")).select(column))
    table.append(rows(("a", 2, "again")))
    assert_rows_equal(
        spark.read.parquet(*table.obsolete_folders()).select("k"),
        [("gone",), ("failed",)],
    )
    assert_rows_equal(table.read(), [("c", 3, "x"), ("a", 2, "again")])


def test_empty_write_does_not_commit_new_version(folder, tmp_path, rows):
    table = folder.table("t")
    for _ in range(6):
        table.append(folder.spark.sql("SELECT 'a' AS k"))
    table.append(rows().select("k"))
    table.upsert(table.read().limit(0), ["k"])
    table.delete(table.read().distinct().filter("k = 'b'"))
    assert len(list(tmp_path.glob("t/versions/*.json"))) == table.count() == 6


def test_streaming_table_auto_compacts_and_still_skips_replayed_batch(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(parquet_tables, "_MOST_STREAMED_WRITES", 2)
    table = folder.table("t")
    for batch_id in (0, 1, 2, 2):
        table.in_batch(batch_id).append(spark.range(batch_id, batch_id + 1, 1, 1))
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    assert table.storage().files == 1


def test_concurrent_parquet_write_fails_on_commit_conflict(folder, rows):
    table = folder.table("t")
    table.append(rows(("a", 1, "x")))
    with pytest.raises(FileExistsError), table.adding(rows(("slow", 1, "x"))):
        table.append(rows(("fast", 1, "x")))
    assert_rows_equal(table.read().select("k"), [("a",), ("fast",)])


def test_sql_upsert_rolls_back_delete_if_insert_fails(database, rows):
    table = database.table("t")
    table.replace(rows(("a", 1, "old")))
    database.execute('ALTER TABLE "t" ADD CHECK ("n" > 0)')
    with pytest.raises(Exception, match="check constraint"):
        table.upsert(rows(("a", -1, "new")), ["k"])
    assert_rows_equal(table.read(), [("a", 1, "old")])
    assert database.first_row(
        "SELECT COUNT(*) FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'"
    ) == [1]


def test_sql_task_retry_does_not_load_duplicates(database, rows, monkeypatch):
    table = database.table("t")
    original_save = SqlTable._save
    pending_retries = [rows(("a", 1, "x"))]
    table.create(rows().schema)

    def save_with_simulated_retry(self, df, mode, **options):
        original_save(self, df, mode, **options)
        if pending_retries:
            original_save(self, pending_retries.pop(), "append")

    monkeypatch.setattr(SqlTable, "_save", save_with_simulated_retry)
    table.append(rows(("a", 1, "x"), ("b", 1, "x")))
    assert not pending_retries and table.count() == 2


def test_sql_reads_are_partitioned_without_losing_rows(spark, database):
    table = database.table("t")
    skewed_df = spark.range(25_000).select(
        nullif(col("id") * col("id") - 10**8, lit(0)).alias("row_no")
    )
    table.replace(skewed_df)
    assert table.read().rdd.getNumPartitions() == 3
    assert_rows_equal(table.read(), skewed_df)


def test_generates_sql_server_statements(spark, rows, monkeypatch):
    executed_statements = []
    monkeypatch.setattr(
        Database,
        "execute",
        lambda _, *statements: executed_statements.extend(statements),
    )
    monkeypatch.setattr(SqlTable, "_exists", lambda _: False)
    monkeypatch.setattr(SqlTable, "_save", lambda *_: None)
    monkeypatch.setattr(SqlTable, "_work_table", lambda *_: '"work"')
    monkeypatch.setattr(SqlTable, "schema", lambda _: rows().drop("n").schema)
    table = Database(spark, Connection("jdbc:sqlserver://nowhere")).table("t")
    table.create(table.schema(), identity="no")
    table.add_columns(rows().schema.fields)
    table.delete(rows(("a", 1, "")).select("k"))
    assert executed_statements == [
        'ALTER TABLE "t" ADD "no" BIGINT IDENTITY(1, 1)',
        'ALTER TABLE "t" ADD "n" BIGINT',
        """DELETE FROM "t" WHERE EXISTS (SELECT 1 FROM "work" k WHERE k."key_0" + N'|' = """
        """("t"."k" + N'|') COLLATE Latin1_General_100_BIN2)""",
    ]


def test_connection_repr_hides_credentials():
    # These are dummy credentials for the test.
    assert "hunter" not in repr(
        Connection("jdbc:x://host;password=hunter", {"password": "hunter"})
    )
