"""Tables in a SQLite file, which all executors can open without a database server.

The file must be mounted at the same path on every node, on a file system with reliable locking. Spark ships
no JDBC driver for SQLite, so each task reads and writes its rows through Python's `sqlite3`. Tasks read and
stage rows in parallel but commit serially, because a write locks the whole file.
"""

import sqlite3
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from pathlib import Path
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    isnan,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martwright.columns import col
from martwright.runtime import new_scratch_path
from martwright.sources.databases import Dialect
from martwright.sources.filesystem import Location
from martwright.sources.sql_tables import Database, SqlTable, quote

_TYPE_NAMES = {
    LongType(): "INTEGER",
    IntegerType(): "INT",
    DoubleType(): "DOUBLE",
    StringType(): "TEXT",
    BinaryType(): "BLOB",
    BooleanType(): "BOOLEAN",
    DateType(): "DATE",
    TimestampNTZType(): "TIMESTAMP",
}
_TYPES_BY_NAME = {name: data_type for data_type, name in _TYPE_NAMES.items()}
# SQLite has no native storage class for these types.
_STORAGE_TYPES = {
    BooleanType(): IntegerType(),
    DateType(): StringType(),
    TimestampNTZType(): StringType(),
}


@dataclass(frozen=True)
class SqliteFile:
    """Connection settings for a SQLite database.

    Attributes:
        path: The database file, which must exist. An empty file is an empty database.
        parallelism: Maximum number of tasks that read or write one table concurrently.
        batch_size: Number of rows per database call.
        lock_timeout: Seconds to wait for other tasks to release the file lock.
    """

    path: Path
    parallelism: int = 8
    batch_size: int = 1000
    lock_timeout: float = 1800

    dialect: ClassVar[Dialect] = Dialect(needs_key_index=True)

    def type_name(self, spark: SparkSession, data_type: DataType) -> str:
        if data_type not in _TYPE_NAMES:
            raise ValueError(f"A SQLite table can't hold {data_type.simpleString()}")
        return _TYPE_NAMES[data_type]

    @property
    def connect(self) -> Callable[[], sqlite3.Connection]:
        """A serializable connection factory for tasks. It fails on a missing file instead of creating one."""
        uri = f"{self.path.absolute().as_uri()}?mode=rw"
        return partial(
            sqlite3.connect,
            uri,
            uri=True,
            timeout=self.lock_timeout,
            isolation_level=None,
        )


@dataclass(frozen=True)
class SqliteDatabase(Database):
    """A zone that stores its tables in a single SQLite file."""

    connection: SqliteFile

    def table(self, name: str) -> "SqliteTable":
        return SqliteTable(self, name)

    def execute(self, *statements: str) -> None:
        with closing(self.connection.connect()) as conn, conn:
            conn.execute("BEGIN IMMEDIATE")
            for statement in statements:
                conn.execute(statement)

    def first_row(self, query: str) -> list:
        with closing(self.connection.connect()) as conn:
            return list(conn.execute(query).fetchone())


class SqliteTable(SqlTable):
    """A `SqlTable` that reads and writes without JDBC. Appends, upserts and deletes use the inherited SQL."""

    def schema(self) -> StructType | None:
        return (
            StructType(
                [
                    StructField(name, _TYPES_BY_NAME[type_name])
                    for name, type_name, _ in self._columns()
                ]
            )
            or None
        )

    def read(self) -> DataFrame:
        """Read all rows in parallel, range-partitioned by row ID. No lock is held while Spark processes a batch."""
        spark, schema = self.database.spark, self.schema()
        connect = self._connection.connect
        batch_size = self._connection.batch_size
        ranges = self._row_id_ranges()
        columns_sql = ", ".join(f"t.{quote(name)}" for name in schema.names)
        query = f"SELECT _rowid_, {columns_sql} FROM {self._sql_name} t WHERE _rowid_ BETWEEN ? AND ? ORDER BY 1 LIMIT ?"

        def read_range(row_id_range: tuple[int, int]) -> Iterator[tuple]:
            first_id, last_id = row_id_range
            with closing(connect()) as conn:
                while first_id <= last_id and (
                    batch := conn.execute(
                        query, (first_id, last_id, batch_size)
                    ).fetchall()
                ):
                    yield from (row[1:] for row in batch)
                    first_id = batch[-1][0] + 1

        rdd = spark.sparkContext.parallelize(ranges, len(ranges)).flatMap(read_range)
        storage_schema = StructType(
            [StructField(field.name, _get_storage_type(field)) for field in schema]
        )
        raw_df = spark.createDataFrame(rdd, storage_schema, verifySchema=False)
        return raw_df.select(
            [col(field.name).cast(field.dataType).alias(field.name) for field in schema]
        )

    def create(self, schema: StructType, identity: str | None = None) -> None:
        if not self._exists():
            self.database.execute(self._creation(schema, identity))

    def _creation(self, schema: StructType, identity: str | None = None) -> str:
        if "_rowid_" in map(str.lower, schema.names):
            raise ValueError(
                "A column named _rowid_ would hide the row ids by which a SQLite table is read"
            )
        spark = self.database.spark
        column_defs = [
            f"{quote(field.name)} {self._connection.type_name(spark, field.dataType)}"
            for field in schema
        ]
        if identity:
            column_defs.append(f"{quote(identity)} INTEGER PRIMARY KEY AUTOINCREMENT")
        return f"CREATE TABLE {self._sql_name} ({', '.join(column_defs)})"

    def _row_id_ranges(self) -> list[tuple[int, int]]:
        """Return each partition's inclusive row ID range. The outer ranges are unbounded to cover later inserts."""
        row_count = self.count()
        num_partitions = self._read_tasks(row_count)
        query = f"SELECT _rowid_ FROM {self._sql_name} ORDER BY 1 LIMIT 1 OFFSET"
        boundaries = [
            self.database.first_row(f"{query} {row_count * i // num_partitions}")[0]
            for i in range(1, num_partitions)
        ]
        return [
            (start, end - 1) for start, end in pairwise([-(2**63), *boundaries, 2**63])
        ]

    def _columns(self) -> list[tuple[str, str, int]]:
        with closing(self._connection.connect()) as conn:
            query = "SELECT name, type, pk FROM pragma_table_info(?) ORDER BY cid"
            return conn.execute(query, [self.name]).fetchall()

    def _exists(self) -> bool:
        return bool(self._columns())

    def _generated_columns(self) -> list[str]:
        return [name for name, _, is_primary_key in self._columns() if is_primary_key]

    def _save(self, rows: DataFrame, mode: str) -> None:
        """Stage each partition in its own temporary table, locking the file only to copy it in one transaction.

        An interrupted task sees a normal end of input and still commits. To make retries idempotent, row IDs are
        derived from each row's position in the materialized `rows`, so the next attempt inserts only missing rows.
        """
        if mode == "overwrite":
            self.database.execute(
                f"DROP TABLE IF EXISTS {self._sql_name}", self._creation(rows.schema)
            )
        connect = self._connection.connect
        batch_size = self._connection.batch_size
        target = self._sql_name
        storage_df = rows.select(
            monotonically_increasing_id().alias("_rowid_"),
            *map(_to_storage_value, rows.schema),
        )
        columns_sql = ", ".join(map(quote, storage_df.columns))
        placeholders = ", ".join("?" * len(storage_df.columns))

        def write_partition(partition: Iterator[Row]) -> None:
            with closing(connect()) as conn:
                conn.execute(f"CREATE TABLE temp.upload ({columns_sql})")
                while batch := list(islice(partition, batch_size)):
                    conn.execute("BEGIN")
                    conn.executemany(
                        f"INSERT INTO temp.upload VALUES ({placeholders})", batch
                    )
                    conn.commit()
                conn.execute("BEGIN IMMEDIATE")
                conn.execute(
                    f"INSERT OR IGNORE INTO main.{target} ({columns_sql}) SELECT * FROM temp.upload"
                )
                conn.commit()

        storage_df.coalesce(self._connection.parallelism).foreachPartition(
            write_partition
        )


@contextmanager
def shared_database(spark: SparkSession) -> Iterator[SqliteFile]:
    """Yield a temporary database in the shared folder, for trying the SQL jobs on a cluster without a server."""
    mounted_path = Location(
        spark, f"{new_scratch_path(spark, 'database')}.sqlite"
    ).mounted_path()
    if not mounted_path:
        raise RuntimeError(
            "A database file needs a mounted shared folder. Pass a connection to a database server"
        )
    path = Path(mounted_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.touch(exist_ok=False)
    try:
        yield SqliteFile(path)
    finally:
        path.unlink()


def _get_storage_type(field: StructField) -> DataType:
    return _STORAGE_TYPES.get(field.dataType, field.dataType)


def _to_storage_value(field: StructField) -> Column:
    value = col(field.name).cast(_get_storage_type(field))
    if isinstance(field.dataType, DoubleType):
        nan_error = raise_error(
            lit(f"SQLite would turn the NaN in {field.name} into null")
        )
        value = when(isnan(value), nan_error).otherwise(value)
    return value.alias(field.name)
