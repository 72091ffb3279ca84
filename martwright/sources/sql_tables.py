"""Tables in a SQL database.

Executors read and write all rows in parallel. Because each task commits independently, changes are first
uploaded to work tables and then applied with set-based statements in a single transaction. Values are
only sent as data, never interpolated into SQL.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, lit, octet_length
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from martwright.columns import ROW_NO, cols
from martwright.operators.shaping import align_to_schema, create_empty_df
from martwright.runtime import materialize
from martwright.sources.databases import Connection
from martwright.sources.tables import Table

_ROWS_PER_READ_TASK = 10_000
_UPLOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A zone that stores its tables in a database's default schema."""

    spark: SparkSession
    connection: Connection

    def table(self, name: str) -> "SqlTable":
        return SqlTable(self, name)

    def row_counts(self, names: Sequence[str]) -> dict[str, int]:
        return {name: self.table(name).count() for name in names}

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self.connection.open(self.spark) as conn:
            conn.setAutoCommit(False)
            try:
                for statement in statements:
                    conn.createStatement().executeUpdate(statement)
                conn.commit()
            except BaseException:
                conn.rollback()
                raise

    def first_row(self, query: str) -> list:
        with self.connection.open(self.spark) as conn:
            result_set = conn.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getObject(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]


class SqlTable(Table):
    """A database table. `read` is lazy, so its result reflects the table's contents at each evaluation."""

    def __init__(self, database: Database, name: str) -> None:
        self.database = database
        self.name = name
        self._connection = database.connection
        self._sql_name = quote(name)

    def schema(self) -> StructType | None:
        return self._reader().load().schema if self._exists() else None

    def read(self) -> DataFrame:
        """Read all rows in parallel, range-partitioned by `row_no` or, failing that, the first integer column."""
        unpartitioned_df = self._reader().load()
        integer_columns = [
            field.name
            for field in unpartitioned_df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        if not integer_columns:
            return unpartitioned_df
        partition_column = quote(
            ROW_NO if ROW_NO in integer_columns else integer_columns[0]
        )
        row_count, lower, upper = self.database.first_row(
            f"SELECT COUNT(*), MIN({partition_column}), MAX({partition_column}) FROM {self._sql_name}"
        )
        num_partitions = self._read_tasks(row_count)
        if num_partitions < 2 or lower == upper:
            return unpartitioned_df
        return (
            self._reader()
            .options(
                partitionColumn=partition_column,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=num_partitions,
            )
            .load()
        )

    def count(self) -> int:
        return (
            self.database.first_row(f"SELECT COUNT(*) FROM {self._sql_name}")[0]
            if self._exists()
            else 0
        )

    def highest(self, column: str) -> int | None:
        return self.database.first_row(
            f"SELECT MAX({quote(column)}) FROM {self._sql_name}"
        )[0]

    def create(self, schema: StructType, identity: str | None = None) -> None:
        if self._exists():
            return
        self._save(create_empty_df(self.database.spark, schema), "error")
        if identity:
            alter_clause = self._connection.dialect.add_identity.format(
                column=quote(identity)
            )
            self.database.execute(f"ALTER TABLE {self._sql_name} {alter_clause}")

    def add_columns(self, columns: Sequence[StructField]) -> None:
        spark = self.database.spark
        existing_columns = self.schema().names
        alter_clauses = [
            self._connection.dialect.add_column.format(
                column=quote(column.name),
                type=self._connection.type_name(spark, column.dataType),
            )
            for column in columns
            if column.name not in existing_columns
        ]
        self.database.execute(
            *[f"ALTER TABLE {self._sql_name} {clause}" for clause in alter_clauses]
        )

    def replace(self, rows: DataFrame, **options: str) -> None:
        """Drop, recreate and load the table. `options` are passed to Spark's JDBC writer.

        If an executor is lost just after a task commits, the task is retried and writes duplicate rows.
        The row count is therefore verified after the write, and the table is reloaded on a mismatch.
        """
        rows = materialize(rows)
        expected_count = rows.count()
        for _ in range(_UPLOAD_ATTEMPTS):
            self._save(rows, "overwrite", **options)
            if self.count() == expected_count:
                return
        raise RuntimeError(
            f"{self.name} still doesn't hold the {expected_count} rows sent to it"
        )

    def delete(self, keys: DataFrame) -> None:
        with ExitStack() as cleanup:
            self.database.execute(*self._deletions(keys.dropna(), cleanup))

    @contextmanager
    def adding(self, rows: DataFrame, replacing: Sequence[str] = ()) -> Iterator[None]:
        self.create(rows.schema)
        generated_columns = self._generated_columns()
        insert_columns = [
            name for name in rows.columns if name not in generated_columns
        ]
        rows = align_to_schema(rows, self.schema()).select(cols(insert_columns))
        columns_sql = ", ".join(map(quote, insert_columns))
        with ExitStack() as cleanup:
            delete_statements = []
            if replacing:
                rows = materialize(rows)
                delete_statements = self._deletions(
                    rows.select(cols(replacing)), cleanup
                )
            work_table = self._work_table(rows, cleanup)
            yield
            self.database.execute(
                *delete_statements,
                f"INSERT INTO {self._sql_name} ({columns_sql}) SELECT {columns_sql} FROM {work_table}",
            )

    def _deletions(self, keys: DataFrame, cleanup: ExitStack) -> list[str]:
        """Build DELETE statements that match `keys` with null-safe equality.

        A predicate like `a = b OR both are null` would prevent the database from using an index or a
        hash join, so one statement is generated for each combination of null columns found in `keys`.
        """
        keys = materialize(keys.distinct())
        null_mask_expr = array(*[key.isNull() for key in cols(keys.columns)])
        max_length_expr = greatest(
            lit(1),
            *[F.max(octet_length(key.cast("string"))) for key in cols(keys.columns)],
        )
        statements = []
        for null_mask, max_length in (
            keys.groupBy(null_mask_expr).agg(max_length_expr).collect()
        ):
            non_null_columns = [
                name for name, is_null in zip(keys.columns, null_mask) if not is_null
            ]
            conditions = [
                f"{quote(name)} IS NULL"
                for name in keys.columns
                if name not in non_null_columns
            ]
            if non_null_columns:
                matching_keys = keys.filter(null_mask_expr == lit(null_mask)).select(
                    cols(non_null_columns)
                )
                conditions.append(self._is_among(matching_keys, max_length, cleanup))
            statements.append(
                f"DELETE FROM {self._sql_name} WHERE {' AND '.join(conditions)}"
            )
        return statements

    def _is_among(
        self, keys: DataFrame, varchar_length: int, cleanup: ExitStack
    ) -> str:
        """Upload non-null keys to a work table and return an EXISTS predicate matching rows with those keys."""
        dialect = self._connection.dialect
        aliases = {field.name: f"key_{i}" for i, field in enumerate(keys.schema)}
        string_columns = [
            field.name
            for field in keys.schema
            if isinstance(field.dataType, StringType)
        ]
        options = {}
        if dialect.text_is_lob and string_columns:
            options["createTableColumnTypes"] = ", ".join(
                f"{aliases[name]} VARCHAR({varchar_length})" for name in string_columns
            )
        work_table = self._work_table(keys.toDF(*aliases.values()), cleanup, **options)
        if dialect.needs_key_index:
            index_columns_sql = ", ".join(map(quote, aliases.values()))
            self.database.execute(
                f"CREATE INDEX {quote(_generate_work_table_name())} ON {work_table} ({index_columns_sql})"
            )
        join_conditions = [
            (
                dialect.same_text if name in string_columns else "{key} = {stored}"
            ).format(key=f"k.{quote(alias)}", stored=f"{self._sql_name}.{quote(name)}")
            for name, alias in aliases.items()
        ]
        return f"EXISTS (SELECT 1 FROM {work_table} k WHERE {' AND '.join(join_conditions)})"

    def _work_table(self, rows: DataFrame, cleanup: ExitStack, **options: str) -> str:
        table = self.database.table(_generate_work_table_name())
        cleanup.callback(table._drop)
        table.replace(rows, **options)
        return table._sql_name

    def _drop(self) -> None:
        if self._exists():
            self.database.execute(f"DROP TABLE {self._sql_name}")

    def _exists(self) -> bool:
        with self._connection.open(self.database.spark) as conn:
            # getTables treats the name as a LIKE pattern, where `_` matches any character.
            tables = conn.getMetaData().getTables(
                conn.getCatalog(), conn.getSchema(), self.name, None
            )
            while tables.next():
                if tables.getString("TABLE_NAME") == self.name:
                    return True
            return False

    def _generated_columns(self) -> list[str]:
        with self._connection.open(self.database.spark) as conn:
            metadata = conn.prepareStatement(
                f"SELECT * FROM {self._sql_name}"
            ).getMetaData()
            column_indexes = range(1, metadata.getColumnCount() + 1)
            return [
                metadata.getColumnName(i)
                for i in column_indexes
                if metadata.isAutoIncrement(i)
            ]

    def _read_tasks(self, row_count: int) -> int:
        return min(
            self._connection.parallelism, math.ceil(row_count / _ROWS_PER_READ_TASK)
        )

    def _reader(self) -> DataFrameReader:
        return self.database.spark.read.format("jdbc").options(
            **self._address(),
            fetchsize=self._connection.batch_size,
            preferTimestampNTZ=True,
            pushDownPredicate=not self._connection.dialect.text_is_lob,
        )

    def _save(self, rows: DataFrame, mode: str, **options: str) -> None:
        tuning_options = {
            "batchsize": self._connection.batch_size,
            "numPartitions": self._connection.parallelism,
        }
        rows.write.format("jdbc").options(
            **self._address(), **tuning_options, **options
        ).mode(mode).save()

    def _address(self) -> dict[str, str]:
        return {
            **self._connection.properties,
            "url": self._connection.url,
            "dbtable": self._sql_name,
        }


def quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _generate_work_table_name() -> str:
    return f"work_{uuid.uuid4().hex}"
