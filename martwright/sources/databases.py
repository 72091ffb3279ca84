"""JDBC connections and dialect-specific SQL fragments."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from martwright.runtime import is_local_mode


@dataclass(frozen=True)
class Dialect:
    """SQL fragments for a database dialect. The defaults are standard SQL.

    Attributes:
        add_column: The `ALTER TABLE` action that adds a column.
        add_identity: The `ALTER TABLE` action that adds an identity column.
        same_text: A string equality predicate that is sensitive to case and trailing spaces.
        text_is_lob: Whether Spark's string columns are LOBs, which can't be compared or indexed without a cast.
        needs_key_index: Whether uploaded keys need an index to keep a delete from scanning them for each target row.
    """

    add_column: str = "ADD COLUMN {column} {type}"
    add_identity: str = "ADD COLUMN {column} BIGINT GENERATED ALWAYS AS IDENTITY"
    same_text: str = "{key} = {stored}"
    text_is_lob: bool = False
    needs_key_index: bool = False


_DIALECTS = {
    "derby": Dialect(
        same_text="{key} = CAST({stored} AS VARCHAR(32672)) AND LENGTH({key}) = LENGTH({stored})",
        text_is_lob=True,
        needs_key_index=True,
    ),
    "sqlserver": Dialect(
        add_column="ADD {column} {type}",
        add_identity="ADD {column} BIGINT IDENTITY(1, 1)",
        same_text="{key} + N'|' = ({stored} + N'|') COLLATE Latin1_General_100_BIN2",
    ),
}
# The SQLSTATE that Derby raises after successfully dropping a database.
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Connection:
    """JDBC connection settings.

    Attributes:
        url: A JDBC URL.
        properties: JDBC properties, such as `user` and `password`.
        parallelism: Maximum number of concurrent tasks reading or writing a table.
        batch_size: Rows per round trip.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    parallelism: int = 8
    batch_size: int = 1000

    @property
    def dialect(self) -> Dialect:
        return _DIALECTS.get(self.url.split(":")[1], Dialect())

    def type_name(self, spark: SparkSession, data_type: DataType) -> str:
        """Return the SQL type that Spark maps `data_type` to when creating a table in this database."""
        sql = spark._jvm.org.apache.spark.sql
        arguments = sql.types.DataType.fromJson(
            data_type.json()
        ), sql.jdbc.JdbcDialects.get(self.url)
        return sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            *arguments
        ).databaseTypeDefinition()

    def open(self, spark: SparkSession) -> "closing[JavaObject]":
        """Open a `java.sql.Connection` for statements that Spark can't issue. It is not used to transfer rows."""
        java_properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            java_properties.setProperty(name, value)
        return closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, java_properties)
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Connection]:
    """Create a temporary in-memory Derby database for running the SQL jobs without a server.

    The database exists only in the driver JVM, so tasks can access it only in local mode.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "Executors can't reach an embedded database. Pass a connection to a database server"
        )
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    with Connection(url, {"create": "true"}).open(spark):
        pass
    try:
        yield Connection(url)
    finally:
        try:
            Connection(url, {"drop": "true"}).open(spark)
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
