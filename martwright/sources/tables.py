"""Storage interfaces used by the jobs, implemented by both file-based and SQL tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


class Table(ABC):
    """A persistent table that supports one writer at a time.

    Appends, upserts and deletes are atomic. Columns are matched by name: a column missing from
    the input is filled with nulls, and a column missing from the table raises an error.
    """

    @abstractmethod
    def schema(self) -> StructType | None:
        """Return the schema, or None if the table doesn't exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    @abstractmethod
    def count(self) -> int:
        """Return the row count, or 0 if the table doesn't exist."""

    @abstractmethod
    def highest(self, column: str) -> int | None:
        """Return an upper bound on an integer column's values, or None if it has never held a value."""

    @abstractmethod
    def create(self, schema: StructType, identity: str | None = None) -> None:
        """Create an empty table if it doesn't exist.

        `identity` adds an auto-generated identity column. Its values are positive and never reused,
        and those of a later write exceed all earlier ones. They may have large gaps.
        """

    @abstractmethod
    def add_columns(self, columns: Sequence[StructField]) -> None:
        """Add any of `columns` that are missing from the table. They are null in existing rows."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with those of `rows`."""

    @abstractmethod
    def delete(self, keys: DataFrame) -> None:
        """Delete rows that match a row of `keys` on all its columns. As in SQL, nulls never match."""

    @abstractmethod
    def adding(
        self, rows: DataFrame, replacing: Sequence[str] = ()
    ) -> AbstractContextManager:
        """Return a context manager that stages `rows` on entry and commits them on a clean exit.

        Existing rows that match a new row on the `replacing` key columns are deleted in the same commit.
        Matching is null-safe; otherwise, reloading the same data would duplicate rows with null keys.
        """

    def append(self, rows: DataFrame) -> None:
        with self.adding(rows):
            pass

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """For each key in `rows`, replace all existing rows with all incoming rows for that key."""
        with self.adding(rows, replacing=keys):
            pass


class Zone(Protocol):
    """A storage area for tables, such as staging or the warehouse."""

    spark: SparkSession

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""

    def row_counts(self, names: Sequence[str]) -> dict[str, int]:
        """Return `Table.count` for each of the named tables."""
