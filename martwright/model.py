"""Specifications for transforming source tables into warehouse tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The schema, keys and load rules for one table.

    Attributes:
        name: The source name used in folders and reports.
        schema: The data columns as exported.
        load_key: A row counts as loaded once the warehouse has a row with this key. It need not be unique.
        dedup_key: The deduplication key. The first row per key is kept. If empty, all columns are used.
        own_id: The hashed ID that this table owns and assigns surrogate keys to.
        foreign_keys: Hashed IDs that other tables own, under the same column names.
        defaults: Fill values for missing data. Rows with a missing value in any other column are dropped.
        time_columns: String columns that hold timestamps, for jobs that don't infer them from the data.
        time_suffix: The name suffix that identifies a new column in an export as a timestamp column.
        withheld: Columns that must be excluded from the warehouse.
        identity: An identity column generated by the warehouse.
        file_format: The export file format, or None if the source is a table.
        file_name: The export's name when it is a single file rather than a folder.
        staging_name: The staging table name. Defaults to `name`.
        warehouse_name: The warehouse table name. Defaults to `name`.
    """

    name: str
    schema: StructType
    load_key: tuple[str, ...]
    dedup_key: tuple[str, ...] = ()
    own_id: str | None = None
    foreign_keys: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    time_columns: tuple[str, ...] = ()
    time_suffix: str = "_at"
    withheld: tuple[str, ...] = ()
    identity: str | None = None
    file_format: Literal["csv", "json"] | None = None
    file_name: str | None = None
    staging_name: str = ""
    warehouse_name: str = ""

    def __post_init__(self) -> None:
        missing_columns = [
            name for name in self.named_columns if name not in self.schema.names
        ]
        if missing_columns:
            raise ValueError(
                f"The rules of {self.name} name columns that its schema lacks: {missing_columns}"
            )
        object.__setattr__(self, "staging_name", self.staging_name or self.name)
        object.__setattr__(self, "warehouse_name", self.warehouse_name or self.name)

    @property
    def id_columns(self) -> tuple[str, ...]:
        """The columns that get surrogate keys."""
        return (self.own_id, *self.foreign_keys) if self.own_id else self.foreign_keys

    @property
    def named_columns(self) -> tuple[str, ...]:
        """The distinct columns referenced by this spec's rules."""
        referenced = [
            *self.load_key,
            *self.dedup_key,
            *self.id_columns,
            *self.defaults,
            *self.time_columns,
            *self.withheld,
        ]
        return tuple(dict.fromkeys(referenced))

    def added_times(self, column_names: Iterable[str]) -> list[str]:
        """Return the new timestamp columns: names that are not in the schema and end in `time_suffix`."""
        return [
            name
            for name in column_names
            if name not in self.schema.names and name.endswith(self.time_suffix)
        ]

    def with_columns(self, columns: Iterable[StructField]) -> "TableSpec":
        """Return a copy of this spec with any new columns appended to its schema."""
        schema = StructType(
            [
                *self.schema,
                *(column for column in columns if column.name not in self.schema.names),
            ]
        )
        return replace(
            self,
            schema=schema,
            time_columns=(*self.time_columns, *self.added_times(schema.names)),
        )


# Warehouse tables in load order: each comes after the tables that its foreign keys reference.
Model = Sequence[TableSpec]


def get_id_owner_tables(model: Model) -> dict[str, TableSpec]:
    """Map each hashed ID column to the table that owns it."""
    owner_tables = {}
    for spec in model:
        unresolved_keys = [
            name for name in spec.foreign_keys if name not in owner_tables
        ]
        if unresolved_keys:
            raise ValueError(
                f"No table before {spec.name} owns its foreign keys {unresolved_keys}"
            )
        if spec.own_id:
            owner_tables[spec.own_id] = spec
    return owner_tables
