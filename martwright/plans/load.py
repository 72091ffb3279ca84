"""Load conformed tables into a warehouse by appending new keys or upserting."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import dayofmonth, lit, month, struct, when, year
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from martwright.columns import EXPORT_DATE, LINEAGE_COLUMNS, ROW_NO, RUN_NO, col
from martwright.model import Model, TableSpec, get_id_owner_tables
from martwright.operators.joins import find_hot_keys
from martwright.operators.keys import SURROGATE_ID, KeyMaps
from martwright.operators.matching import count_changes, filter_existing_rows
from martwright.operators.shaping import drop_columns, union_with_source_label
from martwright.plans.conform import (
    Tables,
    TimeColumns,
    resolve_time_columns,
    get_cleanable_columns,
    conform_table,
    conform_tables,
    get_dedup_columns,
    get_owner_tables,
    prune_key_maps,
)
from martwright.plans.key_maps import KeyStore, StaleKeyMapsError
from martwright.runtime import commit_in_order, map_concurrently, run_concurrently
from martwright.sources.parquet_tables import Folder
from martwright.sources.tables import Table, Zone

_TIME_TYPES = (TimestampNTZType, TimestampType)
_DELTA_SHARE = 0.1


@dataclass(frozen=True)
class Warehouse:
    """A model's target tables and their surrogate key maps.

    A load writes the key maps first, then commits each table, parents before children. It keeps no
    other state, so an interrupted load can be completed by rerunning it. Each row records the `run_no`
    that wrote it and its source `row_no`, unless the table was created without these lineage columns.
    """

    model: Model
    zone: Zone
    keys: KeyStore

    @classmethod
    def in_folder(cls, model: Model, folder: Folder) -> "Warehouse":
        return cls(model, folder, KeyStore(folder / "key_maps"))

    def table(self, spec: TableSpec) -> Table:
        return self.zone.table(spec.warehouse_name)

    def read(self) -> dict[str, DataFrame]:
        """Read the existing tables, keyed by source name."""
        tables = {spec.name: self.table(spec) for spec in self.model}
        return {name: table.read() for name, table in tables.items() if table.schema()}

    def row_counts(self) -> dict[str, int]:
        counts = self.zone.row_counts([spec.warehouse_name for spec in self.model])
        return {spec.name: counts[spec.warehouse_name] for spec in self.model}

    def evolved_model(self) -> Model:
        """Return the model with the columns added by schema evolution, using the types expected in exports."""

        def evolve_spec(spec: TableSpec) -> TableSpec:
            stored_fields = [
                field
                for field in self.table(spec).schema() or []
                if field.name not in (*LINEAGE_COLUMNS, spec.identity)
            ]
            return spec.with_columns(
                StructField(
                    field.name,
                    (
                        StringType()
                        if isinstance(field.dataType, _TIME_TYPES)
                        else field.dataType
                    ),
                )
                for field in stored_fields
            )

        return [evolve_spec(spec) for spec in self.model]

    def require_key_maps(self) -> None:
        """Raise `StaleKeyMapsError` if a stored id is missing from its key map, e.g. if the map folder was lost."""
        tables = {
            spec: table for spec in self.model if (table := self.table(spec)).schema()
        }

        def is_covered(name: str) -> bool:
            return self.keys.covers(
                name,
                [table for spec, table in tables.items() if name in spec.id_columns],
            )

        stale = [
            name
            for name, covered in map_concurrently(
                is_covered, get_id_owner_tables(self.model)
            ).items()
            if not covered
        ]
        if stale:
            raise StaleKeyMapsError(stale)

    def create(self, times: TimeColumns) -> None:
        """Create any missing tables from the declared schemas before the first load."""
        for spec in self.model:
            types = {
                field.name: field.dataType
                for field in spec.schema
                if field.name not in spec.withheld
            }
            types |= {name: LongType() for name in spec.id_columns}
            types |= {
                name: TimestampNTZType() for name in times[spec.name] if name in types
            }
            types = {ROW_NO: LongType(), **types, RUN_NO: IntegerType()}
            self.table(spec).create(
                StructType([StructField(*field) for field in types.items()]),
                spec.identity,
            )

    def load(
        self,
        staged: Tables,
        run_no: int,
        *,
        times: TimeColumns | None = None,
        upsert: bool = False,
        strict: bool = False,
        delta: bool = False,
        evolving: bool = False,
    ) -> None:
        """Conform some or all staged tables and append the rows with new load keys.

        Args:
            times: Timestamp columns for tables that don't exist yet. Inferred from the data if omitted.
            upsert: Write all conformed rows, replacing existing rows with the same load key.
            strict: Enforce referential integrity by dropping orphan rows.
            delta: The staged tables hold an incremental batch rather than a full snapshot. The result is
                the same, but existing keys are filtered by the incoming keys instead of being shuffled.
            evolving: Add new staged columns to the target table instead of rejecting them.
        """
        staged = {
            name: df.withColumn(RUN_NO, lit(run_no)) for name, df in staged.items()
        }
        key_maps, times = run_concurrently(
            lambda: self._key_maps(staged, delta=delta),
            lambda: self._times(staged, times),
        )
        if strict:
            key_maps = prune_key_maps(self.model, staged, key_maps, times, self.read())

        def prepare_rows(spec: TableSpec) -> DataFrame:
            df = _blank_withheld_columns(staged[spec.name], spec, times[spec.name])
            existing_df = None if upsert else self._stored_rows(spec, key_maps, delta)
            return conform_table(
                df,
                spec,
                key_maps,
                times[spec.name],
                stored=existing_df,
                mostly_stored=not delta,
                any_partitioning=True,
            )

        self._store(staged, prepare_rows, upsert=upsert, evolving=evolving)

    def catch_up(
        self, staged: Tables, *, times: TimeColumns | None = None, delta: bool = False
    ) -> None:
        """Backfill rows by `export_date`, with the same result as loading each day separately in order.

        Each day gets a run number such as 20240307. A year of daily batches takes one pass rather than 365.
        """
        run_no = (
            year(EXPORT_DATE) * 10_000
            + month(EXPORT_DATE) * 100
            + dayofmonth(EXPORT_DATE)
        )
        staged = {name: df.withColumn(RUN_NO, run_no) for name, df in staged.items()}
        key_maps, times = self._key_maps(
            staged, struct(RUN_NO, ROW_NO), delta=delta
        ), self._times(staged, times)

        def prepare_rows(spec: TableSpec) -> DataFrame:
            df = _blank_withheld_columns(staged[spec.name], spec, times[spec.name])
            existing_df = self._stored_rows(spec, key_maps, delta)
            return conform_table(
                df,
                spec,
                key_maps,
                times[spec.name],
                run_by_run=True,
                first_run_wins=True,
                stored=existing_df,
                any_partitioning=True,
            )

        self._store(staged, prepare_rows)

    def preview(self, staged: Tables, *, times: TimeColumns | None = None) -> DataFrame:
        """Dry-run a load and return change counts per staged table. See `count_changes` for the columns."""
        key_maps = self._key_maps(staged, dry_run=True)
        stored = self.read()
        conformed = conform_tables(
            self.model, staged, key_maps, self._times(staged, times)
        )

        def count_table_changes(spec: TableSpec) -> DataFrame:
            df = drop_columns(conformed[spec.name], *spec.withheld)
            return count_changes(df, stored.get(spec.name, df.limit(0)), spec.load_key)

        return union_with_source_label(
            {
                spec.name: count_table_changes(spec)
                for spec in self.model
                if spec.name in staged
            }
        )

    def _key_maps(
        self,
        staged: Tables,
        order: str | Column = ROW_NO,
        *,
        delta: bool = False,
        dry_run: bool = False,
    ) -> KeyMaps:
        """Return all key maps, extended with the staged ids."""
        self.require_key_maps()
        owners = get_owner_tables(self.model, staged)
        staged_specs = [spec for spec in self.model if spec.name in staged]

        def resolve_key_map(name: str) -> DataFrame:
            referencing_dfs = (
                [staged[spec.name] for spec in staged_specs if name in spec.id_columns]
                if delta
                else []
            )
            if name not in owners:
                return self.keys.read(name, only_for=referencing_dfs)
            return self.keys.extend(
                name, owners[name], order, only_for=referencing_dfs, dry_run=dry_run
            )

        return map_concurrently(resolve_key_map, get_id_owner_tables(self.model))

    def _times(self, staged: Tables, times: TimeColumns | None) -> TimeColumns:
        known_times = dict(times or {})
        for spec in self.model:
            if schema := self.table(spec).schema():
                known_times[spec.name] = [
                    field.name
                    for field in schema
                    if isinstance(field.dataType, _TIME_TYPES)
                ]
            if spec.name in known_times and spec.name in staged:
                new_columns = [
                    name
                    for name in staged[spec.name].columns
                    if not schema or name not in schema.names
                ]
                known_times[spec.name] = [
                    *known_times[spec.name],
                    *spec.added_times(new_columns),
                ]
        return resolve_time_columns(self.model, staged, known_times)

    def _stored_rows(
        self, spec: TableSpec, key_maps: KeyMaps, delta: bool
    ) -> DataFrame | None:
        """Return the existing rows to deduplicate a batch against, or None if the table doesn't exist."""
        table = self.table(spec)
        leading_key = spec.load_key[0]
        if table.schema() is None:
            return None
        df = table.read()
        if delta and leading_key in spec.id_columns:
            incoming_keys = key_maps[leading_key].select(
                col(SURROGATE_ID).alias(leading_key)
            )
            df = filter_existing_rows(
                df,
                incoming_keys,
                [leading_key],
                nulls_match=False,
                hot=find_hot_keys(df, leading_key),
            )
        return df

    def _store(
        self,
        staged: Tables,
        prepare_rows: Callable[[TableSpec], DataFrame],
        *,
        upsert: bool = False,
        evolving: bool = False,
    ) -> None:
        def prepare_write(spec: TableSpec) -> AbstractContextManager:
            table = self.table(spec)
            df = drop_columns(prepare_rows(spec), *spec.withheld)
            table.create(df.schema, spec.identity)
            df = df.drop(*set(LINEAGE_COLUMNS).difference(table.schema().names))
            if evolving:
                table.add_columns(df.schema.fields)
            return table.adding(df, replacing=spec.load_key if upsert else ())

        commit_in_order(
            prepare_write, [spec for spec in self.model if spec.name in staged]
        )


def should_use_delta_load(
    delivered: Mapping[str, int], stored: Mapping[str, int]
) -> bool:
    """Return whether a batch's row count is small enough relative to the warehouse to benefit from `delta`."""
    return sum(delivered.values()) < _DELTA_SHARE * sum(stored.values())


def _blank_withheld_columns(
    rows: DataFrame, spec: TableSpec, times: Sequence[str]
) -> DataFrame:
    """Blank the withheld string columns that are only needed for null checks, to reduce shuffle size."""
    required = {*get_dedup_columns(rows, spec), *spec.load_key, *times}
    to_blank = [
        name
        for name in get_cleanable_columns(rows, spec)
        if name in spec.withheld and name not in required
    ]
    return (
        rows.withColumns({name: when(col(name).isNotNull(), "") for name in to_blank})
        if to_blank
        else rows
    )
