"""Warehouse maintenance between loads: compaction, run rollback and key map recovery."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from martwright.columns import ROW_NO, RUN_NO, col
from martwright.functions.ids import id_to_binary
from martwright.model import TableSpec, get_id_owner_tables
from martwright.operators.keys import HASHED_ID, SURROGATE_ID, pack_ids
from martwright.operators.shaping import union_by_name
from martwright.plans.conform import Tables
from martwright.plans.load import Warehouse
from martwright.runtime import map_concurrently
from martwright.sources.parquet_tables import Folder, ParquetTable


class CompactionResult(NamedTuple):
    """Compaction statistics and obsolete folders for one table."""

    files_before: int
    files_after: int
    bytes_after: int
    obsolete_folders: list[str]


def compact(warehouse: Warehouse) -> dict[str, CompactionResult]:
    """Merge each table's small files, drop superseded rows and sort by the load key.

    Table contents are unchanged, no files are deleted, and already compacted tables are not rewritten.
    Compacted runs can no longer be rolled back with `retract`.
    """
    tables = _get_parquet_tables(warehouse)

    def compact_table(spec: TableSpec) -> CompactionResult:
        table = tables[spec]
        files_before = table.storage().files
        # Including `row_no` in the sort lets rows with the same load key span multiple files.
        table.compact(
            order=[
                name
                for name in (*spec.load_key, ROW_NO)
                if name in table.schema().names
            ]
        )
        return CompactionResult(
            files_before, *table.storage(), table.obsolete_folders()
        )

    return {
        spec.name: result
        for spec, result in map_concurrently(compact_table, tables).items()
    }


def retract(warehouse: Warehouse, run_no: int) -> None:
    """Roll back a run: remove its rows and restore those it replaced, unless a later run wrote the same key.

    No rows are copied, key maps keep all surrogate ids, and deletes don't cascade to child rows from
    other runs. Each table commits separately, children first. Rerun to complete an interrupted rollback.
    """
    for table in reversed(_get_parquet_tables(warehouse).values()):
        table.undo(col(RUN_NO) == run_no)


def recover_key_maps(warehouse: Warehouse, source_tables: Tables) -> dict[str, int]:
    """Restore the entries missing from lost or stale key maps and return their count per id column.

    Stored rows are joined to source rows on `row_no` to pair surrogate ids with hashed ids, so
    `source_tables` must have the same row numbers as at load time. If the recovered entries conflict
    with each other or a key map, nothing is written. Lost surrogate ids with no stored row stay unused.
    """
    stored = warehouse.read()
    key_store = warehouse.keys

    def find_missing_entries(name: str) -> DataFrame:
        entries = [
            stored[spec.name]
            .select(ROW_NO, RUN_NO, col(name).alias(SURROGATE_ID))
            .join(
                source_tables[spec.name].select(
                    ROW_NO, id_to_binary(name).alias(HASHED_ID)
                ),
                ROW_NO,
            )
            .drop(ROW_NO)
            for spec in warehouse.model
            if name in spec.id_columns and spec.name in stored
        ]
        return key_store.lacking(
            name,
            union_by_name(
                [pack_ids(key_store.read(name).limit(0), [HASHED_ID]), *entries]
            ),
            packed=True,
        )

    recovered = map_concurrently(
        find_missing_entries, get_id_owner_tables(warehouse.model)
    )
    map_concurrently(
        lambda name: key_store.folder.table(name).append(recovered[name]), recovered
    )
    warehouse.require_key_maps()
    return map_concurrently(lambda name: recovered[name].count(), recovered)


def _get_parquet_tables(warehouse: Warehouse) -> dict[TableSpec, ParquetTable]:
    if not isinstance(warehouse.zone, Folder):
        raise ValueError(
            "This needs a warehouse in a folder; a database looks after its own storage and history"
        )
    return {
        spec: table
        for spec in warehouse.model
        if (table := warehouse.table(spec)).schema()
    }
