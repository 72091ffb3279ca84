"""Surrogate key maps for a model, built from scratch or persisted across runs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from martwright.columns import ROW_NO, RUN_NO, col
from martwright.functions.ids import id_from_binary
from martwright.operators.keys import (
    HASHED_ID,
    SURROGATE_ID,
    assign_surrogate_keys,
    pack_ids,
)
from martwright.operators.matching import filter_existing_rows, new_rows
from martwright.operators.shaping import align_to_schema, create_empty_df, union_by_name
from martwright.runtime import map_concurrently, materialize_as_parquet
from martwright.sources.parquet_tables import Folder
from martwright.sources.tables import Table

_KEY_MAP = (
    StructType()
    .add(SURROGATE_ID, LongType())
    .add(HASHED_ID, StringType())
    .add(RUN_NO, IntegerType())
)


class StaleKeyMapsError(RuntimeError):
    """The key maps of `id_columns` are missing surrogate keys already in use, which a load would reassign."""

    def __init__(self, id_columns: Sequence[str]) -> None:
        super().__init__(
            f"The key maps of {', '.join(id_columns)} don't cover the warehouse. Restore or recover them"
        )
        self.id_columns = tuple(id_columns)


def build_key_maps(owner_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build a key map for each id column from the table that owns it."""
    return map_concurrently(
        lambda id_column: assign_surrogate_keys(owner_tables[id_column], id_column),
        owner_tables,
    )


@dataclass(frozen=True)
class KeyStore:
    """Persists one key map per id column, so surrogate keys stay stable regardless of later input order.

    Extending a map is idempotent, so it is safe to retry after a failure.
    """

    folder: Folder

    def read(self, id_column: str, only_for: Sequence[DataFrame] = ()) -> DataFrame:
        """Read an id column's key map, with the `run_no` that assigned each key. The map is initially empty.

        Pass DataFrames that are small relative to the map in `only_for`. The map is then filtered to
        their ids once, so downstream steps shuffle only that subset.
        """
        table = self.folder.table(id_column)
        if table.schema() is None:
            return create_empty_df(self.folder.spark, _KEY_MAP)
        if not only_for:
            return table.read()
        ids = union_by_name(
            df.select(col(id_column).cast("string").alias(HASHED_ID)) for df in only_for
        )
        return materialize_as_parquet(
            filter_existing_rows(table.read(), ids, [HASHED_ID])
        )

    def extend(
        self,
        id_column: str,
        df: DataFrame,
        order: str | Column = ROW_NO,
        *,
        only_for: Sequence[DataFrame] = (),
        dry_run: bool = False,
    ) -> DataFrame:
        """Assign surrogate keys to new ids in `df`, persist them unless `dry_run` is set, and return the map.

        `only_for` works as in `read` and, if given, must include `df`.
        """
        table = self.folder.table(id_column)
        existing_keys = self.read(id_column, only_for)
        start = self._next_number(id_column)
        new_keys = align_to_schema(
            assign_surrogate_keys(
                df, id_column, order=order, known=existing_keys, start=start
            ),
            _KEY_MAP,
        )
        if not dry_run:
            table.append(new_keys)
        return (
            existing_keys.unionByName(new_keys) if only_for or dry_run else table.read()
        )

    def extend_all(self, owner_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Extend each id column's key map with the ids from the table that owns it."""
        return map_concurrently(
            lambda id_column: self.extend(id_column, owner_tables[id_column]),
            owner_tables,
        )

    def covers(self, id_column: str, tables: Sequence[Table]) -> bool:
        """Return whether the key map contains every surrogate key that `tables` use in `id_column`.

        Keys are assigned contiguously, so comparing maximums is usually sufficient. Individual keys are
        looked up only if that check fails or a recovery has left gaps in the sequence.
        """
        key_count = self.folder.table(id_column).count()
        contiguous_bound = key_count if key_count == self._next_number(id_column) else 0
        tables_to_check = [
            table
            for table in tables
            if (max_key := table.highest(id_column)) is not None
            and max_key >= contiguous_bound
        ]
        if not tables_to_check:
            return True
        used_keys = union_by_name(
            table.read().select(col(id_column).alias(SURROGATE_ID))
            for table in tables_to_check
        )
        return new_rows(
            used_keys.dropna().distinct(), self.read(id_column), [SURROGATE_ID]
        ).isEmpty()

    def lacking(
        self, id_column: str, entries: DataFrame, *, packed: bool = False
    ) -> DataFrame:
        """Return the `entries` missing from the key map. Raise if any conflicts with the map or another entry.

        Ids are returned as strings, even if the input is `packed`.
        """
        existing_keys = pack_ids(self.read(id_column), [HASHED_ID])
        combined_df = align_to_schema(
            entries if packed else pack_ids(entries, [HASHED_ID]), existing_keys.schema
        )
        combined_df = combined_df.withColumn("known", lit(False)).unionByName(
            existing_keys.withColumn("known", lit(True))
        )
        mappings = materialize_as_parquet(
            combined_df.groupBy(SURROGATE_ID, HASHED_ID).agg(
                F.min(RUN_NO).alias(RUN_NO), bool_or("known").alias("known")
            )
        )
        for key_column, display_expr in [
            (SURROGATE_ID, col(SURROGATE_ID)),
            (HASHED_ID, id_from_binary(HASHED_ID)),
        ]:
            if (
                conflict := mappings.groupBy(key_column)
                .count()
                .filter("count > 1")
                .select(display_expr.alias(key_column))
                .first()
            ):
                raise ValueError(
                    f"The {key_column} {conflict[key_column]!r} would be in the key map of {id_column} twice"
                )
        return (
            mappings.filter("NOT known")
            .drop("known")
            .withColumn(HASHED_ID, id_from_binary(HASHED_ID))
        )

    def _next_number(self, id_column: str) -> int:
        max_key = self.folder.table(id_column).highest(SURROGATE_ID)
        return 0 if max_key is None else max_key + 1
