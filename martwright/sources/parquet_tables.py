"""Parquet tables with atomic appends, upserts and deletes.

Plain Parquet has no transactions: a failed append leaves files behind, and an overwrite destroys its own
input. Each write therefore goes to a new directory and is committed by a small version file listing the
writes that make up the table. Readers see only what the latest version lists.

    <table>/versions/00000002.json
    <table>/data/<write id>/part-*.parquet

Upserts and deletes are merge-on-read: they write only the incoming rows or keys. Readers filter out the
older rows with those keys until compaction removes them permanently.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull
from pyspark.sql.types import (
    IntegerType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from martwright.columns import cols, quoted
from martwright.operators.joins import find_hot_keys_if_large, join_on_keys
from martwright.operators.ordering import generate_unique_ids
from martwright.operators.shaping import align_to_schema, create_empty_df
from martwright.sources.filesystem import Location
from martwright.sources.tables import Table

FILE_BYTES = 128 << 20

# Metadata column that records the table version in which each row was written.
_WRITE_NO = "_write_no"
# Streaming tables have no separate compaction job, so they auto-compact after this many writes.
_MOST_STREAMED_WRITES = 200


class StorageStats(NamedTuple):
    files: int
    bytes: int


@dataclass(frozen=True)
class _Write:
    """A directory of rows that supersede older rows with the same `key`. A delete's rows are only tombstones."""

    number: int
    folder: str
    rows: int
    key: Sequence[str] = ()
    is_deletion: bool = False
    is_compaction: bool = False


@dataclass(frozen=True)
class _Version:
    number: int
    columns: dict
    writes: Sequence[_Write] = ()
    identity: str | None = None
    # High-water marks: the maximum value ever written to each integer column.
    highest: Mapping[str, int] = field(default_factory=dict)
    last_batch: int = -1

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns).toNullable()

    @property
    def removals(self) -> list[_Write]:
        """The upserts and deletes that may supersede older rows."""
        return [write for write in self.writes[1:] if write.key]


class ParquetTable(Table):
    """A versioned Parquet table in a directory. `read` returns a snapshot that is unaffected by later writes."""

    def __init__(
        self, spark: SparkSession, path: str, batch_id: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._batch_id = batch_id
        self._versions = Location(spark, f"{self.path}/versions")

    def in_batch(self, batch_id: int) -> "ParquetTable":
        """Return a table handle for one idempotent write in a micro-batch. The write is a no-op on replay."""
        return ParquetTable(self.spark, self.path, batch_id)

    def schema(self) -> StructType | None:
        version = self._latest()
        return version.schema if version else None

    def read(self) -> DataFrame:
        return self._rows(self._existing())

    def count(self) -> int:
        version = self._latest()
        if version is None:
            return 0
        if version.removals:
            return self._rows(version).count()
        return sum(write.rows for write in version.writes if not write.is_deletion)

    def highest(self, column: str) -> int | None:
        version = self._latest()
        return version.highest.get(column) if version else None

    def create(self, schema: StructType, identity: str | None = None) -> None:
        if self._latest() is None:
            identity_fields = [StructField(identity, LongType())] if identity else []
            self._publish(
                _Version(
                    1,
                    StructType([*identity_fields, *schema]).jsonValue(),
                    identity=identity,
                )
            )

    def add_columns(self, columns: Sequence[StructField]) -> None:
        version = self._existing()
        if new_columns := [
            column for column in columns if column.name not in version.schema.names
        ]:
            self._commit(
                replace(
                    version,
                    columns=StructType([*version.schema, *new_columns]).jsonValue(),
                )
            )

    def replace(self, rows: DataFrame) -> None:
        version = self._latest() or _Version(0, {})
        if not self._is_replay(version):
            empty_version = _Version(
                version.number, rows.schema.jsonValue(), last_batch=version.last_batch
            )
            self._commit(self._write(empty_version, rows))

    def delete(self, keys: DataFrame) -> None:
        version = self._existing()
        if not self._is_replay(version):
            keys = align_to_schema(
                keys, StructType([version.schema[name] for name in keys.columns])
            ).dropna()
            self._commit_if_changed(
                version, self._write(version, keys, key=keys.columns, is_deletion=True)
            )

    @contextmanager
    def adding(self, rows: DataFrame, replacing: Sequence[str] = ()) -> Iterator[None]:
        version = self._latest() or _Version(0, rows.schema.jsonValue())
        if self._is_replay(version):
            yield
            return
        if version.identity:
            rows = rows.withColumn(
                version.identity,
                generate_unique_ids(version.highest.get(version.identity, 0) + 1),
            )
        staged_version = self._write(
            version, align_to_schema(rows, version.schema), key=list(replacing)
        )
        yield
        self._commit_if_changed(version, staged_version)

    def undo(self, rows: Column) -> None:
        """Roll back the writes whose rows match the `rows` predicate.

        Rows superseded by those writes are restored, unless a later write also superseded them. Rollback is
        only possible before the next compaction, and only if every row in those writes matches.
        """
        version = self._existing()
        match_counts = dict(
            self._written(version).filter(rows).groupBy(_WRITE_NO).count().collect()
        )
        matched_writes = [
            write for write in version.writes if write.number in match_counts
        ]
        if any(
            write.is_compaction or match_counts[write.number] < write.rows
            for write in matched_writes
        ):
            raise ValueError(
                f"These rows of {self.path} have been merged with others, and can't be undone alone"
            )
        if matched_writes:
            self._commit(
                replace(
                    version,
                    writes=[
                        write for write in version.writes if write not in matched_writes
                    ],
                )
            )

    def compact(self, order: Sequence[str] = (), file_bytes: int = FILE_BYTES) -> None:
        """Rewrite the table into files of about `file_bytes` if it has superseded rows or too many small files.

        If `order` is given, range-partition and sort by those columns so that filters on them can skip files.
        """
        while True:
            version, (num_files, total_bytes) = self._existing(), self.storage()
            if not version.removals and num_files <= 1 + 4 * total_bytes // file_bytes:
                return
            rows = self._rows(version)
            num_partitions = max(round(total_bytes / file_bytes), 1)
            if order:
                rows = rows.repartitionByRange(
                    num_partitions, *cols(order)
                ).sortWithinPartitions(*cols(order))
            else:
                rows = rows.repartition(num_partitions)
            self._commit(
                self._write(replace(version, writes=()), rows, is_compaction=True)
            )

    def storage(self) -> StorageStats:
        """Return the number and total size of the data files in the current version."""
        version = self._latest()
        if version is None or not version.writes:
            return StorageStats(0, 0)
        files = self.spark.read.load(self._folders(version.writes), format="binaryFile")
        return StorageStats(*files.agg(F.count("*"), F.sum("length")).first())

    def obsolete_folders(self) -> list[str]:
        """List the unreferenced data directories left by older versions and by failed or empty writes.

        They are never deleted automatically. They can be safely deleted while no job reads or writes the table.
        """
        version = self._latest()
        data_dir = Location(self.spark, f"{self.path}/data")
        referenced = {write.folder for write in version.writes} if version else set()
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names("*")
            if name not in referenced
        ]

    def _rows(self, version: _Version) -> DataFrame:
        if not version.removals:
            return self._written(version).drop(_WRITE_NO)
        # Rows written in or after the last upsert or delete can't be superseded, so they skip the joins.
        last_removal_index = version.writes.index(version.removals[-1])
        rows = self._written(
            replace(version, writes=version.writes[:last_removal_index])
        )
        recent_rows = self._written(
            replace(version, writes=version.writes[last_removal_index:])
        )
        join_keys = list(dict.fromkeys(tuple(write.key) for write in version.removals))
        hot_keys = find_hot_keys_if_large(rows, *join_keys)
        for key in join_keys:
            removals = self._scan(
                version,
                [write for write in version.removals if tuple(write.key) == key],
            )
            latest_removals = removals.groupBy(cols(key)).agg(
                F.max(_WRITE_NO).alias("_replaced_by")
            )
            rows = join_on_keys(
                rows, latest_removals, key, nulls_match=True, hot=hot_keys
            )
            rows = rows.filter(col(_WRITE_NO) >= zeroifnull("_replaced_by")).drop(
                "_replaced_by"
            )
        return rows.unionByName(recent_rows).drop(_WRITE_NO)

    def _written(self, version: _Version) -> DataFrame:
        return self._scan(
            version, [write for write in version.writes if not write.is_deletion]
        )

    def _scan(self, version: _Version, writes: Sequence[_Write]) -> DataFrame:
        schema = version.schema.add(_WRITE_NO, IntegerType())
        return (
            self.spark.read.schema(schema).parquet(*self._folders(writes))
            if writes
            else create_empty_df(self.spark, schema)
        )

    def _folders(self, writes: Sequence[_Write]) -> list[str]:
        return [f"{self.path}/data/{write.folder}" for write in writes]

    def _write(self, version: _Version, rows: DataFrame, **kind: object) -> _Version:
        """Stage rows, counting them during the write, and return the uncommitted version that includes them."""
        write_number = version.number + 1
        folder = uuid.uuid4().hex
        observation = Observation()
        integer_cols = [
            quoted(column.name)
            for column in rows.schema
            if isinstance(column.dataType, IntegralType)
        ]
        observed = rows.observe(
            observation,
            F.count("*").alias(_WRITE_NO),
            *[expr(f"max({c}) AS {c}") for c in integer_cols],
        )
        observed.withColumn(_WRITE_NO, lit(write_number)).write.parquet(
            f"{self.path}/data/{folder}"
        )

        metrics = observation.get
        if not (row_count := metrics.pop(_WRITE_NO)):
            return version
        high_water_marks = {
            name: max(value, version.highest.get(name, value))
            for name, value in metrics.items()
            if value is not None
        }
        writes = [*version.writes, _Write(write_number, folder, row_count, **kind)]
        return replace(
            version, writes=writes, highest={**version.highest, **high_water_marks}
        )

    def _latest(self) -> _Version | None:
        """Return the latest version, if any. Versions are consecutive, so a binary search avoids a full listing."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 4
        number = (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 4 + 1,
                key=lambda n: not self._file(n).exists(),
            )
            - 1
        )
        if not number:
            return None
        metadata = json.loads(self._file(number).read_text())
        return _Version(
            **{**metadata, "writes": [_Write(**write) for write in metadata["writes"]]}
        )

    def _existing(self) -> _Version:
        version = self._latest()
        if version is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return version

    def _is_replay(self, version: _Version) -> bool:
        return self._batch_id is not None and self._batch_id <= version.last_batch

    def _commit_if_changed(self, version: _Version, staged_version: _Version) -> None:
        if staged_version != version or not version.number:
            self._commit(staged_version)
        if (
            self._batch_id is not None
            and len(staged_version.writes) > _MOST_STREAMED_WRITES
        ):
            self.compact()

    def _commit(self, staged_version: _Version) -> None:
        last_batch = (
            staged_version.last_batch if self._batch_id is None else self._batch_id
        )
        self._publish(
            replace(
                staged_version, number=staged_version.number + 1, last_batch=last_batch
            )
        )

    def _publish(self, version: _Version) -> None:
        self._file(version.number).publish_text(json.dumps(asdict(version)))

    def _file(self, number: int) -> Location:
        return self._versions / f"{number:08d}.json"


@dataclass(frozen=True)
class Folder:
    """A storage zone that stores each table in a subdirectory named after it."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{name}")

    def row_counts(self, names: Sequence[str]) -> dict[str, int]:
        return {name: self.table(name).count() for name in names}

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")
