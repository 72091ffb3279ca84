"""Helpers for running NumPy code on size-bounded batches in Spark tasks and materializing results between jobs."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, shiftrightunsigned, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.arrays import lengths_to_offsets, run_offsets
from martwright.runtime import new_scratch_path

# Column values in schema order.
Columns = Sequence[np.ndarray | pa.Array | Sequence]
BatchFn = Callable[[pa.RecordBatch], Columns]
MaterializeFn = Callable[[DataFrame], DataFrame]

BATCH_BYTES = 1 << 20

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep row groups small: readers load a whole row group into memory, and a single row can be several megabytes.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def with_batch_columns(
    rows: DataFrame,
    inputs: Sequence[str | Column],
    schema: str,
    func: BatchFn,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `func` to `inputs`. Other columns stay in the JVM."""
    to_batch = _batch_maker(rows.sparkSession, schema)

    def annotate_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(
            map(pa.RecordBatch.from_struct_array, arrays), batch_bytes
        ):
            yield to_batch(func(batch)).to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    batch_udf = arrow_udf(
        annotate_batches, StructType.fromDDL(schema)
    ).asNondeterministic()
    result_col = unique_column_name(rows, "result")
    annotated = rows.withColumn(result_col, batch_udf(struct(*inputs)))
    return annotated.withColumns(
        {name: col(result_col)[name] for name in batch_udf.returnType.names}
    ).drop(result_col)


def map_batches(
    rows: DataFrame, schema: str, func: BatchFn, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Map each batch of about `batch_bytes` to any number of rows. Use `batch_bytes=1` for single-row batches."""
    to_batch = _batch_maker(rows.sparkSession, schema)
    return rows.mapInArrow(
        lambda batches: (
            to_batch(func(b)) for b in _split_batches(batches, batch_bytes)
        ),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    schema: str,
    func: Callable[[pa.Table], Columns],
) -> DataFrame:
    """Group by `keys` and map each group to any number of rows. The caller must bound the group size."""
    to_batch = _batch_maker(rows.sparkSession, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(to_batch(func(group))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    schema: str,
    func: Callable[[pa.Table, pa.Table], Columns],
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `key`."""
    to_batch = _batch_maker(left.sparkSession, schema)
    grouped = left.groupBy(key).cogroup(right.groupBy(key))
    return grouped.applyInArrow(
        lambda lhs, rhs: pa.table(to_batch(func(lhs, rhs))), schema
    )


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` to shared storage so they survive executor loss, and clean up the job's shuffle files."""
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "corpus")
    )
    previous_setting = spark.conf.get(_FREE_SHUFFLE_FILES)
    spark.conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes DataFrames in a temporary directory, which is deleted on exit."""
    folder = new_scratch_path(spark, "corpus-steps")
    try:
        yield lambda rows: store(rows, folder)
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def document_version_hash() -> Column:
    """Return a 32-bit document hash that also distinguishes different texts with the same `doc_id`."""
    return shiftrightunsigned(xxhash64("doc_id", "text"), 32)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _batch_maker(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts a task's output columns to a record batch matching `schema`."""
    _ship_package_to_workers(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return to_batch


def _ship_package_to_workers(spark: SparkSession) -> None:
    """Add the source root to the workers' PYTHONPATH so they can import the package even if it isn't installed."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _row_byte_offsets(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return lengths_to_offsets(sizes)


def _split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that none exceeds `target_bytes` by more than the size of its last row."""
    for batch in batches:
        for start, end in pairwise(
            run_offsets(_row_byte_offsets(batch)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)
