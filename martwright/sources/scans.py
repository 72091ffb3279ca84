"""Shared logic for reading CSV and JSON files: malformed record handling, source ordering and type casting.

Each format first parses files into *records*. Records have the same columns for every source, so all
sources in a batch can be numbered together:

    file_path, split_start   the file split the record came from; one task reads each split, in order
    _absent_columns          the columns missing from the file's header
    fields                   the values as strings, in schema order; null if the text contains no record
    fault, column_name       the first validation error and the column it occurred in
    rejected                 true if the record can't be cast to the schema
    raw_text                 the raw text of a malformed record
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from martwright.columns import ABSENT_COLUMNS, ROW_NO, quoted
from martwright.functions.numbers import parse_as
from martwright.operators.ordering import POSITION_BITS, add_row_numbers
from martwright.runtime import materialize, materialize_as_parquet

TOO_MANY_FIELDS = "too_many_fields"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
INVALID_JSON = "invalid_json"
NOT_A_RECORD = "not_a_record"

# Candidate types for schema inference, from narrowest to widest.
INFERABLE_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}

# Takes a Spark reader's `format`, `schema` and options, and returns the files' rows with the `PLACE` columns first.
FileReader = Callable[..., DataFrame]
PLACE = ["file_path", "split_start"]

# About 50 MB at roughly 200 bytes per split.
_MOST_BROADCAST_SPLITS = 250_000
_FEWEST_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class SourceScan:
    """One source's records, numbered by `record_no` and `row_no`, and their target schema."""

    records: DataFrame
    schema: StructType
    size: int

    def accepted(self, *lineage_columns: str | Column) -> DataFrame:
        """Return the accepted records cast to the schema, with `lineage_columns` (default: `row_no`) first.

        Partitions are coalesced so that many small exports don't produce as many small output files.
        """
        typed_columns = [
            expr(
                f"try_cast(fields[{i}] AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            )
            for i, field in enumerate(self.schema)
        ]
        accepted_df = self.records.filter("NOT rejected").select(
            *(lineage_columns or [ROW_NO]), *typed_columns
        )
        return accepted_df.coalesce(self.size // _FEWEST_ROWS_PER_TASK + 1)

    def faulty(self) -> DataFrame:
        """Return the malformed records."""
        return _get_malformed_records(self.records)


@dataclass(frozen=True)
class SourceBatch:
    """Records from several sources, parsed once. Index by source name to get a `SourceScan`.

    `sizes` holds the record count of each source that has at least one record or validation error.
    """

    records: DataFrame
    schemas: Mapping[str, StructType]
    sizes: Mapping[str, int]

    def __getitem__(self, name: str) -> SourceScan:
        return SourceScan(
            self.records.filter(col("source_name") == name),
            self.schemas[name],
            self.sizes.get(name, 0),
        )

    def faulty(self) -> DataFrame:
        """Return the malformed records from all sources."""
        return _get_malformed_records(self.records)

    def rejected(self) -> DataFrame:
        """Return the rows to quarantine: records that can't be cast and text that can't be parsed."""
        return self.faulty().filter("rejected").drop("rejected").hint("rebalance")


def create_batch_reader(
    spark: SparkSession, paths: Sequence[str], chosen: Column | str = "true"
) -> FileReader:
    """Create a reader that loads `paths` recursively, filtering files by the `_metadata` predicate `chosen`."""
    return lambda **options: _with_split_metadata(
        spark.read.load(list(paths), recursiveFileLookup=True, **options).filter(chosen)
    )


def create_stream_reader(
    spark: SparkSession, pattern: str, **pace: object
) -> FileReader:
    """Create a streaming reader that recursively loads new files from paths matching a glob pattern."""
    return lambda **options: _with_split_metadata(
        spark.readStream.load(pattern, recursiveFileLookup=True, **pace, **options)
    )


def validate_records(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Validate field values against the schema and combine the result with the parser's `layout_fault`.

    A record with too few fields is padded with nulls, so it is flagged but not rejected for that alone.
    """
    cast_failures = []
    for i, field in enumerate(schema):
        if field.dataType != StringType():
            raw_value = expr(f"fields[{i}]")
            cast_failures.append(
                when(
                    isnotnull(raw_value) & isnull(parse_as(raw_value, field.dataType)),
                    field.name,
                )
            )
    return parsed_df.withColumn(
        "unreadable", coalesce(*cast_failures, lit(None).cast("string"))
    ).selectExpr(
        *PLACE,
        ABSENT_COLUMNS,
        "fields",
        f"coalesce(layout_fault, IF(unreadable IS NULL, NULL, '{BAD_NUMBER}')) AS fault",
        "IF(layout_fault IS NULL, unreadable, NULL) AS column_name",
        f"unreadable IS NOT NULL OR coalesce(layout_fault != '{TOO_FEW_FIELDS}', false) AS rejected",
        "coalesce(raw_text, IF(unreadable IS NULL, NULL, to_json(fields))) AS raw_text",
    )


def persist_records(records: DataFrame, *, mixed: bool = False) -> DataFrame:
    """Materialize records in the shared folder, capturing the read order, which can't be recovered later.

    If `mixed` is set, the output is partitioned by `source_name` so that each source can be read separately.
    """
    records = records.withColumn(
        "read_no", when(isnotnull("fields"), monotonically_increasing_id())
    )
    return (
        materialize_as_parquet(records, "source_name")
        if mixed
        else materialize(records)
    )


def build_source_batch(
    records: DataFrame, schemas: Mapping[str, StructType]
) -> SourceBatch:
    """Build a batch by numbering the output of `persist_records`, which must have a `source_name` column.

    `record_no` is the position within a file, and `row_no` increases by file path, then position. Records
    are never sorted or shuffled by file: offsets are computed from one summary row per file split and
    joined back.
    """
    splits = materialize(_summarize_splits(records))
    source_totals = (
        splits.coalesce(1)
        .groupBy("source_name")
        .agg(F.sum("size"), F.count("*"))
        .collect()
    )
    sizes = {name: size for name, size, _ in source_totals}
    split_count = sum(count for *_, count in source_totals)
    offsets = broadcast_splits_if_small(
        _compute_split_offsets(splits, split_count), split_count
    )

    numbered_df = records.join(offsets, ["source_name", *PLACE]).selectExpr(
        "* EXCEPT (split_start, read_no, split_no, first_read_no, earlier)",
        "earlier + (read_no - first_read_no) + 1 AS record_no",
        f"shiftleft(split_no, {POSITION_BITS}) + (read_no - first_read_no) AS {ROW_NO}",
    )
    return SourceBatch(numbered_df, schemas, sizes)


def broadcast_splits_if_small(splits: DataFrame, split_count: int) -> DataFrame:
    """Broadcast a per-split DataFrame if it is small enough, to avoid shuffling the records joined to it."""
    return broadcast(splits) if split_count <= _MOST_BROADCAST_SPLITS else splits


def build_schema(column_types: Mapping[str, str]) -> StructType:
    """Build a schema from a mapping of column names to inferred type names."""
    return StructType(
        [
            StructField(name, INFERABLE_TYPES[type_name])
            for name, type_name in column_types.items()
        ]
    )


def _with_split_metadata(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start AS split_start", "*"
    )


def _summarize_splits(records: DataFrame) -> DataFrame:
    """Return the record count (`size`) and `first_read_no` of each file split."""
    return records.groupBy("source_name", *PLACE).agg(
        F.count("read_no").alias("size"), F.min("read_no").alias("first_read_no")
    )


def _compute_split_offsets(splits: DataFrame, split_count: int) -> DataFrame:
    """Add each split's `split_no` and the number of preceding records in the same file (`earlier`)."""
    record_offset = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - col("size")
    if split_count > _MOST_BROADCAST_SPLITS:
        return add_row_numbers(
            splits.withColumn("earlier", record_offset).drop("size"), "split_no", PLACE
        ).rows
    # Small enough to broadcast, so sort in a single partition to avoid a shuffle.
    sorted_splits = (
        splits.coalesce(1)
        .withColumn("earlier", record_offset)
        .drop("size")
        .sortWithinPartitions(*PLACE)
    )
    return materialize(
        sorted_splits.withColumn("split_no", monotonically_increasing_id())
    )


def _get_malformed_records(records: DataFrame) -> DataFrame:
    output_columns = [
        "source_name",
        "file_path",
        "record_no",
        "fault",
        "column_name",
        "rejected",
        "raw_text",
    ]
    return records.filter("fault IS NOT NULL").select(output_columns)
