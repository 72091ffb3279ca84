"""Streaming jobs that stage and load export files as they arrive.

`landing_path` is a landing folder or a glob pattern matching several. Each source is a file stream with
its declared schema. The stream carries raw text, which each micro-batch parses into records with the
same code as the batch jobs, so large files are split across tasks here too.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from martwright.columns import EXPORT_DATE, ROW_NO
from martwright.model import Model, TableSpec
from martwright.operators.shaping import union_with_source_label
from martwright.plans.conform import get_declared_time_columns
from martwright.plans.load import Warehouse, should_use_delta_load
from martwright.plans.stage import get_landing_entry_names
from martwright.runtime import map_concurrently, materialize, materialize_as_parquet
from martwright.sources.csv_files import parse_csv_records
from martwright.sources.csv_pieces import split_into_chunks, read_lines
from martwright.sources.json_files import parse_json_records, read_json_texts
from martwright.sources.parquet_tables import Folder, ParquetTable
from martwright.sources.scans import (
    SourceBatch,
    create_stream_reader,
    build_source_batch,
    persist_records,
)


def stage_files(
    model: Model,
    landing_path: str,
    staging: Folder,
    quarantine: ParquetTable,
    files_per_batch: int = 10_000,
) -> DataStreamWriter:
    """Append each new file's records exactly once to its source's staging table or to the quarantine table."""
    staging_tables = {spec.name: staging.table(spec.staging_name) for spec in model}

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        source_batch = _parse_micro_batch(model, batch_df)
        rows_by_table = {
            staging_tables[name]: source_batch[name].accepted("file_path", "record_no")
            for name in source_batch.sizes
        }
        rows_by_table[quarantine] = source_batch.rejected()
        map_concurrently(
            lambda table: table.in_batch(batch_id).append(rows_by_table[table]),
            rows_by_table,
        )

    return _texts(
        staging.spark, model, landing_path, maxFilesPerTrigger=files_per_batch
    ).writeStream.foreachBatch(stage_batch)


def load_files(
    warehouse: Warehouse, landing_path: str, export_date: Column
) -> DataStreamWriter:
    """Conform each day's files and append new rows to the warehouse. Run only once complete days have arrived.

    `export_date` derives a file's date from its `file_path`. Each day is treated as a separate run, even
    when a batch spans several days. Rows are loaded by key, so replaying a batch is idempotent.
    """
    warehouse.create(get_declared_time_columns(warehouse.model))

    def load_batch(batch_df: DataFrame, _: int) -> None:
        source_batch = _parse_micro_batch(warehouse.model, batch_df)
        staged_dfs = {
            name: source_batch[name].accepted(ROW_NO, export_date.alias(EXPORT_DATE))
            for name in source_batch.sizes
        }
        warehouse.catch_up(
            staged_dfs,
            delta=should_use_delta_load(source_batch.sizes, warehouse.row_counts()),
        )

    return _texts(
        warehouse.zone.spark, warehouse.model, landing_path
    ).writeStream.foreachBatch(load_batch)


def _get_file_sources(model: Model) -> list[TableSpec]:
    return [spec for spec in model if spec.file_format]


def _texts(
    spark: SparkSession, model: Model, landing_path: str, **stream_options: object
) -> DataFrame:
    """Union the CSV lines and JSON documents of all sources into a single stream."""

    def read_source(spec: TableSpec) -> DataFrame:
        name_glob = "{" + ",".join(get_landing_entry_names(spec)) + "}"
        reader = create_stream_reader(
            spark, f"{landing_path}/{name_glob}", **stream_options
        )
        return (
            read_json_texts(reader)
            if spec.file_format == "json"
            else read_lines(reader)
        )

    return union_with_source_label(
        {spec.name: read_source(spec) for spec in _get_file_sources(model)}
    )


def _parse_micro_batch(model: Model, batch_df: DataFrame) -> SourceBatch:
    raw_df = materialize(batch_df)
    source_name = col("source_name")
    csv_lines = raw_df.filter(
        source_name.isin([spec.name for spec in model if spec.file_format == "csv"])
    )
    csv_chunks = materialize_as_parquet(split_into_chunks(csv_lines), "source_name")

    def parse_source(spec: TableSpec) -> DataFrame:
        if spec.file_format == "json":
            return parse_json_records(
                raw_df.filter(source_name == spec.name), spec.schema
            )
        return parse_csv_records(
            csv_chunks.filter(source_name == spec.name), spec.schema
        )

    records = persist_records(
        union_with_source_label(
            {spec.name: parse_source(spec) for spec in _get_file_sources(model)}
        ),
        mixed=True,
    )
    return build_source_batch(
        records, {spec.name: spec.schema for spec in _get_file_sources(model)}
    )
