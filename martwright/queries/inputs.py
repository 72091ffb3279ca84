"""Helpers for reading the data directory and creating scratch workspaces for the built-in jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, LongType, StructField, StructType

from martwright.columns import EXPORT_DATE, ROW_NO
from martwright.marketplace import MARKETPLACE
from martwright.model import Model, TableSpec
from martwright.plans.conform import Tables
from martwright.plans.stage import Sources
from martwright.runtime import new_scratch_path
from martwright.sources.archive import unpack_archive
from martwright.sources.parquet_tables import Folder

# Start date of the daily incremental loads. Rows exported before it belong to the initial load.
GO_LIVE = date(2024, 8, 7)

_ARCHIVE_SCHEMA = "file_no bigint, export_date date, source_name string, file_name string, file_text string"


def read_raw(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a source's full export history, including `row_no` and `export_date`."""
    schema = StructType(
        [
            StructField(ROW_NO, LongType()),
            StructField(EXPORT_DATE, DateType()),
            *spec.schema,
        ]
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/raw_{spec.name}.parquet")


def read_all_raw(
    spark: SparkSession, data_dir: str, model: Model = MARKETPLACE
) -> dict[str, DataFrame]:
    return {spec.name: read_raw(spark, data_dir, spec) for spec in model}


def read_archive(
    spark: SparkSession,
    data_dir: str,
    model: Model = MARKETPLACE,
    table: str = "source_files",
) -> DataFrame:
    """Read the archived export files for the model's sources."""
    archive = spark.read.schema(_ARCHIVE_SCHEMA).parquet(f"{data_dir}/{table}.parquet")
    return archive.filter(col("source_name").isin([spec.name for spec in model]))


def unpack_to_landing(archive: DataFrame) -> str:
    """Unpack archived exports into a new landing directory and return its path."""
    landing_dir = new_scratch_path(archive.sparkSession, "landing")
    unpack_archive(archive, landing_dir)
    return landing_dir


def land_files(spark: SparkSession, data_dir: str, model: Model = MARKETPLACE) -> str:
    return unpack_to_landing(read_archive(spark, data_dir, model))


def build_sources(landing_dir: str, tables: Tables, **options: bool) -> Sources:
    """Build `Sources` for an unpacked archive. A source with no files is staged as an empty table."""
    return Sources(
        landing_dir, tables, optional=[spec.name for spec in MARKETPLACE], **options
    )


def earlier(rows: DataFrame) -> DataFrame:
    """Return the initial load: rows exported before `GO_LIVE`."""
    return rows.filter(col(EXPORT_DATE) < GO_LIVE)


def later(rows: DataFrame) -> DataFrame:
    """Return the incremental loads: rows exported on or after `GO_LIVE`."""
    return rows.filter(col(EXPORT_DATE) >= GO_LIVE)


def drop_export_date(rows: DataFrame) -> DataFrame:
    return rows.drop(EXPORT_DATE)


def create_workspace(spark: SparkSession, purpose: str) -> Folder:
    return Folder(spark, new_scratch_path(spark, purpose))
