"""Jobs that ingest the exported source files."""

from pyspark.sql import DataFrame, SparkSession

from martwright.marketplace import MARKETPLACE, ORDER_REVIEWS, PRODUCTS, SELLERS
from martwright.model import Model
from martwright.operators.shaping import union_with_source_label
from martwright.plans import stage
from martwright.plans.stage import Sources
from martwright.queries.inputs import (
    land_files,
    read_raw,
    build_sources,
    create_workspace,
)
from martwright.queries.summaries import compute_column_totals
from martwright.sources.archive import file_no
from martwright.sources.csv_files import infer_column_types
from martwright.sources.scans import SourceBatch

CSV_SOURCES = tuple(spec for spec in MARKETPLACE if spec.file_format == "csv")


def csv_scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all review files with the declared schema and return the valid records with their file and record numbers."""
    return _scan(spark, data_dir, [ORDER_REVIEWS])[ORDER_REVIEWS.name].accepted(
        file_no(), "record_no"
    )


def json_scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records of all product files into one typed DataFrame, regardless of each file's JSON layout."""
    return _scan(spark, data_dir, [PRODUCTS])[PRODUCTS.name].accepted(
        file_no(), "record_no"
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each CSV source from all of its values."""
    sources = Sources(land_files(spark, data_dir, CSV_SOURCES), infer_types=True)
    available_sources = [
        spec.name for spec in CSV_SOURCES if sources.paths(spark, spec)
    ]
    return infer_column_types(sources.read(spark, CSV_SOURCES), available_sources)


def csv_faulty_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV records with a wrong field count or an unparseable number, and read them back."""
    quarantine = create_workspace(spark, "validation").table("quarantine")
    quarantine.replace(_scan(spark, data_dir, CSV_SOURCES).faulty().hint("rebalance"))
    return quarantine.read().select(
        file_no(), "record_no", "source_name", "fault", "column_name"
    )


def stage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all eight sources and return each staged column's type, counts and checksum."""
    sources = build_sources(
        land_files(spark, data_dir), {SELLERS.name: read_raw(spark, data_dir, SELLERS)}
    )
    workspace = create_workspace(spark, "staging")
    stage.stage_sources(MARKETPLACE, sources, workspace, workspace.table("quarantine"))
    return union_with_source_label(
        {
            name: compute_column_totals(df)
            for name, df in stage.read_staged(MARKETPLACE, workspace).items()
        }
    )


def _scan(spark: SparkSession, data_dir: str, model: Model) -> SourceBatch:
    return Sources(land_files(spark, data_dir, model)).scan(spark, model)
