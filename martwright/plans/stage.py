"""Extract every source into a typed staging table as a full refresh."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from martwright.columns import ABSENT_COLUMNS, ROW_NO, cols, data_columns
from martwright.model import Model, TableSpec
from martwright.operators.missing import replace_nan_with_null
from martwright.operators.ordering import add_row_numbers
from martwright.operators.shaping import union_with_source_label
from martwright.runtime import map_concurrently, reading_small_files
from martwright.sources.csv_files import (
    parse_csv_records,
    infer_header_schema,
    with_inferred_types,
)
from martwright.sources.csv_pieces import MAX_WHOLE_FILE_BYTES, read_chunks
from martwright.sources.filesystem import Location
from martwright.sources.json_files import (
    infer_json_schema,
    parse_json_records,
    read_json_texts,
)
from martwright.sources.scans import (
    SourceBatch,
    create_batch_reader,
    build_source_batch,
    persist_records,
)
from martwright.sources.tables import Table, Zone


class MissingExportsError(FileNotFoundError):
    """Raised when required `sources` have no files. Staging them as empty would orphan their child rows."""

    def __init__(self, landing: str, sources: Sequence[str]) -> None:
        super().__init__(f"{landing} has no export of {', '.join(sources)}")
        self.sources = tuple(sources)


@dataclass(frozen=True)
class Sources:
    """Input locations and read options for one run.

    Attributes:
        landing: The folder of export files. See `get_landing_entry_names` for how they map to sources.
        tables: Table-based sources, keyed by name. Each needs a `row_no` column, unless it is read
            directly from Parquet files, in which case rows are numbered in file path order.
        optional: Sources that are allowed to have no files. A file with no records counts as present.
        infer_types: Whether to ignore the declared schemas and infer column names and types from the files.
        evolving: Whether CSV files may omit declared columns and add new ones, whose types are inferred.
        multiline: Whether CSV fields may contain line breaks. If not, large files are cheaper to split.
        largest_whole_file: Size in bytes above which a CSV file is split across multiple tasks.
    """

    landing: str | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    optional: Collection[str] = ()
    infer_types: bool = False
    evolving: bool = False
    multiline: bool = True
    largest_whole_file: int = MAX_WHOLE_FILE_BYTES

    def paths(self, spark: SparkSession, spec: TableSpec) -> list[str]:
        """Return the paths of a source's files and non-empty folders in the landing folder."""
        landing = Location(spark, self.landing) if self.landing else None
        if landing is None or not landing.exists():
            raise FileNotFoundError(f"There is no landing folder {self.landing}")
        return [
            entry.path
            for entry in (landing / name for name in get_landing_entry_names(spec))
            if entry.has_files()
        ]

    def require_exports(self, spark: SparkSession, model: Model) -> None:
        """Raise `MissingExportsError` if any required source has no files."""
        missing_sources = [
            spec.name
            for spec in model
            if spec.name not in self.optional and not self.paths(spark, spec)
        ]
        if missing_sources:
            raise MissingExportsError(self.landing, missing_sources)

    def scan(self, spark: SparkSession, model: Model) -> SourceBatch:
        """Read all exports for the model's sources. A source with no files uses its declared schema."""
        batch = self.read(spark, model)

        def get_columns_to_infer(spec: TableSpec) -> list[str]:
            names = batch.schemas[spec.name].names
            if self.infer_types:
                return names if self.paths(spark, spec) else []
            return [
                name
                for name in names
                if name not in [*spec.schema.names, *spec.added_times(names)]
            ]

        return with_inferred_types(
            batch,
            {
                spec.name: get_columns_to_infer(spec)
                for spec in model
                if spec.file_format == "csv"
            },
        )

    def read(self, spark: SparkSession, model: Model) -> SourceBatch:
        """Read exports like `scan`, but leave CSV columns that need type inference as strings."""
        readers = {"csv": self._read_csv, "json": self._read_json}
        with reading_small_files(spark):
            parsed = map_concurrently(
                lambda spec: readers[spec.file_format](spark, spec), model
            ).items()
        records = union_with_source_label(
            {spec.name: records for spec, (records, _) in parsed}
        )
        return build_source_batch(
            records, {spec.name: schema for spec, (_, schema) in parsed}
        )

    def _read_csv(
        self, spark: SparkSession, spec: TableSpec
    ) -> tuple[DataFrame, StructType]:
        chunks = read_chunks(
            spark, self.paths(spark, spec), self.multiline, self.largest_whole_file
        )
        schema = spec.schema
        if self.infer_types:
            schema = infer_header_schema(chunks) or schema
        elif self.evolving:
            schema = spec.with_columns(infer_header_schema(chunks)).schema
        return persist_records(parse_csv_records(chunks, schema, self.evolving)), schema

    def _read_json(
        self, spark: SparkSession, spec: TableSpec
    ) -> tuple[DataFrame, StructType]:
        texts = read_json_texts(create_batch_reader(spark, self.paths(spark, spec)))
        schema = (
            _add_missing_spec_columns(infer_json_schema(texts), spec)
            if self.infer_types
            else spec.schema
        )
        return persist_records(parse_json_records(texts, schema)), schema


def get_landing_entry_names(spec: TableSpec) -> list[str]:
    """Return the accepted folder and file names for a source's exports in the landing folder."""
    return [
        spec.name,
        f"source_name={spec.name}",
        *([spec.file_name] if spec.file_name else []),
    ]


def stage_sources(
    model: Model, sources: Sources, staging: Zone, quarantine: Table
) -> None:
    """Overwrite all staging tables, and overwrite `quarantine` with the records that fail type conversion.

    Duplicates, case, whitespace and timestamp strings are preserved. If an export is missing, nothing is written.
    """
    file_specs = [spec for spec in model if spec.name not in sources.tables]
    missing_tables = [spec.name for spec in file_specs if not spec.file_format]
    if missing_tables:
        raise ValueError(
            f"The sources {missing_tables} are tables, and must be passed in `Sources.tables`"
        )
    sources.require_exports(staging.spark, file_specs)

    tables = {spec.name: staging.table(spec.staging_name) for spec in model}
    writes = {
        table: _add_row_numbers(sources.tables[name])
        for name, table in tables.items()
        if name in sources.tables
    }
    if file_specs:
        batch = sources.scan(staging.spark, file_specs)
        # Serialize to JSON because a staging table in a database can't store an array.
        lineage = (
            [ROW_NO, to_json(ABSENT_COLUMNS).alias(ABSENT_COLUMNS)]
            if sources.evolving
            else [ROW_NO]
        )
        writes |= {
            tables[spec.name]: batch[spec.name].accepted(*lineage)
            for spec in file_specs
        }
        writes[quarantine] = batch.rejected()
    map_concurrently(lambda table: table.replace(writes[table]), writes)


def read_staged(model: Model, staging: Zone) -> dict[str, DataFrame]:
    """Read the staging tables, keyed by source name."""
    return {spec.name: staging.table(spec.staging_name).read() for spec in model}


def _add_row_numbers(df: DataFrame) -> DataFrame:
    """Add `row_no` if missing and replace NaN with null. Numbering is independent of Spark's read order."""
    if ROW_NO not in df.columns:
        try:
            with_position_df = df.select(
                "*", struct("_metadata.file_path", "_metadata.row_index").alias(ROW_NO)
            )
        except AnalysisException:
            raise ValueError(
                f"A source table that isn't Parquet needs a column {ROW_NO} to order it"
            ) from None
        df = add_row_numbers(with_position_df, ROW_NO, [ROW_NO]).rows
    return replace_nan_with_null(df.select(ROW_NO, *cols(data_columns(df))))


def _add_missing_spec_columns(
    inferred_schema: StructType, spec: TableSpec
) -> StructType:
    """Add any missing columns that the spec references, since JSON may omit fields that are always null."""
    if not inferred_schema:
        return spec.schema
    for name in spec.named_columns:
        if name not in inferred_schema.names:
            inferred_schema = inferred_schema.add(name, "double")
    return inferred_schema
