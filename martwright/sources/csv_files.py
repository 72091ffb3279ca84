"""Read CSV files with a header, multiline quoted fields and common null markers. Columns are matched by name."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    elt,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from martwright.columns import ABSENT_COLUMNS
from martwright.functions.numbers import parse_as
from martwright.operators.shaping import create_literal_df, union_with_source_label
from martwright.sources.csv_pieces import (
    FIELD_PATTERN,
    MAX_WHOLE_FILE_BYTES,
    RECORD_PATTERN,
    read_chunks,
)
from martwright.sources.scans import (
    INFERABLE_TYPES,
    PLACE,
    TOO_FEW_FIELDS,
    TOO_MANY_FIELDS,
    SourceBatch,
    SourceScan,
    validate_records,
    build_source_batch,
    build_schema,
    persist_records,
)

# Strings that pandas and spreadsheets use for missing values, in addition to the empty field.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def scan_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None = None,
    *,
    multiline: bool = True,
    largest_whole_file: int = MAX_WHOLE_FILE_BYTES,
) -> SourceScan:
    """Read CSV files and directories. If `schema` is omitted, infer names from the headers and types from all values.

    Column order may differ between files. Files larger than `largest_whole_file` bytes are split across
    tasks. This is cheaper with `multiline=False`, which assumes that no field contains a line break.
    """
    chunks = read_chunks(spark, paths, multiline, largest_whole_file)
    read_schema = schema or infer_header_schema(chunks)
    records = union_with_source_label(
        {
            "csv": persist_records(
                parse_csv_records(chunks, read_schema, may_lack_columns=not schema)
            )
        }
    )
    return with_inferred_types(
        build_source_batch(records, {"csv": read_schema}),
        {} if schema else {"csv": read_schema.names},
    )["csv"]


def parse_csv_records(
    chunks: DataFrame, schema: StructType, may_lack_columns: bool = False
) -> DataFrame:
    """Parse CSV chunks into records. See `csv_pieces` for the input columns and `scans` for the output columns.

    A header with duplicate names or columns outside the schema fails the job, since data would be lost.
    Missing columns also fail the job, unless `may_lack_columns` is set, in which case they are null.
    """
    header_names = col("names")
    expected_names = lit(schema.names).cast("array<string>")
    is_valid_header = size(array_intersect(header_names, expected_names)) == size(
        header_names
    )
    if not may_lack_columns:
        is_valid_header &= size(header_names) == len(schema)
    header_error = raise_error(
        concat(lit("Unexpected columns in the header of "), "file_path")
    )
    chunk_records = _with_header_names(chunks).select(
        *PLACE,
        when(is_valid_header, size(header_names))
        .otherwise(header_error)
        .alias("width"),
        transform(
            expected_names,
            lambda name: array_position(header_names, name).cast("int") - 1,
        ).alias("places"),
        array_except(expected_names, header_names).alias(ABSENT_COLUMNS),
        regexp_extract_all("text", lit(RECORD_PATTERN), 0).alias("records"),
    )
    records = (
        chunk_records.withColumn("record", explode_outer("records"))
        .drop("records")
        .where("record IS NOT NULL")
    )

    field_cols = [f"field_{i}" for i in range(len(schema))]
    fields_df = records.withColumn("cells", _split_fields(col("record")))
    fields_df = fields_df.selectExpr(
        "*",
        *[
            f"{_unquote_sql(f'get(cells, places[{i}])')} AS {c}"
            for i, c in enumerate(field_cols)
        ],
    )
    markers_sql = ", ".join(f"'{marker}'" for marker in ("", *NULL_MARKERS))
    values_sql = ", ".join(f"IF({c} IN ({markers_sql}), NULL, {c})" for c in field_cols)
    parsed = fields_df.selectExpr(
        *PLACE,
        ABSENT_COLUMNS,
        f"CAST(array({values_sql}) AS array<string>) AS fields",
        f"CASE sign(size(cells) - width) WHEN 1 THEN '{TOO_MANY_FIELDS}' WHEN -1 THEN '{TOO_FEW_FIELDS}' END"
        " AS layout_fault",
        "IF(size(cells) = width, NULL, record) AS raw_text",
    )
    return validate_records(parsed, schema)


def infer_header_schema(chunks: DataFrame) -> StructType:
    """Build an all-string schema from the union of the file headers, in order of first appearance."""
    header_columns = _with_header_names(chunks).select(
        "file_path", posexplode("names").alias("place", "name")
    )
    columns = (
        header_columns.groupBy("name")
        .agg(F.min(struct("file_path", "place")).alias("first"))
        .collect()
    )
    return build_schema(
        {
            column.name: "string"
            for column in sorted(columns, key=lambda column: column.first)
        }
    )


def infer_column_types(batch: SourceBatch, sources: Collection[str]) -> DataFrame:
    """Return the narrowest `data_type` that fits all values, plus row and null counts, for each source column.

    Dates remain strings, nulls are ignored, and a column with no values defaults to double.
    """
    records = batch.records.where(col("source_name").isin(list(sources)))
    cells = records.where(f"fault IS DISTINCT FROM '{TOO_MANY_FIELDS}'").select(
        "source_name", posexplode("fields").alias("place", "text")
    )
    parsed_values = [
        parse_as(col("text"), data_type) for data_type in INFERABLE_TYPES.values()
    ]
    matching_ranks = [
        when(isnotnull(value), type_rank)
        for type_rank, value in enumerate(parsed_values, 1)
    ]
    cells = cells.withColumn("type_no", coalesce(*matching_ranks))
    column_stats = cells.groupBy(
        "source_name", (col("place") + 1).alias("column_no")
    ).agg(
        F.min("type_no").alias("narrowest"),
        F.max("type_no").alias("widest"),
        count("*").alias("row_count"),
        count_if(isnull("text")).alias("null_count"),
    )
    narrowest, widest = (
        elt(col(bound), *map(lit, INFERABLE_TYPES)) for bound in ("narrowest", "widest")
    )
    # Each type can represent the narrower ones, except that numbers can't be widened to boolean.
    data_type = when((widest == "boolean") & (narrowest != widest), "string").otherwise(
        widest
    )

    column_rows = [
        (source, name, i)
        for source in sources
        for i, name in enumerate(batch.schemas[source].names, 1)
    ]
    columns = create_literal_df(
        cells.sparkSession,
        "source_name string, column_name string, column_no int",
        column_rows,
    )
    return (
        columns.join(column_stats, ["source_name", "column_no"], "left")
        .select(
            *columns.columns, data_type.alias("data_type"), "row_count", "null_count"
        )
        .fillna({"data_type": "double", "row_count": 0, "null_count": 0})
    )


def with_inferred_types(
    batch: SourceBatch, untyped_columns: Mapping[str, Collection[str]]
) -> SourceBatch:
    """Return the batch with types from `infer_column_types` for `untyped_columns`, which were read as strings."""
    sources = [source for source, names in untyped_columns.items() if names]
    inferred_types = {
        (row.source_name, row.column_name): INFERABLE_TYPES[row.data_type]
        for row in (infer_column_types(batch, sources).collect() if sources else [])
        if row.column_name in untyped_columns[row.source_name]
    }
    schemas = {
        source: StructType(
            [
                StructField(
                    field.name, inferred_types.get((source, field.name), field.dataType)
                )
                for field in schema
            ]
        )
        for source, schema in batch.schemas.items()
    }
    return replace(batch, schemas=schemas)


def _with_header_names(chunks: DataFrame) -> DataFrame:
    """Add a `names` column parsed from each chunk's header. A file without a header has no records either."""
    cells = coalesce(_split_fields(col("header")), array())
    return chunks.withColumn("names", cells).withColumn(
        "names", expr(f"transform(names, n -> {_unquote_sql('n')})")
    )


def _split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    regex_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({FIELD_PATTERN})")
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def _unquote_sql(cell: str) -> str:
    """Build a SQL expression that strips a field's enclosing quotes and unescapes doubled quotes."""
    return rf"""IF(startswith({cell}, '"'), regexp_replace({cell}, r'\A"|"("?)', '$1'), {cell})"""
