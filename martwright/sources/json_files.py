"""Read JSON exports of a flat table in any of four layouts.

A `.jsonl` file has one record per line and is split across tasks like any text file. Any other file is a
single document, whose layout is detected from its content:

    [{"id": "a", "size": 1}, {"id": "b", "size": 2}]        records
    {"id": ["a", "b"], "size": [1, 2]}                      column arrays
    {"id": {"0": "a", "1": "b"}, "size": {"0": 1, "1": 2}}  columns by row label

A single task must load each document and validate its syntax. Record assembly, sorting and type conversion
are then distributed. A malformed document or line yields no records, even if it starts with valid JSON.
In a valid document, a value that is neither a record nor a column is rejected individually.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    from_json,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    posexplode_outer,
    regexp_replace,
    reverse,
    shiftright,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from martwright.columns import ABSENT_COLUMNS
from martwright.operators.shaping import union_with_source_label
from martwright.sources.scans import (
    INVALID_JSON,
    NOT_A_RECORD,
    PLACE,
    FileReader,
    SourceScan,
    create_batch_reader,
    validate_records,
    build_source_batch,
    build_schema,
    persist_records,
)

# Matches a `.jsonl` file, or a `.jsonl` directory written by Spark.
_JSON_LINES_PATTERN = r"\.jsonl(\.\w+)?(/[^/]*)?$"
# Narrowest to widest. A column gets the widest type that any of its values requires.
_TYPE_WIDENING_ORDER = ["bigint", "double", "string"]
_JSON_OBJECT_TYPE = "map<string, variant>"
# Python serializes missing numbers as unquoted NaN. Group 1 captures everything up to the next NaN outside a string.
_UNQUOTED_NAN_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"N]++)*+)NaN'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
# Records whose row labels differ only in these low-order bits are assembled in the same partition.
_LABEL_BITS = 14


def scan_json(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> SourceScan:
    """Read JSON files and directories. If `schema` is omitted, infer names from the keys and types from all values."""
    raw_df = read_json_texts(create_batch_reader(spark, paths))
    schema = schema or infer_json_schema(raw_df)
    return build_source_batch(
        union_with_source_label(
            {"json": persist_records(parse_json_records(raw_df, schema))}
        ),
        {"json": schema},
    )["json"]


def read_json_texts(reader: FileReader) -> DataFrame:
    """Read raw JSON into a `value` column, with one row per line for `.jsonl` files and one per file otherwise."""
    lines, documents = (
        reader(format="text", schema="value string", wholetext=whole_text)
        for whole_text in (False, True)
    )
    return lines.filter(_is_json_lines()).unionByName(
        documents.filter(~_is_json_lines())
    )


def parse_json_records(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `read_json_texts` output into records, plus one row per malformed input. See `scans` for the columns."""
    # Reverse the members so that a duplicate key resolves to its last value.
    parsed = _extract_members(raw_df).withColumns(
        {"members": reverse("members"), "names": lit(schema.names)}
    )
    lookup_template = "get(members.value, int(array_position(members.key, names[{no}])) - 1) AS value_{no}"
    parsed = parsed.selectExpr(
        "*", *[lookup_template.format(no=i) for i in range(len(schema))]
    )
    parsed = parsed.selectExpr(
        "*", *[f"string(value_{i}) AS text_{i}" for i in range(len(schema))]
    )
    field_exprs = [
        _preserve_number_format(f"value_{i}", f"text_{i}", field.dataType)
        for i, field in enumerate(schema)
    ]
    parsed = parsed.selectExpr(
        "*",
        f"CAST(array() AS array<string>) AS {ABSENT_COLUMNS}",
        f"IF(raw_text IS NULL, CAST(array({', '.join(field_exprs)}) AS array<string>), NULL) AS fields",
    )
    return validate_records(parsed, schema)


def infer_json_schema(raw_df: DataFrame) -> StructType:
    """Infer the schema from the JSON types of all values in one pass, ordering columns by first appearance."""
    members = _extract_members(raw_df).select(*PLACE, inline("members"))
    members = members.selectExpr(
        "*",
        "monotonically_increasing_id() AS read_no",
        "schema_of_variant(value) AS kind",
    )
    type_rank = expr("""CASE WHEN kind IS NULL OR kind = 'VOID' THEN NULL
                WHEN kind = 'BIGINT' THEN 0
                WHEN kind = 'DOUBLE' OR kind LIKE 'DECIMAL%' THEN 1
                ELSE 2 END""")
    columns = (
        members.groupBy("key")
        .agg(F.min(struct(*PLACE, "read_no")), F.max(type_rank))
        .collect()
    )
    sorted_columns = sorted(columns, key=lambda column: column[1])
    return build_schema(
        {
            name: "double" if type_rank is None else _TYPE_WIDENING_ORDER[type_rank]
            for name, _, type_rank in sorted_columns
        }
    )


def _is_json_lines() -> Column:
    return col("file_path").rlike(_JSON_LINES_PATTERN)


def _extract_members(raw_df: DataFrame) -> DataFrame:
    """Return each record's `members`, or its `layout_fault` and `raw_text` if malformed, ordered within `PLACE`."""
    lines = raw_df.filter(_is_json_lines() & col("value").rlike(r"\S"))
    lines = lines.withColumn(
        "members", map_entries(_parse_strict_json(col("value"), _JSON_OBJECT_TYPE))
    ).selectExpr(
        *PLACE,
        "members",
        f"IF(members IS NULL, '{INVALID_JSON}', NULL) AS layout_fault",
        "IF(members IS NULL, value, NULL) AS raw_text",
    )

    # Sort row labels numerically, so that '10' follows '9'. Non-numeric labels sort first.
    numeric_label = col("label").try_cast("bigint")
    bucket = coalesce(shiftright(numeric_label, _LABEL_BITS), lit(-(2**62)))
    cells = collect_list(struct("part_no", "members"))
    sorted_cells = array_sort(cells, lambda left, right: left.part_no - right.part_no)
    records = (
        _explode_documents(raw_df.filter(~_is_json_lines()))
        .withColumn("split_start", bucket)
        .repartition(*PLACE)
        .groupBy(*PLACE, "label", "layout_fault", "raw_text")
        .agg(flatten(sorted_cells.members).alias("members"))
        .sortWithinPartitions(*PLACE, numeric_label, "label")
    )
    return lines.unionByName(records.drop("label"))


def _explode_documents(documents: DataFrame) -> DataFrame:
    """Explode each document's array elements or columns into `members`, keyed by their record's row `label`."""
    document = col("value")
    text = col("part.value")
    elements = transform(
        _parse_strict_json(document, "array<string>"),
        lambda element: struct(lit(None).alias("key"), element.alias("value")),
    )
    columns = map_entries(_parse_strict_json(document, "map<string, string>"))
    parts = (
        documents.withColumn(
            "parts", when(document.rlike(r"\A\s*\["), elements).otherwise(columns)
        )
        .withColumn("invalid", when(isnull("parts"), document))
        .select(
            "file_path", "invalid", posexplode_outer("parts").alias("part_no", "part")
        )
    )

    def label_members(label: Column, members: Column) -> Column:
        return struct(label.cast("string").alias("label"), members.alias("members"))

    def build_cell(label: Column, value: Column) -> Column:
        return label_members(
            label, array(struct(col("part.key").alias("key"), value.alias("value")))
        )

    entries = map_entries(from_json(text, _JSON_OBJECT_TYPE))
    is_element = isnull("part.key")
    array_cells = transform(
        from_json(text, "array<variant>"), lambda value, i: build_cell(i, value)
    )
    cells = (
        when(
            is_element & text.startswith("{"),
            array(label_members(col("part_no"), entries)),
        )
        .when(
            text.startswith("{"),
            transform(entries, lambda entry: build_cell(entry.key, entry.value)),
        )
        .when(~is_element & text.startswith("["), array_cells)
    )
    # A null column has no cells and is not an error.
    rejected_value = when(
        isnull("cells") & isnotnull("part"), coalesce(text, when(is_element, "null"))
    )
    layout_fault = when(isnotnull("invalid"), INVALID_JSON).when(
        isnotnull(rejected_value), NOT_A_RECORD
    )
    return (
        parts.withColumn("cells", cells)
        .withColumns(
            {
                "layout_fault": layout_fault,
                "raw_text": coalesce("invalid", rejected_value),
            }
        )
        .select(
            "file_path", "part_no", "layout_fault", "raw_text", inline_outer("cells")
        )
        .filter("label IS NOT NULL OR raw_text IS NOT NULL")
        .withColumn("label", coalesce("label", col("part_no").cast("string")))
    )


def _parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse `text` as a map or array of `data_type`, returning null unless it is exactly one such JSON value.

    Spark's parser stops after the first complete value. To detect trailing content, the text is wrapped
    in an array with a random sentinel, which must then be parsed as the second element.
    """
    sentinel = uuid.uuid4().hex
    is_map = data_type.startswith("map")
    text = when(
        text.contains("NaN"), regexp_replace(text, _UNQUOTED_NAN_PATTERN, "$1null")
    ).otherwise(text)
    wrapped = concat(
        lit("["), text, lit(f',{{"{sentinel}":0}}]' if is_map else f',["{sentinel}"]]')
    )

    def unwrap_if_valid(pair: Column) -> Column:
        second = map_keys(get(pair, 1)) if is_map else get(pair, 1)
        return when(get(second, 0) == sentinel, pair[0])

    return transform(
        array(from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS)),
        unwrap_if_valid,
    )[0]


def _preserve_number_format(
    value_col: str, text_col: str, target_type: DataType
) -> str:
    """Build SQL that restores the decimal point lost in a string cast, so 4.0 isn't accepted as the integer 4."""
    if not isinstance(target_type, IntegralType):
        return text_col
    return f"IF({text_col} NOT LIKE '%.%' AND schema_of_variant({value_col}) LIKE 'DECIMAL%', {text_col} || '.0', {text_col})"
