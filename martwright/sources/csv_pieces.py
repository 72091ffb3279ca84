"""Split CSV files into *chunks* of complete records, allowing for line breaks in quoted fields.

A chunk has the `PLACE` columns, its file's `header` line, and the records' `text` without the header. A
small file is a single chunk. A large file is read line by line across tasks, and a task can't tell whether
it starts inside quotes. Each block of lines therefore computes its final quote state for both cases, and the
states are propagated through the file. Both paths use the same patterns, so file size doesn't affect parsing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    isnotnull,
    isnull,
    last,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from martwright.runtime import materialize_as_parquet
from martwright.sources.filesystem import Location
from martwright.sources.scans import (
    PLACE,
    FileReader,
    broadcast_splits_if_small,
    create_batch_reader,
)

MAX_WHOLE_FILE_BYTES = 32 << 20

# A quote opens a quoted field only at the start of the field. Elsewhere it is a literal character.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
# Matches the first non-empty line, after an optional byte order mark.
_HEADER_PATTERN = r"\A\ufeff?+(?:\r?\n)*+([^\n]*?)\r?(?:\n|\z)"

_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"
_ASSUMED_COMPRESSION_RATIO = 8
_LINES_PER_BLOCK = 1 << 15


def read_chunks(
    spark: SparkSession,
    paths: Sequence[str],
    multiline: bool = True,
    largest_whole_file: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read all files at or under `paths` as chunks. See `split_into_chunks` for `multiline`."""
    compression_ratio = when(
        col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN),
        _ASSUMED_COMPRESSION_RATIO,
    ).otherwise(1)
    is_large = col("_metadata.file_size") * compression_ratio > largest_whole_file
    small_files = create_batch_reader(spark, paths, ~is_large)(
        format="text", schema="value string", wholetext=True
    )
    # Drop the trailing line feed to match the line-based reader. This matters for a field with an unclosed quote.
    header_end = length(regexp_extract("value", _HEADER_PATTERN, 0))
    text_end = length("value") - col("value").endswith("\n").cast("int")
    records = substr("value", header_end + 1, text_end - header_end)
    chunks = small_files.select(
        *PLACE, _extract_header(col("value")).alias("header"), records.alias("text")
    )

    large_file_reader = create_batch_reader(spark, paths, is_large)
    total_bytes = sum(Location(spark, path).size() for path in paths)
    if (
        total_bytes * _ASSUMED_COMPRESSION_RATIO <= largest_whole_file
        or large_file_reader(format="binaryFile").isEmpty()
    ):
        return chunks
    return chunks.unionByName(
        split_into_chunks(read_lines(large_file_reader), multiline)
    )


def read_lines(reader: FileReader) -> DataFrame:
    return reader(format="text", schema="value string", lineSep="\n")


def split_into_chunks(lines: DataFrame, multiline: bool = True) -> DataFrame:
    """Group the output of `read_lines` into chunks, preserving any other file-level columns.

    This costs one extra copy and one shuffle. With `multiline=False`, each line is treated as a record
    and the text is not shuffled.
    """
    passthrough_cols = [name for name in lines.columns if name not in (*PLACE, "value")]
    line, line_no = col("value"), col("line_no")
    has_quote = line.contains('"')
    lines = materialize_as_parquet(
        lines.withColumn("line_no", monotonically_increasing_id()).withColumns(
            {
                "block": expr(f"line_no div {_LINES_PER_BLOCK}"),
                "opens": has_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN),
                "stays_open": ~has_quote
                | concat(lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN),
            }
        )
    )
    blocks = materialize_as_parquet(
        _assign_blocks_to_chunks(_compute_block_quote_states(lines))
    )
    joined = lines.join(
        broadcast_splits_if_small(blocks, blocks.count()), [*PLACE, "block"]
    )
    joined = joined.filter(~line_no.eqNullSafe(col("header_line")))
    if not multiline:
        return joined.select(*passthrough_cols, *PLACE, "header", line.alias("text"))

    is_continuation = col("starts_open") & (
        isnull("first_close") | (line_no <= col("first_close"))
    )
    chunk_id = (
        when(is_continuation, col("earlier_piece"))
        .otherwise(col("piece"))
        .cast("bigint")
    )
    text = array_join(
        sort_array(collect_list(struct("piece", "line_no", "value")))["value"], "\n"
    )
    return joined.groupBy(
        *passthrough_cols, "file_path", chunk_id.alias("split_start"), "header"
    ).agg(text.alias("text"))


def _compute_block_quote_states(lines: DataFrame) -> DataFrame:
    """Summarize how each block of lines changes the quote state (inside or outside a quoted field).

    A line resets the state if its end state is independent of its start state, and toggles it if it always
    ends in the opposite state. A block's end state is that of its last reset, if any, toggled `flips` times.
    """
    line_no = col("line_no")
    opens = col("opens")
    stays_open = col("stays_open")
    is_non_empty = ~col("value").isin("", "\r", "\ufeff", "\ufeff\r")
    blocks = lines.groupBy(*PLACE, "block").agg(
        F.max(when(opens == stays_open, struct(line_no, opens))).alias("settled"),
        collect_list(when(opens & ~stays_open, line_no)).alias("flips"),
        F.min(when(~stays_open, line_no)).alias("first_close"),
        F.min(when(is_non_empty, struct(line_no, "value"))).alias("first_filled"),
    )
    toggles_after_reset = F.filter(
        "flips", lambda toggle_line: toggle_line > coalesce("settled.line_no", lit(-1))
    )
    return blocks.withColumn("flips", size(toggles_after_reset))


def _assign_blocks_to_chunks(blocks: DataFrame) -> DataFrame:
    """Assign each block a chunk ID in the `piece` column.

    If a block starts inside quotes (`starts_open`), its lines through `first_close` belong to `earlier_piece`.
    """
    file_window = Window.partitionBy("file_path").orderBy("split_start", "block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # The running toggle count is added at each reset and again at lookup, so only toggles in between affect parity.
    reset_state = (
        col("settled.opens").cast("int")
        + F.sum("flips").over(file_window)
        - col("flips")
    )
    blocks = blocks.withColumns(
        {"piece": row_number().over(file_window), "settled": reset_state}
    )
    parity = zeroifnull(last("settled", True).over(preceding_window)) + zeroifnull(
        F.sum("flips").over(preceding_window)
    )
    has_record_start = ~col("starts_open") | isnotnull("first_close")
    header = first("first_filled", True).over(file_window)
    return blocks.withColumn("starts_open", parity % 2 == 1).select(
        *PLACE,
        "block",
        "piece",
        "starts_open",
        "first_close",
        last(when(has_record_start, col("piece")), True)
        .over(preceding_window)
        .alias("earlier_piece"),
        header["line_no"].alias("header_line"),
        _extract_header(header["value"]).alias("header"),
    )


def _extract_header(text: Column) -> Column:
    return nullif(regexp_extract(text, _HEADER_PATTERN, 1), lit(""))
