"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

Chat services often log the full history with every request, which would over-represent early turns
in training. A rolling hash is computed for every prefix of every conversation, and a conversation is
dropped if its full hash matches that of a proper prefix of another.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    isnotnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.llm.execution import store
from martwright.operators.joins import find_hot_keys, join_on_keys
from martwright.operators.ordering import with_group_sequence

TURNS_PER_PART = 1024

# The two halves of a 128-bit prefix hash.
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """The turn delimiters (ChatML by default) and the role whose text the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations that aren't a proper prefix of another, keeping the smallest `conv_id` among duplicates.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. `turn` is only a sort
    key: nulls sort first, and ties are broken by content. A null role becomes `unknown`, null text is
    treated as empty, rows are deduplicated, and rows with a null `conv_id` are dropped.

    Returns `conv_id`, `part`, the conversation's total `n_turns`, the number of times it was logged in
    full (`n_copies`), the rendered `text`, and `trained_spans`, the character ranges of the trained role's
    messages including their end delimiters. Each conversation is one row (part 0) unless it exceeds
    `turns_per_part` turns, in which case it is split into multiple parts to bound the row size.
    """
    indexed_turns = store(_index_turns(turns, turns_per_part))
    deduplicated = _drop_prefix_conversations(
        store(_compute_prefix_hashes(indexed_turns))
    )
    retained_turns = join_on_keys(
        indexed_turns,
        deduplicated,
        ["conv_id"],
        "inner",
        hot=find_hot_keys(indexed_turns, "conv_id"),
    )
    return _render_turns(retained_turns, template)


def _index_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Deduplicate turns and add `digest`, the 1-based position `place`, `part` and the conversation's `n_turns`."""
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    cleaned = turns.filter(isnotnull("conv_id")).select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    hashed = cleaned.distinct().withColumn(
        "digest", sha2(concat(sha2("role", 256), "text"), 256)
    )
    indexed = with_group_sequence(
        hashed,
        ["conv_id"],
        ["turn", "role", "digest"],
        find_hot_keys(cleaned, "conv_id"),
    )
    part = floor((col("place") - 1) / turns_per_part)
    return indexed.withColumnRenamed("group_size", "n_turns").withColumn("part", part)


def _compute_prefix_hashes(indexed_turns: DataFrame) -> DataFrame:
    """Compute the hash of the conversation prefix ending at each turn.

    The prefix hash is a running XOR of the hashes of each turn's position and content. XOR is associative,
    so each part is scanned independently and then combined with the XOR of the preceding parts.
    """
    hash_cols = [
        xxhash64(lit(half), "place", "digest").alias(half) for half in _HASH_HALVES
    ]
    turn_hashes = indexed_turns.select(
        "conv_id", "part", "place", "n_turns", *hash_cols
    )
    preceding_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_hashes = (
        turn_hashes.groupBy("conv_id", "part")
        .agg(*[bit_xor(half).alias(half) for half in _HASH_HALVES])
        .select(
            "conv_id",
            "part",
            *[
                bit_xor(half).over(preceding_parts).alias(f"carried_{half}")
                for half in _HASH_HALVES
            ],
        )
    )
    running_window = Window.partitionBy("conv_id", "part").orderBy("place")
    prefix_hash_cols = [
        bit_xor(half)
        .over(running_window)
        .bitwiseXOR(zeroifnull(f"carried_{half}"))
        .alias(half)
        for half in _HASH_HALVES
    ]
    return turn_hashes.join(carry_hashes, ["conv_id", "part"]).select(
        "conv_id", "place", "n_turns", *prefix_hash_cols
    )


def _drop_prefix_conversations(prefix_hashes: DataFrame) -> DataFrame:
    """Anti join conversations against proper prefixes, deduplicating both sides so a common prefix is one row."""
    by_full_hash = prefix_hashes.filter("place = n_turns").groupBy(*_HASH_HALVES)
    conversations = by_full_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefix_hashes.filter("place < n_turns").select(*_HASH_HALVES).distinct()
    )
    return conversations.join(proper_prefixes, list(_HASH_HALVES), "left_anti").drop(
        *_HASH_HALVES
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(lit(template.before_role), "role", lit(template.after_role))
    turn = struct(
        "place",
        concat(header, "text", lit(template.after_text)).alias("text"),
        when(col("role") == template.trained_role, length(header)).alias(
            "trained_from"
        ),
    )
    group_keys = ["conv_id", "part", "n_turns", "n_copies"]
    parts = turns.groupBy(*group_keys).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    return parts.select(
        *group_keys,
        array_join("turns.text", "").alias("text"),
        _compute_training_spans(col("turns")).alias("trained_spans"),
    )


def _compute_training_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc.end + length(turn.text)
        span = struct((acc.end + turn.trained_from).alias("start"), end.alias("end"))
        spans = when(turn.trained_from.isNull(), acc.spans).otherwise(
            concat(acc.spans, array(span))
        )
        return struct(end.alias("end"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(turns, initial, add_turn).spans
