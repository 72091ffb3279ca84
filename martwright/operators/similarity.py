"""Fuzzy matching of names within edit distance 2, with exact results and no all-pairs comparison.

Two edits can't affect all three segments of a name, so any match contains one segment unchanged and
near its original position (Li et al., "Pass-Join", 2011). Only names that share a segment are compared.

When many names share a segment, pairwise comparison becomes quadratic again, so those are matched on
gap patterns instead. A pattern is a name with two gaps, each matching zero or one character.
Two names are within two edits if and only if they share a pattern, so all names with the same
pattern can be linked to the minimum name in the group without any comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    explode,
    floor,
    levenshtein,
    lit,
    sequence,
    shiftright,
    xxhash64,
)

from martwright.columns import col
from martwright.operators.components import build_star_edges
from martwright.operators.joins import find_hot_keys, join_on_keys
from martwright.operators.shaping import explode_entries
from martwright.runtime import materialize

MAX_EDITS = 2
_NUM_SEGMENTS = MAX_EDITS + 1
_BUCKET_KEYS = ["bucket"]


def find_fuzzy_match_edges(
    df: DataFrame, name_column: str, block_column: str, max_bucket_size: int = 100
) -> DataFrame:
    """Return edges with the same connected components as linking all names in a block within two edits.

    `max_bucket_size` is the number of names per segment above which gap patterns replace pairwise
    comparison. It affects only performance.
    """
    names_df = (
        df.select(col(block_column).alias("block"), col(name_column).alias("name"))
        .dropna()
        .distinct()
    )
    segments = _generate_segments(materialize(names_df))
    bucket_sizes = segments.groupBy(_BUCKET_KEYS).agg(
        count("*").alias("names"), count_if("is_own").alias("owners")
    )
    candidate_buckets = bucket_sizes.filter(
        (F.col("names") > 1) & (F.col("owners") > 0)
    )
    hot_keys = find_hot_keys(segments, _BUCKET_KEYS)
    segments = materialize(
        join_on_keys(segments, candidate_buckets, _BUCKET_KEYS, "inner", hot=hot_keys)
    )

    probe_df = segments.filter(F.col("owners") <= max_bucket_size)
    index_df = probe_df.filter("is_own").select(
        "bucket", F.col("block").alias("other_block"), F.col("name").alias("other")
    )
    matched_pairs = join_on_keys(
        probe_df, index_df, _BUCKET_KEYS, "inner", hot=hot_keys
    ).filter(
        (F.col("block") == F.col("other_block"))
        & (levenshtein("name", "other", MAX_EDITS) > 0)
    )

    large_bucket_names = (
        segments.filter(F.col("owners") > max_bucket_size)
        .select("block", "name")
        .distinct()
    )
    pattern_edges = build_star_edges(
        _generate_gap_patterns(large_bucket_names),
        "name",
        ["block", "head", "middle", "tail"],
    )
    return matched_pairs.select("name", "other").union(pattern_edges)


def _generate_segments(names_df: DataFrame) -> DataFrame:
    """Hash each substring of a name that could be a segment of an equal-length or shorter match.

    `is_own` marks the name's own three segments. A segment preceded by `piece_no` others only needs to
    be searched for within that many characters of its position. The same bound applies from the end.
    """
    segment_offsets = explode_entries(
        {"shorter_by": length_diff, "piece_no": segment_index, "shift": shift}
        for length_diff in range(MAX_EDITS + 1)
        for segment_index in range(_NUM_SEGMENTS)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment_index
    )
    length = F.length("name") - F.col("shorter_by")
    start = floor(length * F.col("piece_no") / _NUM_SEGMENTS).cast("int") + F.col(
        "shift"
    )
    end = floor(length * (F.col("piece_no") + 1) / _NUM_SEGMENTS).cast("int") + F.col(
        "shift"
    )
    return (
        names_df.select("*", segment_offsets)
        .filter((length >= 0) & (start >= 0) & (end <= F.length("name")))
        .select(
            "block",
            "name",
            xxhash64("block", length, "piece_no", _name_substring(start, end)).alias(
                "bucket"
            ),
            ((F.col("shorter_by") == 0) & (F.col("shift") == 0)).alias("is_own"),
        )
    )


def _generate_gap_patterns(names_df: DataFrame) -> DataFrame:
    """Generate all two-gap patterns of each name. Even slots lie between characters, and odd slots replace one."""
    last_slot = 2 * F.length("name")
    first_gap = F.col("first_gap")
    second_gap = F.col("second_gap")
    gaps_df = names_df.withColumn("first_gap", explode(sequence(lit(0), last_slot)))
    gaps_df = gaps_df.withColumn(
        "second_gap", explode(sequence(first_gap + first_gap % 2, last_slot))
    )
    return gaps_df.select(
        "block",
        "name",
        _name_substring(lit(0), shiftright(first_gap, 1)).alias("head"),
        _name_substring(shiftright(first_gap + 1, 1), shiftright(second_gap, 1)).alias(
            "middle"
        ),
        _name_substring(shiftright(second_gap + 1, 1), F.length("name")).alias("tail"),
    )


def _name_substring(start: Column, end: Column) -> Column:
    return F.col("name").substr(start + 1, end - start)
