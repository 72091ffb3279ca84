"""Suggested repairs for rows dropped because of malformed foreign keys or unsupported timestamp formats.

Loads never apply these suggestions. They are meant to be reviewed and sent back to the source owner.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat,
    count,
    explode,
    left,
    lit,
    when,
)

from martwright.columns import ROW_NO, col
from martwright.functions.text import normalize_for_comparison
from martwright.functions.times import is_invalid_timestamp, parse_time_leniently
from martwright.operators.shaping import explode_entries
from martwright.runtime import materialize_as_parquet

# Few ids share a prefix of this length, so joining on it is cheap.
_ID_PREFIX_LENGTH = 16


def suggest_parents(
    child_df: DataFrame, parent_df: DataFrame, id_column: str
) -> DataFrame:
    """Return each orphaned foreign key (`unknown_id`) with its `row_count` and its likely parent id.

    A parent is a candidate if its id equals or starts with the non-blank orphaned id, ignoring case and
    padding. `suggested_id` is set if there is exactly one of these `candidates`.
    To avoid pairwise comparison, each parent id is truncated only to the lengths of the orphaned ids that
    share its prefix, and to the lengths of those shorter than `_ID_PREFIX_LENGTH`.
    """
    child_ids_df = child_df.select(col(id_column).alias("unknown_id")).dropna()
    parent_ids_df = (
        parent_df.select(col(id_column).alias("parent_id")).dropna().distinct()
    )
    counts_df = child_ids_df.groupBy("unknown_id").agg(count("*").alias("row_count"))
    orphans_df = counts_df.join(
        parent_ids_df, F.col("unknown_id") == F.col("parent_id"), "left_anti"
    )
    orphans_df = materialize_as_parquet(
        orphans_df.withColumn("stub", normalize_for_comparison(F.col("unknown_id")))
    )

    is_short = F.length("stub").between(1, _ID_PREFIX_LENGTH - 1)
    short_lengths = [
        length
        for (length,) in orphans_df.filter(is_short)
        .select(F.length("stub"))
        .distinct()
        .collect()
    ]
    lengths_df = (
        orphans_df.filter(~is_short)
        .groupBy(_id_prefix("stub"))
        .agg(collect_set(F.length("stub")).alias("lengths"))
    )
    normalized_df = parent_ids_df.withColumn(
        "folded", normalize_for_comparison(F.col("parent_id"))
    )
    length = explode(concat(coalesce("lengths", array()), lit(short_lengths)))
    prefixes_df = (
        normalized_df.select("*", _id_prefix("folded"))
        .join(lengths_df, "beginning", "left")
        .withColumn("length", length)
    )
    prefixes_df = prefixes_df.filter(F.length("folded") >= F.col("length"))
    candidates_df = prefixes_df.groupBy(left("folded", "length").alias("stub")).agg(
        count("*").alias("candidates"),
        when(count("*") == 1, F.min("parent_id")).alias("suggested_id"),
    )
    return (
        orphans_df.join(candidates_df, "stub", "left")
        .fillna({"candidates": 0})
        .drop("stub")
    )


def suggest_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each invalid timestamp in `columns` as `raw_value`, with a `suggested_time` if it parses leniently."""
    unpivoted_df = df.select(
        ROW_NO,
        explode_entries(
            {"column_name": name, "raw_value": col(name)} for name in columns
        ),
    )
    raw_value = F.col("raw_value")
    return unpivoted_df.filter(is_invalid_timestamp(raw_value)).withColumn(
        "suggested_time", parse_time_leniently(raw_value)
    )


def _id_prefix(id_column: str) -> Column:
    return left(id_column, lit(_ID_PREFIX_LENGTH)).alias("beginning")
