"""Attribute history as a type 2 slowly changing dimension (SCD2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from martwright.columns import EXPORT_DATE, ROW_NO, cols
from martwright.operators.joins import find_hot_keys, join_on_keys
from martwright.operators.matching import filter_existing_rows
from martwright.operators.ordering import with_group_sequence


def compute_scd2_changes(
    batch_df: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    history_df: DataFrame | None = None,
) -> DataFrame:
    """Return the versions that a batch opens or may close, ready to upsert by key and `version_no`.

    A row opens a version if its `tracked_columns` differ from the previous row's, ordered by
    `export_date` and `row_no`. `valid_to` is exclusive, and null for a current version. Batches must
    arrive in date order, because only the current versions of their keys are read from `history_df`.
    """
    state = struct(*cols(tracked_columns)).alias("state")
    order = ["valid_from", ROW_NO]
    hot = find_hot_keys(batch_df, keys)

    events_df = batch_df.select(
        *cols(keys), state, col(EXPORT_DATE).alias("valid_from"), ROW_NO
    )
    if history_df is not None:
        current_df = filter_existing_rows(
            history_df.filter(col("valid_to").isNull()), batch_df, keys
        )
        # The stored version has a null `row_no`, so it sorts before incoming rows with the same date.
        events_df = events_df.unionByName(
            current_df.select(*cols(keys), state, "valid_from"),
            allowMissingColumns=True,
        )

    sequenced_df = with_group_sequence(events_df, keys, order, hot, previous="state")
    changes_df = sequenced_df.filter(~col("state").eqNullSafe(col("previous"))).select(
        cols(events_df.columns)
    )
    versions_df = with_group_sequence(
        changes_df, keys, order, hot, following="valid_from"
    )

    version_no = col("place")
    if history_df is not None:
        versions_df = join_on_keys(
            versions_df,
            current_df.select(*cols(keys), "version_no"),
            keys,
            nulls_match=True,
            hot=hot,
        )
        version_no += coalesce(col("version_no") - 1, lit(0))
    return versions_df.select(
        *cols(keys),
        version_no.cast("int").alias("version_no"),
        "state.*",
        "valid_from",
        col("following").alias("valid_to"),
    )
