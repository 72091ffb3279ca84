"""Stateful streaming jobs that use a watermark on `export_date` to bound Spark's state store.

Each stream must arrive in `export_date` order, though one day may span several batches.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from martwright.columns import EXPORT_DATE, col
from martwright.operators.cleaning import has_invalid_timestamp
from martwright.operators.joins import HotKeys, explode_salts, assign_salt
from martwright.operators.missing import is_complete
from martwright.runtime import materialize
from martwright.sources.parquet_tables import ParquetTable

_SECONDS_PER_DAY = 86_400
# Watermarks start in 1970 and would treat earlier dates as late data, so event time is measured from this date.
_EPOCH_DATE = "0000-01-01"


def match_within_days(
    left: DataFrame,
    right: DataFrame,
    key: str,
    max_days: int,
    *,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
    salts: int = 256,
) -> DataFrame:
    """Join two streams on `key`, returning rows exported at most `max_days` apart as structs `left` and `right`.

    A row is evicted from state once both streams pass its join window. Each side's hot keys are salted into `salts`
    buckets and replicated on the other side. State depends on the hot keys and `salts`, so keep both across restarts.
    """
    hot_keys = {
        "left": (left_hot or {}).get((key,), []),
        "right": (right_hot or {}).get((key,), []),
    }
    salt_columns = {side: f"{side}_salt" for side in hot_keys if hot_keys[side]}
    if set(hot_keys["left"]) & set(hot_keys["right"]):
        # A key that is hot on both sides is spread over every combination of left and right salts.
        salts = math.isqrt(salts)

    def prepare_join_side(side: str, stream: DataFrame) -> DataFrame:
        df = stream.select(
            "*", struct("*").alias(side), _event_time().alias(f"{side}_time")
        )
        for skewed_side, salt_column in salt_columns.items():
            salt_args = [col(key)], hot_keys[skewed_side], salts
            df = df.withColumn(
                salt_column,
                (
                    assign_salt(stream, *salt_args)
                    if skewed_side == side
                    else explode_salts(*salt_args)
                ),
            )
        df = df.select(col(key), *salt_columns.values(), side, f"{side}_time")
        return df.withWatermark(f"{side}_time", "1 day")

    # Use hours, because the length of a day varies with daylight saving time in the session time zone.
    max_interval = expr(f"INTERVAL {24 * max_days} HOURS")
    in_window = F.col("right_time").between(
        F.col("left_time") - max_interval, F.col("left_time") + max_interval
    )
    joined_df = (
        prepare_join_side("left", left)
        .join(prepare_join_side("right", right), [key, *salt_columns.values()])
        .filter(in_window)
    )
    return joined_df.select("left", "right")


def monitor_quality(
    stream: DataFrame,
    target: ParquetTable,
    time_columns: Sequence[str],
    window_days: int,
) -> DataStreamWriter:
    """Maintain total, incomplete and invalid-timestamp row counts over a `window_days` window that slides daily."""
    flags_df = stream.select(
        _event_time().alias("event_time"),
        (~is_complete(stream)).alias("incomplete"),
        has_invalid_timestamp(time_columns).alias("bad_time"),
    )
    metrics_df = (
        flags_df.withWatermark("event_time", "1 day")
        .groupBy(window("event_time", f"{window_days} days", "1 day"))
        .agg(
            count("*").alias("row_count"),
            count_if("incomplete").alias("incomplete_rows"),
            count_if("bad_time").alias("bad_time_rows"),
        )
        .select(
            _event_time_to_date(F.col("window.start")).alias("window_start"),
            "row_count",
            "incomplete_rows",
            "bad_time_rows",
        )
    )
    target.create(metrics_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be evaluated, because evaluation commits the aggregation state.
        batch_df = materialize(batch_df)
        if not batch_df.isEmpty():
            target.in_batch(batch_id).upsert(
                batch_df.hint("rebalance"), ["window_start"]
            )

    return metrics_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def _event_time() -> Column:
    return timestamp_seconds(
        datediff(EXPORT_DATE, lit(_EPOCH_DATE).cast("date")).cast("bigint")
        * _SECONDS_PER_DAY
    )


def _event_time_to_date(event_time: Column) -> Column:
    return date_add(
        lit(_EPOCH_DATE).cast("date"),
        floor(unix_seconds(event_time) / _SECONDS_PER_DAY).cast("int"),
    )
