"""Stream-stream interval join that handles key skew changing over time.

Spark's built-in stream join assigns each key to one state store, fixed when the job first starts.
This join buffers the rows that can still match in a table instead, so each micro-batch detects its own
hot keys and salts them across all tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from martwright.columns import EXPORT_DATE, col
from martwright.operators.joins import find_hot_keys, num_salt_buckets
from martwright.runtime import map_concurrently, materialize_as_parquet
from martwright.sources.parquet_tables import ParquetTable
from martwright.streaming.event_time import match_within_days

_OTHER_SIDE = {"left": "right", "right": "left"}


@dataclass(frozen=True)
class StreamIntervalJoin:
    """Joins rows on `key` if exported at most `days` apart, appending them to `pairs` as structs `left` and `right`.

    Each stream must arrive in `export_date` order, but either may run ahead. A row is buffered in `recent`
    until the other stream has advanced past its join window. Null keys never match.
    """

    key: str
    days: int
    pairs: ParquetTable
    recent: ParquetTable

    def writer(self, left: DataFrame, right: DataFrame) -> DataStreamWriter:
        def wrap_in_struct(stream_df: DataFrame, side: str) -> DataFrame:
            return stream_df.filter(col(self.key).isNotNull()).select(
                struct("*").alias(side)
            )

        combined_df = wrap_in_struct(left, "left").unionByName(
            wrap_in_struct(right, "right"), allowMissingColumns=True
        )
        for table in (self.pairs, self.recent):
            table.create(combined_df.schema)
        return combined_df.writeStream.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize_as_parquet(batch_df)
        buffered_df = self.recent.read()
        combined_df = batch_df.unionByName(buffered_df)
        hot_keys = map_concurrently(
            lambda side: find_hot_keys(_select_join_side(combined_df, side), self.key),
            _OTHER_SIDE,
        )
        salt_options = {
            "left_hot": hot_keys["left"],
            "right_hot": hot_keys["right"],
            "salts": num_salt_buckets(combined_df),
        }

        def join_sides(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
            return match_within_days(
                _select_join_side(left_df, "left"),
                _select_join_side(right_df, "right"),
                self.key,
                self.days,
                **salt_options,
            )

        self.pairs.in_batch(batch_id).append(
            join_sides(batch_df, combined_df).unionByName(
                join_sides(buffered_df, batch_df)
            )
        )
        # Update the buffer last, so a batch that fails before this point sees the same buffered rows on replay.
        self.recent.in_batch(batch_id).replace(self._within_reach(combined_df))

    def _within_reach(self, rows: DataFrame) -> DataFrame:
        """Return the rows that can still match. A stream may send more rows for its latest date, but none earlier."""
        max_dates = rows.agg(
            *[F.max(F.col(side)[EXPORT_DATE]).alias(side) for side in _OTHER_SIDE]
        ).first()
        days_behind = [
            datediff(lit(max_dates[other_side]).cast("date"), F.col(side)[EXPORT_DATE])
            for side, other_side in _OTHER_SIDE.items()
        ]
        return rows.filter(coalesce(*days_behind, lit(0)) <= self.days)


def _select_join_side(rows: DataFrame, side: str) -> DataFrame:
    return rows.filter(F.col(side)[EXPORT_DATE].isNotNull()).select(f"{side}.*")
