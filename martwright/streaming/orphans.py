"""Streaming referential integrity: buffer child rows until their parent arrives or a grace period expires."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_add, greatest, least, lit, when
from pyspark.sql.streaming import DataStreamWriter

from martwright.columns import EXPORT_DATE, ROW_NO, col, cols
from martwright.operators.joins import find_hot_keys, join_on_keys
from martwright.operators.matching import filter_existing_rows, new_rows
from martwright.runtime import map_concurrently, materialize
from martwright.sources.parquet_tables import Folder, ParquetTable


@dataclass(frozen=True)
class OrphanRouter:
    """Routes child rows to `loaded` or `orphans`, adding an `outcome` and a `decided_on` date.

    A child is 'loaded' if its parent was exported on or before the same day, 'released' if the parent follows
    within `patience_days`, and an 'orphan' otherwise. Outcomes depend only on export dates, so either stream
    may run ahead, as long as parents arrive in date order. Pending children are buffered in a table in
    `state` rather than in per-key streaming state, so there is no limit on their number per parent.
    """

    key: str
    patience_days: int
    loaded: ParquetTable
    orphans: ParquetTable
    state: Folder

    def writer(self, children: DataFrame, parents: DataFrame) -> DataStreamWriter:
        arrivals = parents.select(col(self.key), F.col(EXPORT_DATE).alias("arrived_on"))
        combined_df = children.unionByName(arrivals, allowMissingColumns=True)
        self._arrivals.create(arrivals.schema)
        for table in (self.loaded, self.orphans, self._held):
            table.create(self._decide(combined_df).schema)
        return combined_df.writeStream.foreachBatch(self._process)

    def close(self) -> None:
        """Move all pending children to `orphans`. Call only after the streams have ended permanently."""
        pending_df = self._held.read()
        self.orphans.append(new_rows(pending_df, self.orphans.read(), [ROW_NO]))
        self._held.replace(pending_df.limit(0))

    @property
    def _arrivals(self) -> ParquetTable:
        return self.state.table("arrivals")

    @property
    def _held(self) -> ParquetTable:
        return self.state.table("held")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        join_keys = [self.key]
        parents = batch_df.filter(F.col("arrived_on").isNotNull())
        children = batch_df.filter(F.col("arrived_on").isNull()).drop("arrived_on")

        first_arrivals = parents.groupBy(cols(join_keys)).agg(
            F.min("arrived_on").alias("arrived_on")
        )
        existing_arrivals = filter_existing_rows(
            self._arrivals.read(), parents, join_keys
        )
        self._arrivals.in_batch(batch_id).append(
            new_rows(first_arrivals, existing_arrivals, join_keys)
        )

        pending_df = children.unionByName(
            self._held.read().select(cols(children.columns))
        )
        arrivals = filter_existing_rows(self._arrivals.read(), pending_df, join_keys)
        classified_df = materialize(
            self._decide(
                join_on_keys(
                    pending_df,
                    arrivals,
                    join_keys,
                    hot=find_hot_keys(pending_df, join_keys),
                )
            )
        )

        # More parents may still arrive for the latest date seen, but not for earlier dates.
        watermark = lit(parents.agg(F.max("arrived_on")).first()[0]).cast("date")
        is_orphan = F.col("outcome") == "orphan"
        is_expired = coalesce(F.col("decided_on") < watermark, lit(False))
        filters_by_table = {
            self.loaded: ~is_orphan,
            self.orphans: is_orphan & is_expired,
        }
        map_concurrently(
            lambda table: table.in_batch(batch_id).append(
                classified_df.filter(filters_by_table[table])
            ),
            filters_by_table,
        )
        # Write this last, so that a batch that failed earlier sees the same pending children on replay.
        self._held.in_batch(batch_id).replace(
            classified_df.filter(is_orphan & ~is_expired)
        )

    def _decide(self, children: DataFrame) -> DataFrame:
        """Compute each child's outcome, assuming no more parents arrive."""
        child_date = F.col(EXPORT_DATE)
        parent_date = F.col("arrived_on")
        deadline = date_add(child_date, self.patience_days)
        outcome = (
            when(parent_date <= child_date, "loaded")
            .when(parent_date <= deadline, "released")
            .otherwise("orphan")
        )
        decided_on = greatest(child_date, least(parent_date, deadline))
        return children.withColumns(
            {"outcome": outcome, "decided_on": decided_on}
        ).drop("arrived_on")
