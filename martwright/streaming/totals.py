"""Running totals over a stream that may contain duplicate rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.columns import col, cols
from martwright.operators.matching import filter_existing_rows
from martwright.operators.shaping import create_empty_df
from martwright.runtime import materialize
from martwright.sources.parquet_tables import ParquetTable
from martwright.streaming.loads import first_unseen_rows


def maintain_totals(
    stream_df: DataFrame,
    keys: Sequence[str],
    seen: ParquetTable,
    totals: ParquetTable,
    group: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Aggregate the first row for each key into `totals`, tracking processed keys in `seen`.

    `summarize` must return one row per `group`, and all its other columns must be additive.
    """
    seen.create(stream_df.select(cols(keys)).schema)
    totals.create(
        summarize(create_empty_df(stream_df.sparkSession, stream_df.schema)).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(first_unseen_rows(batch_df, seen.read(), keys))
        batch_totals_df = materialize(summarize(new_df))
        sum_exprs = [
            F.sum(col(name)).alias(name)
            for name in batch_totals_df.columns
            if name not in group
        ]
        updated_df = (
            filter_existing_rows(totals.read(), batch_totals_df, group)
            .unionByName(batch_totals_df)
            .groupBy(cols(group))
            .agg(*sum_exprs)
        )
        # Write totals before keys. Otherwise a replay after a failure between the writes would skip uncounted rows.
        totals.in_batch(batch_id).upsert(updated_df, group)
        seen.in_batch(batch_id).append(new_df.select(cols(keys)))

    return stream_df.writeStream.foreachBatch(process_batch)
