"""Incremental loads from a stream into a single target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from martwright.columns import ROW_NO, col, cols
from martwright.operators.dedup import keep_last
from martwright.operators.keys import remap_keys
from martwright.operators.matching import deduplicate_new_rows, filter_existing_rows
from martwright.plans.key_maps import KeyStore
from martwright.sources.parquet_tables import ParquetTable


def first_unseen_rows(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch's first row for each key that isn't in `existing_df`.

    A batch is usually much smaller than its table. Filtering the table to the batch's keys first lets Spark
    broadcast those keys and only scan the table, whereas a direct anti join would shuffle all the table's keys.
    """
    return deduplicate_new_rows(
        batch_df, filter_existing_rows(existing_df, batch_df, keys), keys
    )


def load_new_rows(
    stream: DataFrame, target: ParquetTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Append the first row for each key. Keys never expire, so a row resent months later is still deduplicated."""
    target.create(stream.schema)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.in_batch(batch_id).append(
            first_unseen_rows(batch_df, target.read(), keys)
        )

    return stream.writeStream.foreachBatch(load_batch)


def upsert_latest(
    stream: DataFrame, target: ParquetTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert the row with the highest `row_no` for each key, regardless of arrival order."""
    target.create(stream.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = filter_existing_rows(target.read(), batch_df, keys).select(
            *cols(keys), F.col(ROW_NO).alias("_stored")
        )
        latest_df = keep_last(batch_df, keys, lookup=existing_df)
        updates_df = latest_df.filter(
            F.col("_stored").isNull() | (F.col(ROW_NO) > F.col("_stored"))
        )
        target.in_batch(batch_id).upsert(updates_df.drop("_stored"), keys)

    return stream.writeStream.foreachBatch(upsert_batch)


def assign_surrogate_keys(
    stream: DataFrame,
    target: ParquetTable,
    key_store: KeyStore,
    id_column: str,
    key_column: str,
) -> DataStreamWriter:
    """Append every row with `key_column` set to a dense, stable surrogate key for its `id_column`."""
    target.create(stream.withColumn(key_column, lit(0).cast("bigint")).schema)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_map = key_store.extend(id_column, batch_df, only_for=[batch_df])
        keyed_df = remap_keys(
            batch_df.withColumn(key_column, col(id_column)), {key_column: key_map}
        )
        target.in_batch(batch_id).append(keyed_df)

    return stream.writeStream.foreachBatch(load_batch)
