"""Utilities for running scheduled streaming jobs and replaying stored data through them."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from martwright.operators.shaping import union_by_name
from martwright.runtime import map_concurrently, reading_small_files
from martwright.sources.archive import unpack_archive
from martwright.sources.filesystem import Location
from martwright.sources.parquet_tables import Folder

_DELIVERY = "delivery"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROWS_PER_STATE_STORE = 100_000
_FEWEST_STATE_STORES = 8


@contextmanager
def state_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Limit shuffle partitions for stateful jobs started in this block, assuming at most `rows` rows of state.

    Spark fixes one state store per shuffle partition when a job first starts, and checkpoints each after
    every batch. In a session sized for the largest table, most of them would be nearly empty.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(
        _SHUFFLE_PARTITIONS,
        min(
            int(original_partitions),
            max(_FEWEST_STATE_STORES, rows // _ROWS_PER_STATE_STORE),
        ),
    )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from `checkpoint`, process all available data, then stop the query."""
    with reading_small_files(SparkSession.active()):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


class Replay:
    """Replays stored data through a streaming job in several deliveries, for backfills and test runs.

    The job is stopped after each delivery and rebuilt for the next, simulating scheduled runs.
    """

    def __init__(self, folder: Folder, deliveries: int = 3) -> None:
        self._spark = folder.spark
        self._root = Location(folder.spark, folder.path)
        self._deliveries = deliveries

    def tables(
        self,
        tables: Mapping[str, DataFrame],
        order: Column,
        build_writer: Callable[..., DataStreamWriter],
    ) -> None:
        """Replay tables together by ascending numeric `order`. `build_writer` takes the streams by table name."""
        delivery_index = self._delivery_no(
            union_by_name(df.select(order.alias("order")) for df in tables.values()),
            order,
        )

        def stage_table(name: str) -> None:
            tables[name].withColumn(_DELIVERY, delivery_index).write.partitionBy(
                _DELIVERY
            ).parquet(self._waiting(name).path)

        def read_stream(name: str) -> DataFrame:
            reader = self._spark.readStream.schema(tables[name].schema).option(
                "recursiveFileLookup", True
            )
            return reader.parquet(self._inbox(name).path)

        map_concurrently(stage_table, tables)
        for _ in self._arrivals(list(tables)):
            drain(
                build_writer(**{name: read_stream(name) for name in tables}),
                (self._root / "progress").path,
            )

    def files(
        self,
        archive_df: DataFrame,
        order: Column,
        build_writer: Callable[[str], DataStreamWriter],
    ) -> None:
        """Replay archived files by ascending numeric `order`. `build_writer` takes a glob of the landing directory."""
        delivery_index = self._delivery_no(
            archive_df.select(order.alias("order")), order
        )
        unpack_archive(
            archive_df.withColumn(_DELIVERY, delivery_index),
            self._waiting("files").path,
            _DELIVERY,
        )
        for _ in self._arrivals(["files"]):
            drain(
                build_writer(self._inbox("files").path + "/*"),
                (self._root / "progress").path,
            )

    def _delivery_no(self, orders: DataFrame, order: Column) -> Column:
        """Bucket `order` by approximate quantile into deliveries of similar size. Ties share a delivery."""
        probabilities = [i / self._deliveries for i in range(1, self._deliveries)]
        boundaries = (
            orders.approxQuantile("order", probabilities, 0.01) if probabilities else []
        )
        return sum(
            ((order.cast("double") > boundary).cast("int") for boundary in boundaries),
            lit(0),
        )

    def _arrivals(self, names: list[str]) -> Iterator[int]:
        """Move each delivery from staging to the landing directories, then yield its index."""
        for delivery_index in range(self._deliveries):
            for name in names:
                self._inbox(name).make_folder()
                partition_dir = self._waiting(name) / f"{_DELIVERY}={delivery_index}"
                if partition_dir.exists():
                    partition_dir.move_to(self._inbox(name) / f"{delivery_index:06d}")
            yield delivery_index

    def _waiting(self, name: str) -> Location:
        return self._root / f"waiting/{name}"

    def _inbox(self, name: str) -> Location:
        return self._root / f"inbox/{name}"
