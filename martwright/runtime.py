"""Runtime utilities: session setup, shared scratch storage and concurrent Spark actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Split partitions that are still skewed after the hottest keys are salted.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every partition on one side fits this limit, to avoid sorting the large table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load builds and compiles hundreds of small plans, and a stream repeats them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_checkpoint_lock = threading.Lock()


def build_session(app_name: str = "martwright") -> SparkSession:
    """Get or create a session with `RECOMMENDED_SETTINGS`. Master, memory and directories come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="martwright-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def reading_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read many files per task, without overriding explicit settings.

    By default, Spark launches one task per listed path and one task per 32 files read.
    """
    small_file_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2
        * spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 256 << 10,
    }
    unset_keys = [key for key in small_file_conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, small_file_conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like `materialize`, but use Parquet for column and partition pruning and accurate size statistics in joins."""
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def map_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so that small tables don't queue behind large ones."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(_inherit_job_group(action), item) for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Like `map_concurrently`, but run different actions and return their results as a list."""
    return list(map_concurrently(lambda action: action(), actions).values())


def commit_in_order(
    prepare_write: Callable[[Item], AbstractContextManager], items: Iterable[Item]
) -> None:
    """Prepare all writes concurrently, but commit them sequentially in input order.

    `prepare_write` returns a context manager that stages the write on entry and commits on a clean exit.
    If one write fails, the earlier ones still commit and the later ones don't.
    """

    def write_and_commit(item: Item, previous_future: Future | None) -> None:
        with prepare_write(item):
            if previous_future is not None:
                previous_future.result()

    items = list(items)
    last_future = None
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        for item in items:
            last_future = pool.submit(
                _inherit_job_group(write_and_commit), item, last_future
            )
    if last_future is not None:
        last_future.result()


def _inherit_job_group(action: Callable) -> Callable:
    return inheritable_thread_target(SparkSession.active())(action)
