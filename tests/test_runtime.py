from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from martwright.operators.ordering import add_row_numbers
from martwright.runtime import (
    map_concurrently,
    materialize,
    new_scratch_path,
    get_shared_folder,
)
from tests.support import assert_rows_equal


def session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    paths = [None]
    sc = SimpleNamespace(
        master=master, getCheckpointDir=lambda: paths[-1], setCheckpointDir=paths.append
    )
    return SimpleNamespace(conf={}, sparkContext=sc)


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert new_scratch_path(spark, "x").startswith(get_shared_folder(spark))
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoint_dir(master))


def test_local_mode_reuses_one_temp_dir():
    session = session_without_checkpoint_dir("local[2]")
    assert get_shared_folder(session) == get_shared_folder(session)


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = materialize(spark.range(5))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    random_uuid = expr("reflect('java.util.UUID', 'randomUUID')")
    numbered_df = add_row_numbers(
        spark.range(2000).repartition(8, random_uuid), "no"
    ).rows
    expected = numbered_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(numbered_df.select("*"), expected)


def test_concurrent_actions_inherit_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = map_concurrently(
            lambda _: sc.getLocalProperty("spark.jobGroup.id"), "ab"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == {"a": "nightly", "b": "nightly"}
