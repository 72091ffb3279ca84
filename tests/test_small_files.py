"""Tests that many small export files are packed into a few tasks. The exports are synthetic."""

from martwright.marketplace import CUSTOMERS
from martwright.plans.stage import Sources
from martwright.streaming.running import drain
from tests.support import write_files


def test_stream_lists_and_reads_many_files_in_few_tasks(spark, tmp_path):
    sc, batch_stats = spark.sparkContext, []
    cores = sc.defaultParallelism
    tracker = sc.statusTracker()
    (input_dir,) = write_files(
        tmp_path / "inbox", {f"{i}.csv": "x\n" for i in range(100 * cores)}
    )

    def record_batch_stats(batch_df, _):
        row_count = batch_df.count()
        job_ids = tracker.getJobIdsForGroup(sc.getLocalProperty("spark.jobGroup.id"))
        stages = [
            tracker.getStageInfo(stage_id)
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        batch_stats.append(
            (
                row_count,
                max(
                    [
                        batch_df.rdd.getNumPartitions(),
                        *(stage.numTasks for stage in stages if stage),
                    ]
                ),
            )
        )

    drain(
        spark.readStream.text(input_dir).writeStream.foreachBatch(record_batch_stats),
        f"{tmp_path}/progress",
    )
    ((row_count, max_tasks),) = batch_stats
    assert row_count == 100 * cores and max_tasks <= 2 * cores
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_staging_parses_many_files_in_few_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    csv_text = ",".join(CUSTOMERS.schema.names) + "\nc,p,1,x,y\n"
    write_files(
        tmp_path / "customers", {f"{i}.csv": csv_text for i in range(100 * cores)}
    )
    delivery = Sources(str(tmp_path)).read(spark, [CUSTOMERS])
    assert delivery.sizes == {"customers": 100 * cores}
    assert delivery.records.rdd.getNumPartitions() <= 2 * cores
