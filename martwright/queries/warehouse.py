"""End-to-end loads of all eight tables into a Parquet warehouse."""

from pyspark.sql import DataFrame, SparkSession

from martwright.columns import RUN_NO, data_columns
from martwright.marketplace import MARKETPLACE, SELLERS
from martwright.operators.shaping import create_literal_df
from martwright.plans.conform import get_declared_time_columns
from martwright.plans.load import Warehouse
from martwright.plans.refresh import refresh
from martwright.queries.inputs import (
    earlier,
    land_files,
    later,
    read_all_raw,
    build_sources,
    create_workspace,
)
from martwright.queries.summaries import select_row_ids, compute_table_totals


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job twice on the export files and the sellers table. The second run inserts no rows."""
    sources = build_sources(
        land_files(spark, data_dir), read_all_raw(spark, data_dir, [SELLERS])
    )
    workspace = create_workspace(spark, "refresh")
    warehouse = Warehouse.in_folder(MARKETPLACE, workspace / "warehouse")
    first_report, second_report = (
        refresh(
            sources,
            workspace / "staging",
            workspace.table("quarantine"),
            warehouse,
            run_no,
        )
        for run_no in (1, 2)
    )

    run_stats_df = create_literal_df(
        spark,
        "source_name string, staged_rows bigint, first_inserted bigint, second_inserted bigint",
        [
            (
                name,
                second_report[name].staged_rows,
                first_report[name].added_rows,
                second_report[name].added_rows,
            )
            for name in first_report
        ],
    )
    return run_stats_df.join(compute_table_totals(warehouse.read()), "source_name")


def refresh_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with schema inference, and return the resulting type of each warehouse column."""
    sources = build_sources(
        land_files(spark, data_dir),
        read_all_raw(spark, data_dir, [SELLERS]),
        infer_types=True,
    )
    workspace = create_workspace(spark, "refresh")
    warehouse = Warehouse.in_folder(MARKETPLACE, workspace / "warehouse")
    report = refresh(
        sources,
        workspace / "staging",
        workspace.table("quarantine"),
        warehouse,
        run_no=1,
    )

    tables = warehouse.read()
    column_info = [
        (
            spec.name,
            name,
            tables[spec.name].schema[name].dataType.simpleString(),
            report[spec.name].rows_after,
        )
        for spec in MARKETPLACE
        for name in data_columns(tables[spec.name])
        if name != spec.identity
    ]
    return create_literal_df(
        spark,
        "source_name string, column_name string, data_type string, row_count bigint",
        column_info,
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial rows and then the full snapshot twice, insert-only, and return each stored row's IDs."""
    snapshot = read_all_raw(spark, data_dir)
    initial = {name: earlier(df) for name, df in snapshot.items()}
    warehouse = Warehouse.in_folder(MARKETPLACE, create_workspace(spark, "warehouse"))
    for run_no, staged in enumerate([initial, snapshot, snapshot], 1):
        warehouse.load(staged, run_no, times=get_declared_time_columns(MARKETPLACE))
    return select_row_ids(warehouse.read(), RUN_NO)


def upsert_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial rows, upsert the incremental rows, and return each stored row's IDs."""
    raw_tables = read_all_raw(spark, data_dir)
    warehouse = Warehouse.in_folder(MARKETPLACE, create_workspace(spark, "warehouse"))
    for run_no, period_filter in enumerate([earlier, later], 1):
        staged = {name: period_filter(df) for name, df in raw_tables.items()}
        warehouse.load(
            staged, run_no, times=get_declared_time_columns(MARKETPLACE), upsert=True
        )
    return select_row_ids(warehouse.read(), RUN_NO)


def preview_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial rows, then dry-run the incremental load to count inserts and updates per table."""
    raw_tables = read_all_raw(spark, data_dir)
    warehouse = Warehouse.in_folder(MARKETPLACE, create_workspace(spark, "warehouse"))
    warehouse.load(
        {name: earlier(df) for name, df in raw_tables.items()},
        run_no=1,
        times=get_declared_time_columns(MARKETPLACE),
    )
    return warehouse.preview({name: later(df) for name, df in raw_tables.items()})


def backfill_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the warehouse in one pass, equivalent to sequential daily loads, and return each row's IDs."""
    warehouse = Warehouse.in_folder(MARKETPLACE, create_workspace(spark, "warehouse"))
    warehouse.catch_up(
        read_all_raw(spark, data_dir), times=get_declared_time_columns(MARKETPLACE)
    )
    return select_row_ids(warehouse.read(), RUN_NO)
