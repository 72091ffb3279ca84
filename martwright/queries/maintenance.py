"""Warehouse maintenance jobs: schema evolution, rollback of bad batches and file compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from martwright.columns import EXPORT_DATE, ROW_NO, RUN_NO
from martwright.marketplace import MARKETPLACE, SELLERS
from martwright.model import TableSpec
from martwright.operators.bitmaps import Bitmap
from martwright.operators.shaping import (
    drop_columns,
    create_literal_df,
    union_with_source_label,
)
from martwright.plans import maintenance
from martwright.plans.conform import (
    conform_tables,
    get_declared_time_columns,
    get_owner_tables,
)
from martwright.plans.load import Warehouse
from martwright.plans.refresh import refresh
from martwright.queries.inputs import (
    earlier,
    unpack_to_landing,
    later,
    read_all_raw,
    read_archive,
    build_sources,
    create_workspace,
)
from martwright.queries.summaries import (
    compute_column_totals,
    select_row_ids,
    compute_table_totals,
)
from martwright.runtime import map_concurrently, materialize_as_parquet

# Start dates of the second and third of three batches. The second is the bad batch that gets rolled back.
FAULTY_FROM = "2024-03-01"
FAULTY_UNTIL = "2024-04-01"

_TIMES = get_declared_time_columns(MARKETPLACE)


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each table with one append per quarter, compact the warehouse, and report row and file stats per table."""
    raw_tables = read_all_raw(spark, data_dir)
    warehouse = Warehouse.in_folder(MARKETPLACE, create_workspace(spark, "warehouse"))
    # Carry each row's quarter in `run_no` to avoid joining it back afterwards.
    quarter_expr = year(EXPORT_DATE) * 10 + F.quarter(EXPORT_DATE)
    tables_with_quarter = {
        name: df.withColumn(RUN_NO, quarter_expr) for name, df in raw_tables.items()
    }
    conformed_tables = conform_tables(
        MARKETPLACE,
        tables_with_quarter,
        warehouse.keys.extend_all(get_owner_tables(MARKETPLACE, raw_tables)),
    )

    def append_by_quarter(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        df = drop_columns(conformed_tables[spec.name], *spec.withheld)
        table.create(df.drop(RUN_NO).schema, spec.identity)
        quarterly_df = materialize_as_parquet(
            df.withColumnRenamed(RUN_NO, "quarter"), "quarter"
        )
        for (quarter,) in sorted(quarterly_df.select("quarter").distinct().collect()):
            table.append(quarterly_df.filter(col("quarter") == quarter).drop("quarter"))

    map_concurrently(append_by_quarter, MARKETPLACE)
    reports = [
        (name, *report[:3]) for name, report in maintenance.compact(warehouse).items()
    ]
    file_stats_df = create_literal_df(
        spark,
        "source_name string, files_before long, files_after long, bytes_after long",
        reports,
    )
    return compute_table_totals(warehouse.read()).join(file_stats_df, "source_name")


def evolve_warehouse_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two batches with schema drift (added, dropped and reordered columns) and return column totals per run."""
    archive = read_archive(spark, data_dir, table="drifting_files")
    workspace = create_workspace(spark, "refresh")
    warehouse = Warehouse.in_folder(MARKETPLACE, workspace / "warehouse")
    for run_no, filter_batch in enumerate([earlier, later], 1):
        sources = build_sources(
            unpack_to_landing(filter_batch(archive)),
            read_all_raw(spark, data_dir, [SELLERS]),
            evolving=True,
        )
        refresh(
            sources,
            workspace / "staging",
            workspace.table("quarantine"),
            warehouse,
            run_no,
            times=_TIMES,
        )

    def compute_totals_by_run(spec: TableSpec) -> DataFrame:
        df = warehouse.table(spec).read().drop(*filter(None, [spec.identity]))
        return union_with_source_label(
            {
                run_no: compute_column_totals(df.filter(col(RUN_NO) == run_no))
                for run_no in (1, 2)
            },
            RUN_NO,
        )

    totals_df = union_with_source_label(
        {spec.name: compute_totals_by_run(spec) for spec in MARKETPLACE}
    )
    return totals_df.select(
        "source_name",
        "column_name",
        RUN_NO,
        "data_type",
        "row_count",
        "null_count",
        "value_sum",
    )


def retract_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches, roll back the second, and return each row's ids and whether it was `restored`."""
    raw_tables = read_all_raw(spark, data_dir)
    warehouse = Warehouse.in_folder(MARKETPLACE, create_workspace(spark, "warehouse"))
    batch_no = (
        when(col(EXPORT_DATE) < FAULTY_FROM, 1)
        .when(col(EXPORT_DATE) < FAULTY_UNTIL, 2)
        .otherwise(3)
    )
    for run_no in (1, 2, 3):
        batch = {name: df.filter(batch_no == run_no) for name, df in raw_tables.items()}
        warehouse.load(batch, run_no, times=_TIMES, upsert=True)

    warehouse_tables = warehouse.read()
    pre_rollback_bitmaps = map_concurrently(
        lambda name: Bitmap(warehouse_tables[name], ROW_NO), warehouse_tables
    )
    maintenance.retract(warehouse, run_no=2)
    post_rollback_tables = {
        name: pre_rollback_bitmaps[name].mark(df, "restored", listed=False)
        for name, df in warehouse.read().items()
    }
    return select_row_ids(post_rollback_tables, RUN_NO, "restored")
