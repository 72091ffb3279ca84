"""Queries that replay stored data through the streaming jobs, restarting them between input batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, datediff, lit, unix_date
from pyspark.sql.streaming import DataStreamWriter

from martwright.analytics.lookups import get_product_categories
from martwright.analytics.marts import daily_category_revenue
from martwright.columns import EXPORT_DATE, ROW_NO, col
from martwright.functions.numbers import as_bigint
from martwright.marketplace import (
    CUSTOMERS,
    MARKETPLACE,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from martwright.operators.cleaning import clean_columns
from martwright.operators.keys import HASHED_ID, SURROGATE_ID
from martwright.operators.missing import drop_incomplete, replace_nan_with_null
from martwright.operators.shaping import drop_columns, create_literal_df, union_by_name
from martwright.plans.conform import get_declared_time_columns
from martwright.plans.key_maps import KeyStore
from martwright.plans.load import Warehouse
from martwright.queries.files import CSV_SOURCES
from martwright.queries.inputs import (
    read_all_raw,
    read_archive,
    read_raw,
    drop_export_date,
    create_workspace,
)
from martwright.queries.summaries import compute_table_totals
from martwright.sources import archive
from martwright.streaming.event_time import monitor_quality
from martwright.streaming.files import load_files, stage_files
from martwright.streaming.loads import (
    assign_surrogate_keys,
    load_new_rows,
    upsert_latest,
)
from martwright.streaming.orphans import OrphanRouter
from martwright.streaming.pairing import StreamIntervalJoin
from martwright.streaming.running import Replay, state_sized_for
from martwright.streaming.totals import maintain_totals

_WEEK = 7


def stream_load_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order lines into an insert-only table, keeping the first row per key however late duplicates arrive."""
    workspace = create_workspace(spark, "stream")
    target = workspace.table(ORDER_ITEMS.name)
    Replay(workspace).tables(
        {"items": drop_export_date(read_raw(spark, data_dir, ORDER_ITEMS))},
        F.col(ROW_NO),
        lambda items: load_new_rows(items, target, ORDER_ITEMS.load_key),
    )
    return target.read()


def stream_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest complete address from a stream of out-of-order rows."""
    workspace = create_workspace(spark, "stream")
    target = workspace.table(CUSTOMERS.name)

    def build_writer(customers: DataFrame) -> DataStreamWriter:
        complete_df = drop_columns(drop_incomplete(customers), *CUSTOMERS.withheld)
        return upsert_latest(
            clean_columns(complete_df, ["customer_city", "customer_state"]),
            target,
            CUSTOMERS.load_key,
        )

    Replay(workspace).tables(
        {"customers": drop_export_date(read_raw(spark, data_dir, CUSTOMERS))},
        F.hash(ROW_NO),
        build_writer,
    )
    return target.read().select(
        "customer_id",
        ROW_NO,
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )


def stream_assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order row with the dense surrogate key assigned when its ID first appeared in the stream."""
    workspace = create_workspace(spark, "stream")
    target = workspace.table(ORDERS.name)
    key_store = KeyStore(workspace / "key_maps")
    Replay(workspace).tables(
        {"orders": read_raw(spark, data_dir, ORDERS).select(ROW_NO, "order_id")},
        F.col(ROW_NO),
        lambda orders: assign_surrogate_keys(
            orders, target, key_store, "order_id", SURROGATE_ID
        ),
    )
    return target.read().withColumnRenamed("order_id", HASHED_ID)


def stream_match_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and payment streams on `order_id`, matching rows exported at most a week apart."""
    workspace = create_workspace(spark, "stream")
    interval_join = StreamIntervalJoin(
        "order_id", _WEEK, workspace.table("pairs"), workspace.table("recent")
    )
    inputs = {
        "left": read_raw(spark, data_dir, ORDERS).select(
            ROW_NO, EXPORT_DATE, "order_id", "customer_id"
        ),
        "right": read_raw(spark, data_dir, ORDER_PAYMENTS).select(
            ROW_NO, EXPORT_DATE, "order_id", "payment_value"
        ),
    }
    Replay(workspace).tables(
        inputs,
        _export_day(),
        lambda left, right: interval_join.writer(left, replace_nan_with_null(right)),
    )
    return interval_join.pairs.read().select(
        F.col("left.row_no").alias("order_row_no"),
        F.col("right.row_no").alias("payment_row_no"),
        "left.order_id",
        "left.customer_id",
        "right.payment_value",
        datediff("right.export_date", "left.export_date").alias("lag_days"),
    )


def stream_hold_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer order lines for up to a week until their parent order arrives, and return each row's outcome."""
    workspace = create_workspace(spark, "stream")
    router = OrphanRouter(
        "order_id",
        _WEEK,
        workspace.table(ORDER_ITEMS.name),
        workspace.table("quarantine"),
        workspace / "state",
    )
    inputs = {
        "children": read_raw(spark, data_dir, ORDER_ITEMS),
        "parents": read_raw(spark, data_dir, ORDERS).select(EXPORT_DATE, "order_id"),
    }
    Replay(workspace).tables(inputs, _export_day(), router.writer)
    router.close()
    return (
        router.loaded.read()
        .unionByName(router.orphans.read())
        .select(ROW_NO, "order_id", "outcome", "decided_on")
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows with missing values or invalid timestamps per 7-day sliding window to detect format drift."""
    workspace = create_workspace(spark, "stream")
    target = workspace.table("quality_windows")
    # The state holds one row of counts per open window, regardless of order volume.
    with state_sized_for(spark, rows=_WEEK):
        Replay(workspace).tables(
            {"orders": read_raw(spark, data_dir, ORDERS)},
            _export_day(),
            lambda orders: monitor_quality(orders, target, ORDERS.time_columns, _WEEK),
        )
    return target.read()


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate revenue by day and category from a deduplicated stream of order lines."""
    workspace = create_workspace(spark, "stream")
    totals = workspace.table("category_revenue")
    categories = workspace.table("categories")
    categories.replace(get_product_categories(read_raw(spark, data_dir, PRODUCTS)))

    def build_writer(items: DataFrame) -> DataStreamWriter:
        return maintain_totals(
            items,
            keys=ORDER_ITEMS.dedup_key,
            seen=workspace.table("counted_lines"),
            totals=totals,
            group=["due_date", "category"],
            summarize=lambda lines_df: daily_category_revenue(
                lines_df, categories.read()
            ),
        )

    Replay(workspace).tables(
        {"items": read_raw(spark, data_dir, ORDER_ITEMS)}, F.col(ROW_NO), build_writer
    )
    return totals.read().withColumn("revenue_cents", as_bigint(F.col("revenue_cents")))


def stream_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage CSV exports that arrive out of order, and count staged rows, rejected rows and null fields per file."""
    workspace = create_workspace(spark, "stream")
    staging = workspace / "staging"
    quarantine = workspace.table("quarantine")
    Replay(workspace).files(
        read_archive(spark, data_dir, CSV_SOURCES),
        F.hash("file_no"),
        lambda landing_dir: stage_files(CSV_SOURCES, landing_dir, staging, quarantine),
    )

    # `nulls` is the null field count for staged records, and NULL for rejected records.
    record_dfs = [
        create_literal_df(spark, "file_path string, source_name string, nulls int", [])
    ]
    for spec in CSV_SOURCES:
        table = staging.table(spec.staging_name)
        if table.schema():
            null_count = sum(
                col(name).isNull().cast("int") for name in spec.schema.names
            )
            source_name = lit(spec.name).alias("source_name")
            record_dfs.append(
                table.read().select("file_path", source_name, null_count.alias("nulls"))
            )
    if quarantine.schema():
        record_dfs.append(
            quarantine.read().select(
                "file_path", "source_name", lit(None).alias("nulls")
            )
        )
    return (
        union_by_name(record_dfs)
        .groupBy("file_path", "source_name")
        .agg(
            count("nulls").alias("staged_rows"),
            count_if(F.col("nulls").isNull()).alias("rejected_rows"),
            coalesce(F.sum("nulls"), lit(0)).alias("null_fields"),
        )
        .select(
            archive.file_no(),
            "source_name",
            "staged_rows",
            "rejected_rows",
            "null_fields",
        )
    )


def stream_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sellers, stream each day's files through the full pipeline, and return per-table totals."""
    workspace = create_workspace(spark, "stream")
    warehouse = Warehouse.in_folder(MARKETPLACE, workspace / "warehouse")
    warehouse.load(
        read_all_raw(spark, data_dir, [SELLERS]),
        run_no=0,
        times=get_declared_time_columns(MARKETPLACE),
    )
    Replay(workspace).files(
        read_archive(spark, data_dir),
        _export_day(),
        lambda landing_dir: load_files(warehouse, landing_dir, archive.export_date()),
    )
    return compute_table_totals(warehouse.read())


def _export_day() -> Column:
    return unix_date(EXPORT_DATE)
