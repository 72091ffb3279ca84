"""Append, delete and upsert jobs on individual tables. Each job reads back and returns its target table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.analytics.lookups import has_status
from martwright.columns import EXPORT_DATE, ROW_NO
from martwright.marketplace import (
    CUSTOMERS,
    MARKETPLACE,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
)
from martwright.model import TableSpec
from martwright.operators.cleaning import clean_columns
from martwright.operators.dedup import distinct_with_counts, keep_first
from martwright.operators.history import compute_scd2_changes
from martwright.operators.joins import find_hot_keys
from martwright.operators.matching import (
    compute_change_set,
    deduplicate_new_rows,
    new_rows,
)
from martwright.operators.shaping import drop_columns, union_with_source_label
from martwright.plans.purge import purge
from martwright.plans.sample import sample_related
from martwright.queries.inputs import (
    earlier,
    later,
    read_all_raw,
    read_raw,
    drop_export_date,
    create_workspace,
)
from martwright.runtime import map_concurrently

_ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def append_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new customers to a table whose column order and count differ from the incoming batch."""
    customers = read_raw(spark, data_dir, CUSTOMERS)
    key = CUSTOMERS.load_key
    target = create_workspace(spark, "append").table(CUSTOMERS.name)
    initial_df = keep_first(earlier(customers), key)
    target.replace(
        initial_df.select(
            *reversed(_ADDRESS_COLUMNS), *key, ROW_NO, lit("initial").alias("load_note")
        )
    )

    batch_df = drop_columns(customers, EXPORT_DATE, *CUSTOMERS.withheld)
    target.append(deduplicate_new_rows(batch_df, target.read(), key))
    return target.read()


def identity_append_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order items twice into a table whose `order_index` identity column continues across loads."""
    items = read_raw(spark, data_dir, ORDER_ITEMS)

    def get_new_rows(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return deduplicate_new_rows(
            drop_export_date(batch_df), existing_df, ORDER_ITEMS.load_key
        )

    return _load_with_identity(ORDER_ITEMS, [earlier(items), items], get_new_rows)


def identity_append_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments twice, keyed by order, into a table with a `payment_id` identity column."""
    payments = read_raw(spark, data_dir, ORDER_PAYMENTS)
    key = ORDER_PAYMENTS.load_key
    hot_keys = find_hot_keys(payments, key)

    def get_new_rows(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return new_rows(
            distinct_with_counts(batch_df).drop("copies"),
            existing_df,
            key,
            hot=hot_keys,
        )

    return _load_with_identity(
        ORDER_PAYMENTS, [earlier(payments), payments], get_new_rows
    )


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial order items, then delete every row whose key reappears in the incremental batch."""
    items = read_raw(spark, data_dir, ORDER_ITEMS)
    target = create_workspace(spark, "delete").table(ORDER_ITEMS.name)
    target.replace(drop_export_date(earlier(items)))
    target.delete(later(items).select(*ORDER_ITEMS.load_key))
    return target.read()


def upsert_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected order items into the target table and record each row's `outcome`."""
    items = read_raw(spark, data_dir, ORDER_ITEMS)
    key = ORDER_ITEMS.load_key
    target = create_workspace(spark, "upsert").table(ORDER_ITEMS.name)
    target.replace(
        keep_first(drop_export_date(earlier(items)), key).withColumn(
            "outcome", lit("kept")
        )
    )

    outcome_lookup_df = (
        target.read()
        .filter(col("outcome") != "inserted")
        .select(*key, lit("updated").alias("outcome"))
    )
    batch_df = keep_first(drop_export_date(later(items)), key, lookup=outcome_lookup_df)
    target.upsert(batch_df.fillna({"outcome": "inserted"}), key)
    return target.read()


def upsert_payment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert payments by order, replacing all existing payments for each order in the batch."""
    payments = read_raw(spark, data_dir, ORDER_PAYMENTS)
    target = create_workspace(spark, "upsert").table(ORDER_PAYMENTS.name)
    for batch_df in (earlier(payments), later(payments)):
        target.upsert(
            distinct_with_counts(batch_df).drop("copies"), ORDER_PAYMENTS.load_key
        )
    return target.read()


def customer_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's incoming address with the existing one, after normalizing case and whitespace."""
    addresses = _read_addresses(spark, data_dir)
    return compute_change_set(
        earlier(addresses), later(addresses), CUSTOMERS.load_key, _ADDRESS_COLUMNS
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of customer addresses from the initial load, then upsert the later changes."""
    addresses = _read_addresses(spark, data_dir)
    key = CUSTOMERS.load_key
    history = create_workspace(spark, "history").table(CUSTOMERS.name)
    history.replace(compute_scd2_changes(earlier(addresses), key, _ADDRESS_COLUMNS))
    history.upsert(
        compute_scd2_changes(later(addresses), key, _ADDRESS_COLUMNS, history.read()),
        [*key, "version_no"],
    )
    return history.read()


def purge_canceled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four order tables, cascade-delete the canceled orders, and list the remaining rows."""
    child_specs = [ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS]
    workspace = create_workspace(spark, "purge")
    tables = {spec: workspace.table(spec.name) for spec in [ORDERS, *child_specs]}
    map_concurrently(
        lambda spec: tables[spec].replace(read_raw(spark, data_dir, spec)), tables
    )
    purge(
        tables[ORDERS],
        [tables[spec] for spec in child_specs],
        "order_id",
        has_status("canceled"),
    )
    return union_with_source_label(
        {
            spec.name: table.read().select(ROW_NO, "order_id")
            for spec, table in tables.items()
        }
    )


def sample_whole_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of the orders with all their related rows, and list the sampled rows."""
    sampled_tables = sample_related(
        MARKETPLACE,
        read_all_raw(spark, data_dir),
        "order_id",
        0.1,
        create_workspace(spark, "sample"),
    )
    return union_with_source_label(
        {name: df.select(ROW_NO) for name, df in sampled_tables.items()}
    )


def _read_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_raw(spark, data_dir, CUSTOMERS).filter(
        col("customer_id").isNotNull()
    )
    return clean_columns(customers, ["customer_city", "customer_state"])


def _load_with_identity(
    spec: TableSpec,
    batches: list[DataFrame],
    get_new_rows: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    target = create_workspace(batches[0].sparkSession, "identity").table(spec.name)
    target.create(
        drop_export_date(batches[0]).withColumn("load_no", lit(0)).schema, spec.identity
    )
    for load_no, batch_df in enumerate(batches, 1):
        target.append(
            get_new_rows(batch_df, target.read()).withColumn("load_no", lit(load_no))
        )
    return target.read().select(ROW_NO, "load_no", spec.identity, *spec.schema.names)
