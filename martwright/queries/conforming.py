"""Queries that conform one or all tables and audit the dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from martwright.columns import ROW_NO
from martwright.marketplace import (
    CUSTOMERS,
    GEOLOCATION,
    MARKETPLACE,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from martwright.model import TableSpec, get_id_owner_tables
from martwright.operators.shaping import drop_columns
from martwright.plans import audit, conform
from martwright.plans.conform import Tables, get_owner_tables
from martwright.plans.key_maps import KeyStore, build_key_maps
from martwright.queries.inputs import read_all_raw, read_raw, create_workspace
from martwright.queries.summaries import select_row_ids
from martwright.runtime import map_concurrently
from martwright.sources.parquet_tables import Folder

# Tables that are related through hashed id columns.
LINKED_TABLES = tuple(spec for spec in MARKETPLACE if spec.id_columns)


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products, fill category and weight defaults, assign surrogate ids and normalize text."""
    return _build_conformed_table(spark, data_dir, PRODUCTS).drop(ROW_NO)


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers, assign surrogate ids, normalize addresses and drop the person id."""
    return _build_conformed_table(spark, data_dir, CUSTOMERS).drop(ROW_NO)


def conform_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sellers, fill city and state defaults, assign surrogate ids and normalize text."""
    return _build_conformed_table(spark, data_dir, SELLERS).drop(ROW_NO)


def conform_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep and clean the first location per zip prefix, dropping it if it has missing values."""
    return _build_conformed_table(spark, data_dir, GEOLOCATION).drop(ROW_NO)


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with surrogate order and customer ids, a normalized status and five valid timestamps."""
    return _build_conformed_table(spark, data_dir, ORDERS).drop(ROW_NO)


def conform_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order items and keep complete rows whose order, product and seller resolve to surrogate ids."""
    return _build_conformed_table(spark, data_dir, ORDER_ITEMS).drop(ROW_NO)


def conform_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform payments. They have no key, so deduplicate on all cleaned columns, keeping the first `row_no`."""
    return _build_conformed_table(spark, data_dir, ORDER_PAYMENTS)


def conform_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, assign surrogate ids, normalize free text and parse the timestamp."""
    return _build_conformed_table(spark, data_dir, ORDER_REVIEWS).drop(ROW_NO)


def conform_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five key maps and all eight conformed tables, and list each retained row with its ids."""
    staged = read_all_raw(spark, data_dir)
    folder = create_workspace(spark, "conformed")
    key_maps = KeyStore(folder / "key_maps").extend_all(
        get_owner_tables(MARKETPLACE, staged)
    )
    return select_row_ids(
        _stored(conform.conform_tables(MARKETPLACE, staged, key_maps), folder)
    )


def conform_tables_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `conform_tables`, but drop orphan rows and validate referential integrity after writing."""
    staged = read_all_raw(spark, data_dir)
    key_maps = build_key_maps(get_owner_tables(MARKETPLACE, staged))
    time_columns = conform.resolve_time_columns(MARKETPLACE, staged)
    key_maps = conform.prune_key_maps(MARKETPLACE, staged, key_maps, time_columns)
    tables = _stored(
        conform.conform_tables(MARKETPLACE, staged, key_maps, time_columns),
        create_workspace(spark, "conformed"),
    )
    audit.validate_referential_integrity(MARKETPLACE, tables)
    return select_row_ids(tables)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected row with its rejection reason, and write the raw values to a quarantine table."""
    quarantine = create_workspace(spark, "rejects").table("quarantine")
    quarantine.replace(audit.rejected_rows(MARKETPLACE, read_all_raw(spark, data_dir)))
    return quarantine.read().drop("raw_values")


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conformed rows that reference a dropped parent row, per foreign key."""
    staged = read_all_raw(spark, data_dir, LINKED_TABLES)
    key_maps = build_key_maps(get_owner_tables(LINKED_TABLES, staged))
    return audit.dangling_references(
        LINKED_TABLES, conform.conform_tables(LINKED_TABLES, staged, key_maps)
    )


def _build_conformed_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    owners = get_id_owner_tables(MARKETPLACE)
    key_maps = build_key_maps(
        {name: read_raw(spark, data_dir, owners[name]) for name in spec.id_columns}
    )
    conformed_df = conform.conform_table(
        read_raw(spark, data_dir, spec), spec, key_maps, spec.time_columns
    )
    return drop_columns(conformed_df, *spec.withheld)


def _stored(tables: Tables, folder: Folder) -> dict[str, DataFrame]:
    map_concurrently(lambda name: folder.table(name).replace(tables[name]), tables)
    return {name: folder.table(name).read() for name in tables}
