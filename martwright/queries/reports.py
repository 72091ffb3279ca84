"""Queries for business rule checks, data marts and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics import checks, identities, marts
from martwright.marketplace import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from martwright.plans.conform import (
    conform_tables,
    get_declared_time_columns,
    get_owner_tables,
)
from martwright.plans.key_maps import build_key_maps
from martwright.queries.conforming import LINKED_TABLES
from martwright.queries.inputs import read_all_raw, read_raw


def order_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose timestamps are unparseable, out of sequence or inconsistent with their status."""
    return checks.find_timeline_violations(read_raw(spark, data_dir, ORDERS))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's payments against its line totals, after deduplicating both."""
    return checks.reconcile_payments(
        *read_all_raw(spark, data_dir, [ORDER_ITEMS, ORDER_PAYMENTS]).values()
    )


def late_parent_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that arrived before their order, product or seller, and report how long each waited."""
    tables = read_all_raw(spark, data_dir, [ORDER_ITEMS, ORDERS, PRODUCTS, SELLERS])
    return checks.find_early_arriving_lines(*tables.values())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines priced above 5x or below 1/5 of their product's median, e.g. from a misplaced decimal point."""
    return checks.price_outliers(read_raw(spark, data_dir, ORDER_ITEMS))


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per conformed order, with line, payment and review aggregates."""
    staged = read_all_raw(spark, data_dir, LINKED_TABLES)
    key_maps = build_key_maps(get_owner_tables(LINKED_TABLES, staged))
    return marts.order_facts(
        conform_tables(
            LINKED_TABLES, staged, key_maps, get_declared_time_columns(LINKED_TABLES)
        )
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, customer state and product category, with subtotals."""
    return marts.revenue_rollup(
        *read_all_raw(
            spark, data_dir, [ORDER_ITEMS, ORDERS, CUSTOMERS, PRODUCTS]
        ).values()
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's revenue, revenue rank, late deliveries and review scores."""
    tables = read_all_raw(
        spark, data_dir, [SELLERS, ORDER_ITEMS, ORDERS, ORDER_REVIEWS]
    )
    return marts.seller_scorecard(*tables.values())


def shipping_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from seller to customer for each order line."""
    tables = read_all_raw(
        spark, data_dir, [ORDER_ITEMS, ORDERS, CUSTOMERS, SELLERS, GEOLOCATION]
    )
    return marts.shipping_distances(*tables.values())


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that are transitively linked by shared person IDs."""
    return identities.group_linked_accounts(read_raw(spark, data_dir, CUSTOMERS))


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city name variants that remain distinct after cleaning to a canonical spelling."""
    return identities.group_similar_cities(read_raw(spark, data_dir, GEOLOCATION))
