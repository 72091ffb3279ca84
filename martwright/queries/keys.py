"""Jobs that assign surrogate keys and match incoming rows to existing rows by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, lit, struct

from martwright.columns import ROW_NO, RUN_NO
from martwright.marketplace import MARKETPLACE, ORDER_ITEMS, ORDERS, PRODUCTS, SELLERS
from martwright.operators import keys, matching
from martwright.operators.dedup import keep_first
from martwright.operators.joins import find_hot_keys
from martwright.operators.matching import MATCH_STATE, STORED_SUFFIX
from martwright.operators.shaping import (
    select_columns_by_suffix,
    union_with_source_label,
)
from martwright.plans.conform import get_owner_tables
from martwright.plans.key_maps import KeyStore, build_key_maps
from martwright.queries.inputs import (
    earlier,
    later,
    read_all_raw,
    read_raw,
    drop_export_date,
    create_workspace,
)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five key maps from hashed ids to consecutive integers, in order of first appearance."""
    return union_with_source_label(
        build_key_maps(get_owner_tables(MARKETPLACE, read_all_raw(spark, data_dir))),
        "id_column",
    )


def extend_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order key map from the initial load, then extend it with a full snapshot ordered newest first."""
    orders = read_raw(spark, data_dir, ORDERS)
    key_store = KeyStore(create_workspace(spark, "key_maps"))
    key_store.extend("order_id", earlier(orders).withColumn(RUN_NO, lit(1)))
    return key_store.extend(
        "order_id", orders.withColumn(RUN_NO, lit(2)), order=bitwise_not(ROW_NO)
    )


def remap_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each order item's order, product and seller ids with surrogate keys, or null if unmatched."""
    items = drop_export_date(read_raw(spark, data_dir, ORDER_ITEMS))
    return keys.remap_keys(
        items, build_key_maps(_read_order_item_parents(spark, data_dir))
    )


def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items whose order, product and seller all exist in the parent tables."""
    return keys.drop_orphans(
        drop_export_date(read_raw(spark, data_dir, ORDER_ITEMS)),
        _read_order_item_parents(spark, data_dir),
    )


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items that loading the full snapshot would insert after the initial load."""
    items = read_raw(spark, data_dir, ORDER_ITEMS)
    return matching.deduplicate_new_rows(
        drop_export_date(items), earlier(items), ORDER_ITEMS.load_key
    )


def match_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join incoming products to the initial load and flag each as new or existing."""
    products = read_raw(spark, data_dir, PRODUCTS)
    key = PRODUCTS.load_key
    staged_df = keep_first(drop_export_date(later(products)), key)
    existing_df = drop_export_date(earlier(products))
    joined_df = matching.match_indicator(
        staged_df, existing_df, key, find_hot_keys(existing_df, key)
    )
    return joined_df.select(
        *key, *[name for name in joined_df.columns if name not in key]
    )


def project_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing product values that incremental loads would overwrite: each match's `_final` columns."""
    matched_df = match_indicator(spark, data_dir).filter(col(MATCH_STATE) == "both")
    return select_columns_by_suffix(matched_df, STORED_SUFFIX, also=PRODUCTS.load_key)


def matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing orders that incremental loads would replace, with both old and new values."""
    orders = read_raw(spark, data_dir, ORDERS)
    key = ORDERS.load_key
    staged_df = keep_first(later(orders), key)
    existing_df = keep_first(earlier(orders), ORDERS.dedup_key)
    matched_df = matching.matched_rows(
        staged_df, existing_df, key, find_hot_keys(earlier(orders), key)
    )

    output_columns = [ROW_NO, "customer_id", "order_status", "delivered_at"]
    compare_columns = [name for name in ORDERS.schema.names if name not in key]
    is_changed = struct(*compare_columns) != struct(
        *[name + STORED_SUFFIX for name in compare_columns]
    )
    return matched_df.select(
        *key,
        *output_columns,
        *[name + STORED_SUFFIX for name in output_columns],
        is_changed.alias("changed")
    )


def _read_order_item_parents(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {
        spec.own_id: read_raw(spark, data_dir, spec)
        for spec in (ORDERS, PRODUCTS, SELLERS)
    }
