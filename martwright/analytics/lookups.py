"""Lookups and transformations shared by the marketplace reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martwright.functions.text import clean_text, normalize_for_comparison
from martwright.marketplace import NOT_AVAILABLE, ORDER_ITEMS
from martwright.operators.dedup import select_first_per_id, select_first_per_key
from martwright.operators.joins import HotKeys, join_on_keys


def deduplicate_order_lines(items: DataFrame, *column_names: str) -> DataFrame:
    """Return `row_no`, the deduplication key and the given columns from each order line's first record."""
    return select_first_per_key(items, ORDER_ITEMS.dedup_key, column_names)


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return the cleaned `category` from each product's first record."""
    category = clean_text(col("product_category_name")).alias("category")
    return select_first_per_id(products, "product_id", "product_category_name").select(
        "product_id", category
    )


def with_category(df: DataFrame, categories: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add `category` from `get_product_categories`, defaulting to 'N/A' for unknown or uncategorized products."""
    return join_on_keys(df, categories, ["product_id"], hot=hot_keys).fillna(
        {"category": NOT_AVAILABLE}
    )


def has_status(status: str) -> Column:
    """Check whether `order_status` equals `status` after normalizing its case and surrounding whitespace."""
    return normalize_for_comparison(col("order_status")) == status
