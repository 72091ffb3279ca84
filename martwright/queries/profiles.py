"""Exact and approximate data profiling of the staged tables."""

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from martwright.analytics.marts import price_percentiles
from martwright.columns import EXPORT_DATE, ROW_NO, text_columns
from martwright.marketplace import (
    MARKETPLACE,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
)
from martwright.operators import ordering, profiling, sketches
from martwright.operators.cleaning import profile_timestamp_columns
from martwright.operators.dedup import summarize_duplicates
from martwright.operators.shaping import union_with_source_label
from martwright.queries.inputs import (
    earlier,
    later,
    read_all_raw,
    read_raw,
    create_workspace,
)

# Maps each categorical string column to its table.
CATEGORICAL_COLUMNS = {
    "customer_city": "customers",
    "seller_city": "sellers",
    "geolocation_city": "geolocation",
    "product_category_name": "products",
    "order_status": "orders",
    "payment_type": "order_payments",
}


def null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value count for each staged column that has missing values."""
    return union_with_source_label(
        {
            name: profiling.null_columns(df)
            for name, df in read_all_raw(spark, data_dir).items()
        }
    )


def sorted_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order ids in the order items, ranked in ascending order."""
    return ordering.sorted_distinct(read_raw(spark, data_dir, ORDER_ITEMS), "order_id")


def date_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each string column has enough parseable values to be inferred as a timestamp column."""
    tables = read_all_raw(spark, data_dir)
    return union_with_source_label(
        {
            name: profile_timestamp_columns(df, text_columns(df))
            for name, df in tables.items()
        }
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts and ranges for every staged column."""
    return profiling.column_profile(read_all_raw(spark, data_dir))


def type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run timestamp inference per month to find the exports that would have changed a column's type."""
    tables = read_all_raw(spark, data_dir, [ORDERS, ORDER_ITEMS, ORDER_REVIEWS])
    return union_with_source_label(
        {name: profiling.type_drift(df) for name, df in tables.items()}
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spellings of each normalized city, category, status and payment type."""
    tables = read_all_raw(spark, data_dir)
    return profiling.spelling_variants(
        {column: tables[name] for column, name in CATEGORICAL_COLUMNS.items()}
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate orders and the data lost by deduplicating to the first occurrence."""
    return summarize_duplicates(
        read_raw(spark, data_dir, ORDERS).filter(col("order_id").isNotNull()),
        ["order_id"],
    )


def approx_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct key counts in the order items from stored monthly HLL sketches."""
    items = read_raw(spark, data_dir, ORDER_ITEMS).withColumn(
        "export_month", trunc(EXPORT_DATE, "month")
    )
    sketch_table = create_workspace(spark, "sketches").table("monthly_keys")
    sketch_table.append(
        sketches.build_hll_sketches(items, ORDER_ITEMS.foreign_keys, "export_month")
    )
    growth_df = sketches.estimate_distinct_growth(sketch_table.read(), "export_month")
    return growth_df.withColumnsRenamed(
        {"in_period": "month_keys", "so_far": "total_keys"}
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per category, for use as validation bounds in later loads."""
    items, products = read_all_raw(spark, data_dir, [ORDER_ITEMS, PRODUCTS]).values()
    return price_percentiles(items, products, [1, 25, 50, 75, 99])


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders, products and sellers that account for at least 1% of the order items."""
    hot_keys_df = sketches.find_frequent_values(
        read_raw(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS.foreign_keys, 0.01
    )
    return hot_keys_df.withColumnRenamed("row_count", "estimated_rows")


def approx_new_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming order items that may already be loaded, using a stored Bloom filter of the initial keys."""
    items = read_raw(spark, data_dir, ORDER_ITEMS)
    key = ORDER_ITEMS.load_key
    bloom_filter_table = create_workspace(spark, "sketches").table("loaded_keys")
    bloom_filter_table.replace(sketches.build_bloom_filter(earlier(items), key))
    return sketches.probe_bloom_filter(
        later(items).select(ROW_NO, *key),
        key,
        bloom_filter_table.read(),
        "maybe_loaded",
    )


def approx_key_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the containment of each id column in every id column of the other tables to discover foreign keys."""
    tables = read_all_raw(spark, data_dir)
    ids = [
        (spec.name, name)
        for spec in MARKETPLACE
        for name, data_type in tables[spec.name].dtypes
        if name.endswith("_id") and data_type == "string"
    ]
    labels = {(table, name): f"raw_{table}.{name}" for table, name in ids}
    candidate_pairs = [
        (labels[child], labels[parent])
        for child, parent in permutations(ids, 2)
        if child[0] != parent[0]
    ]
    return sketches.containment(
        {labels[table, name]: tables[table].select(name) for table, name in ids},
        candidate_pairs,
    )
