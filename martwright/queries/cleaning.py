"""Deduplication and cleaning queries for individual tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.columns import ROW_NO, text_columns
from martwright.functions.text import lowercase, squeeze_whitespace, title_case
from martwright.marketplace import (
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
)
from martwright.operators import cleaning, dedup
from martwright.operators.missing import drop_incomplete, fill_defaults
from martwright.queries.inputs import read_raw, drop_export_date, create_workspace


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order items deterministically, keeping the first row per key in source order."""
    return dedup.keep_first(
        drop_export_date(read_raw(spark, data_dir, ORDER_ITEMS)), ORDER_ITEMS.dedup_key
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct payments, which have no key, with their first `row_no` and occurrence count."""
    return dedup.distinct_with_counts(read_raw(spark, data_dir, ORDER_PAYMENTS))


def merge_product_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, filling nulls in its first row from later duplicates."""
    products = read_raw(spark, data_dir, PRODUCTS).filter(col("product_id").isNotNull())
    return dedup.coalesce_duplicates(products, ["product_id"])


def fill_and_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill product category and weight defaults, then drop rows that still have missing values."""
    return drop_incomplete(
        fill_defaults(
            drop_export_date(read_raw(spark, data_dir, PRODUCTS)), PRODUCTS.defaults
        )
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five order time columns as timestamps without a time zone. Invalid values become null."""
    time_columns = ORDERS.time_columns
    return cleaning.clean_table(
        read_raw(spark, data_dir, ORDERS).select(ROW_NO, *time_columns), time_columns
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review comment after each text normalization step."""
    return (
        read_raw(spark, data_dir, ORDER_REVIEWS)
        .select(ROW_NO, lowercase(col("review_comment")).alias("lowered"))
        .withColumn("squeezed", squeeze_whitespace(col("lowered")))
        .withColumn("cleaned", title_case(col("squeezed")))
    )


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, write and return the reviews without any column-specific configuration.

    Inferred timestamp columns are cast back to strings so that the output schema doesn't depend on the data.
    """
    reviews = drop_export_date(read_raw(spark, data_dir, ORDER_REVIEWS))
    cleaned_table = create_workspace(spark, "cleaned").table(ORDER_REVIEWS.name)
    cleaned_table.replace(cleaning.clean_table(reviews))
    return cleaned_table.read().withColumns(
        {name: col(name).cast("string") for name in text_columns(reviews)}
    )
