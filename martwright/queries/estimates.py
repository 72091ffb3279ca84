"""ML imputation, prediction and clustering. Models train on the initial load and score the remaining rows."""

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics import delivery, imputation
from martwright.marketplace import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from martwright.queries.inputs import GO_LIVE, read_all_raw, read_raw


def impute_product_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute product weights from size and category instead of defaulting to zero."""
    return imputation.estimate_weights(read_raw(spark, data_dir, PRODUCTS), GO_LIVE)


def impute_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute product categories from size and weight instead of defaulting to 'N/A'."""
    return imputation.suggest_categories(read_raw(spark, data_dir, PRODUCTS), GO_LIVE)


def impute_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute review scores from the comments, so that reviews without a score need not be dropped."""
    return imputation.estimate_scores(read_raw(spark, data_dir, ORDER_REVIEWS), GO_LIVE)


def predict_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's risk of missing its promised delivery time."""
    tables = read_all_raw(spark, data_dir, [ORDERS, CUSTOMERS, ORDER_ITEMS, SELLERS])
    return delivery.late_delivery_risk(*tables.values(), trained_until=GO_LIVE)


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the zip code prefixes into twelve compact delivery zones."""
    return delivery.delivery_zones(read_raw(spark, data_dir, GEOLOCATION), zones=12)
