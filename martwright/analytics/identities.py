"""Entity resolution for linked customer accounts and variant spellings of city names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from martwright.columns import ROW_NO
from martwright.functions.text import clean_text
from martwright.operators.components import build_star_edges, with_component
from martwright.operators.joins import find_hot_keys, join_on_keys
from martwright.operators.similarity import find_fuzzy_match_edges
from martwright.runtime import materialize

# Placeholder `customer_unique_id` shared by all guest checkouts.
GUEST_ID = "0" * 32


def group_linked_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts linked by `customer_unique_id` and return each with its group's earliest account and size."""
    customers = customers.filter(col("customer_id").isNotNull())
    registered_customers = customers.filter(col("customer_unique_id") != GUEST_ID)
    edges = build_star_edges(
        registered_customers,
        "customer_id",
        ["customer_unique_id"],
        find_hot_keys(registered_customers, "customer_unique_id"),
    )
    accounts = customers.groupBy("customer_id").agg(F.min(ROW_NO).alias(ROW_NO))
    grouped = _with_canonical_node(
        accounts, "customer_id", edges, precedence=col(ROW_NO)
    )
    return grouped.select("customer_id", col("leader").alias("master_id"), "group_size")


def group_similar_cities(geolocation: DataFrame) -> DataFrame:
    """Map each cleaned city name to the most frequent spelling in its fuzzy-match cluster.

    The zip prefix is the blocking key, which prevents matching distant cities with similar names.
    """
    spellings = geolocation.groupBy(
        "geolocation_zip_code_prefix", "geolocation_city"
    ).count()
    city = clean_text(col("geolocation_city")).alias("city")
    zip_city_counts = spellings.select("geolocation_zip_code_prefix", city, "count")
    zip_city_counts = materialize(zip_city_counts).filter(col("city") != "")
    edges = find_fuzzy_match_edges(
        zip_city_counts, "city", "geolocation_zip_code_prefix"
    )
    cities = zip_city_counts.groupBy("city").agg(F.sum("count").alias("row_count"))
    grouped = _with_canonical_node(
        cities, "city", edges, precedence=struct(-col("row_count"), "city")
    )
    return grouped.select(
        "city", "row_count", col("leader").alias("standard_city"), "group_size"
    )


def _with_canonical_node(
    nodes: DataFrame, node_col: str, edges: DataFrame, precedence: Column
) -> DataFrame:
    """Add each connected component's canonical node (`leader`, with the lowest `precedence`) and `group_size`."""
    members = materialize(with_component(nodes, node_col, edges))
    components = members.groupBy("component").agg(
        min_by(node_col, precedence).alias("leader"), count("*").alias("group_size")
    )
    return join_on_keys(
        members, components, ["component"], hot=find_hot_keys(members, "component")
    )
