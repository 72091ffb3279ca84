"""Analyst-facing data marts: the order fact table and summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping_id,
    lit,
    trunc,
    try_divide,
    when,
)

from martwright.analytics.lookups import (
    deduplicate_order_lines,
    get_product_categories,
    with_category,
)
from martwright.columns import EXPORT_DATE, ROW_NO
from martwright.functions.geo import great_circle_km, is_valid_coordinate
from martwright.functions.numbers import as_bigint, finite_or_null, sum_cents
from martwright.functions.text import clean_text
from martwright.functions.times import is_time, parse_time
from martwright.marketplace import NOT_AVAILABLE
from martwright.operators.dedup import select_first_per_id, select_first_per_key
from martwright.operators.joins import find_hot_keys, join_on_keys
from martwright.operators.ordering import rank_descending
from martwright.operators.sketches import approx_percentiles
from martwright.plans.conform import Tables
from martwright.runtime import materialize


def order_facts(conformed: Tables) -> DataFrame:
    """Build the order fact table: one row per conformed order row, with line, payment and review aggregates.

    Each child table is aggregated to one row per order before joining to avoid fan-out.
    """
    is_late = (col("delivered_at") > col("promised_at")).alias("delivered_late")
    orders = materialize(
        conformed["orders"].select("order_id", "customer_id", "purchased_at", is_late)
    )
    hot_keys = find_hot_keys(orders, "order_id", "customer_id")

    lines = (
        conformed["order_items"]
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("seller_id").alias("seller_count"),
            as_bigint(sum_cents(col("price"))).alias("goods_cents"),
            as_bigint(sum_cents(col("freight_value"))).alias("freight_cents"),
        )
    )
    paid_cents = as_bigint(sum_cents(col("payment_value"))).alias("paid_cents")
    payments = conformed["order_payments"].groupBy("order_id").agg(paid_cents)
    reviews = (
        conformed["order_reviews"]
        .groupBy("order_id")
        .agg(count("*").alias("review_count"), avg("review_score").alias("mean_score"))
    )

    states = conformed["customers"].select("customer_id", "customer_state")
    facts = join_on_keys(orders, states, ["customer_id"], hot=hot_keys)
    for totals in (lines, payments, reviews):
        facts = join_on_keys(facts, totals, ["order_id"], hot=hot_keys)
    measure_cols = [
        "line_count",
        "seller_count",
        "goods_cents",
        "freight_cents",
        "paid_cents",
        "review_count",
    ]
    return facts.fillna(0, measure_cols).select(
        "order_id",
        "customer_id",
        "purchased_at",
        "customer_state",
        "delivered_late",
        *measure_cols,
        "mean_score",
    )


def revenue_rollup(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate lines, orders and revenue by purchase month, customer state and category, with subtotals."""
    hot_keys = {
        **find_hot_keys(items, "order_id", "product_id"),
        **find_hot_keys(orders, "customer_id"),
    }
    states = select_first_per_id(customers, "customer_id", "customer_state").select(
        "customer_id", clean_text(col("customer_state")).alias("customer_state")
    )
    month = trunc(parse_time(col("purchased_at")).cast("date"), "month").alias(
        "purchase_month"
    )
    dated_orders = select_first_per_id(
        orders, "order_id", "customer_id", "purchased_at"
    ).filter(is_time(col("purchased_at")))
    dated_orders = dated_orders.select("order_id", "customer_id", month)
    orders_with_state = join_on_keys(
        dated_orders, states, ["customer_id"], hot=hot_keys
    ).fillna({"customer_state": NOT_AVAILABLE})

    order_category_totals = (
        with_category(
            deduplicate_order_lines(items, "product_id", "price"),
            get_product_categories(products),
            hot_keys,
        )
        .groupBy("order_id", "category")
        .agg(count("*").alias("lines"), sum_cents(col("price")).alias("cents"))
    )
    rollup_cols = ["purchase_month", "customer_state", "category"]
    return (
        join_on_keys(
            order_category_totals,
            orders_with_state,
            ["order_id"],
            "inner",
            hot=hot_keys,
        )
        .rollup(rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("group_depth"),
            F.sum("lines").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            as_bigint(F.sum("cents")).alias("revenue_cents"),
        )
        .select(
            "group_depth", *rollup_cols, "line_count", "order_count", "revenue_cents"
        )
    )


def seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute revenue, revenue rank, late deliveries and review scores for each seller.

    Lines are pre-aggregated by seller and order before joining. Sellers are unioned into the final
    aggregation instead of joined, which avoids join skew from high-volume sellers.
    """
    ratings = (
        select_first_per_key(reviews, ["review_id"], ["order_id", "review_score"])
        .filter(col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("points"))
    )
    is_late = parse_time(col("delivered_at")) > parse_time(col("promised_at"))
    order_outcomes = select_first_per_id(
        orders, "order_id", "delivered_at", "promised_at"
    )
    order_outcomes = order_outcomes.select(
        "order_id", coalesce(is_late, lit(False)).alias("late")
    )
    order_outcomes = join_on_keys(order_outcomes, ratings, ["order_id"])

    sales = (
        deduplicate_order_lines(items, "seller_id", "price")
        .groupBy("seller_id", "order_id")
        .agg(count("*").alias("lines"), sum_cents(col("price")).alias("cents"))
    )
    sales = join_on_keys(
        sales, order_outcomes, ["order_id"], hot=find_hot_keys(items, "order_id")
    )
    known_sellers = sellers.filter(col("seller_id").isNotNull()).select(
        "seller_id", lit(True).alias("listed")
    )
    scorecards = (
        sales.unionByName(known_sellers, allowMissingColumns=True)
        .fillna(0, ["lines", "cents", "reviews"])
        .groupBy("seller_id")
        .agg(
            F.sum("lines").alias("line_count"),
            as_bigint(F.sum("cents")).alias("revenue_cents"),
            count("late").alias("order_count"),
            count_if("late").alias("late_orders"),
            F.sum("reviews").alias("review_count"),
            try_divide(F.sum("points"), F.sum("reviews")).alias("mean_score"),
            bool_or("listed").alias("listed"),
        )
    )
    return rank_descending(
        scorecards.filter("listed").drop("listed"),
        "revenue_cents",
        "revenue_rank",
        "seller_id",
    )


def shipping_distances(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Compute the distance between the seller and customer zip prefixes for each order line.

    Locations are joined to sellers and customers first, so order lines, the largest table, are joined only twice.
    """
    points = geolocation.filter(
        is_valid_coordinate(col("geolocation_lat"), col("geolocation_lng"))
    )
    zip_locations = select_first_per_id(
        points, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    ).drop(ROW_NO)

    def with_coordinates(df: DataFrame, entity: str) -> DataFrame:
        zip_col = f"{entity}_zip_code_prefix"
        deduplicated = select_first_per_id(df, f"{entity}_id", zip_col).drop(ROW_NO)
        coordinates = zip_locations.toDF(zip_col, f"{entity}_lat", f"{entity}_lng")
        return join_on_keys(
            deduplicated, coordinates, [zip_col], hot=find_hot_keys(df, zip_col)
        )

    hot_keys = {
        **find_hot_keys(items, "order_id", "seller_id"),
        **find_hot_keys(orders, "customer_id"),
    }
    order_customers = select_first_per_id(orders, "order_id", "customer_id")
    destinations = join_on_keys(
        order_customers,
        with_coordinates(customers, "customer"),
        ["customer_id"],
        "inner",
        hot=hot_keys,
    )
    lines = join_on_keys(
        deduplicate_order_lines(items, "seller_id"),
        destinations.drop(ROW_NO),
        ["order_id"],
        hot=hot_keys,
    )
    lines = join_on_keys(
        lines, with_coordinates(sellers, "seller"), ["seller_id"], hot=hot_keys
    )
    distance = great_circle_km(
        col("seller_lat"), col("seller_lng"), col("customer_lat"), col("customer_lng")
    )
    return lines.select(
        ROW_NO,
        "seller_zip_code_prefix",
        "customer_zip_code_prefix",
        distance.alias("distance_km"),
    )


def daily_category_revenue(
    lines: DataFrame, categories: DataFrame, grace_days: int = 30
) -> DataFrame:
    """Aggregate revenue by shipping due date and category.

    Lines exported more than `grace_days` after the due date only count towards `late_lines`. Revenue
    in cents is kept as a decimal so that results from multiple batches sum exactly, regardless of size.
    """
    deadline = col("ship_due_at")
    dated_lines = lines.filter(is_time(deadline)).withColumn(
        "due_date", parse_time(deadline).cast("date")
    )
    is_within_grace = datediff(EXPORT_DATE, "due_date") <= grace_days
    return (
        with_category(dated_lines, categories, find_hot_keys(lines, "product_id"))
        .groupBy("due_date", "category")
        .agg(
            count_if(is_within_grace).alias("line_count"),
            sum_cents(when(is_within_grace, col("price"))).alias("revenue_cents"),
            count_if(~is_within_grace).alias("late_lines"),
        )
    )


def price_percentiles(
    items: DataFrame, products: DataFrame, percentiles: list[int]
) -> DataFrame:
    """Compute approximate price percentiles per category over all lines with a finite price."""
    prices = items.select(
        ROW_NO, "product_id", finite_or_null(col("price")).alias("price")
    ).dropna(subset="price")
    categorized = with_category(
        prices, get_product_categories(products), find_hot_keys(items, "product_id")
    )
    return approx_percentiles(
        categorized, ["category"], "price", percentiles
    ).withColumnRenamed("row_count", "line_count")
