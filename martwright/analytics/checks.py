"""Business rule checks for staged orders, order lines and payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest, lit, when

from martwright.analytics.lookups import deduplicate_order_lines, has_status
from martwright.columns import EXPORT_DATE, ROW_NO
from martwright.functions.numbers import as_bigint, cents, sum_cents
from martwright.functions.text import concat_flag_names
from martwright.marketplace import ORDER_ITEMS, ORDERS
from martwright.operators.cleaning import has_invalid_timestamp, clean_columns
from martwright.operators.dedup import select_first_per_id, select_first_per_key
from martwright.operators.joins import find_hot_keys, join_on_keys
from martwright.operators.ordering import lower_medians
from martwright.operators.shaping import explode_entries
from martwright.runtime import materialize


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Validate the timestamps of each order's first record and return one row per order and violated rule."""
    time_cols = ORDERS.time_columns
    deduplicated = select_first_per_id(
        orders, "order_id", "order_status", *time_cols
    ).withColumn("unreadable", has_invalid_timestamp(time_cols))
    rules = {
        "unreadable_time": col("unreadable"),
        "approved_before_purchased": col("approved_at") < col("purchased_at"),
        "shipped_before_approved": col("shipped_at") < col("approved_at"),
        "delivered_before_shipped": col("delivered_at") < col("shipped_at"),
        "promised_before_purchased": col("promised_at") < col("purchased_at"),
        "delivered_without_time": col("delivered_at").isNull()
        & has_status("delivered"),
    }
    rule_results = explode_entries(
        {"rule_name": name, "broken": is_violated}
        for name, is_violated in rules.items()
    )
    checked = clean_columns(deduplicated, time_cols, time_cols).select(
        "order_id", rule_results, ROW_NO
    )
    return checked.filter("broken").drop("broken")


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the amount due with the amount paid for each order and report the result in `verdict`.

    Lines and payments are unioned and aggregated together to avoid join fan-out.
    """
    has_order_id = col("order_id").isNotNull()
    due = deduplicate_order_lines(
        items.filter(has_order_id), "price", "freight_value"
    ).withColumn("line", lit(1))
    paid = select_first_per_key(
        payments.filter(has_order_id),
        ["order_id", "payment_sequential"],
        ["payment_value"],
    )
    paid = paid.withColumn("payment", lit(1))
    totals = (
        due.unionByName(paid, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            count("line").alias("line_count"),
            count("payment").alias("payment_count"),
            (sum_cents(col("price")) + sum_cents(col("freight_value"))).alias(
                "due_cents"
            ),
            sum_cents(col("payment_value")).alias("paid_cents"),
        )
    )
    verdict = (
        when(col("line_count") == 0, "no_lines")
        .when(col("payment_count") == 0, "no_payments")
        .when(col("paid_cents") < col("due_cents"), "underpaid")
        .when(col("paid_cents") > col("due_cents"), "overpaid")
        .otherwise("balanced")
    )
    return _cast_to_bigint(
        totals.withColumn("verdict", verdict), "due_cents", "paid_cents"
    )


def find_early_arriving_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return order lines exported before one of their parent records, with the earliest date they can be loaded."""
    parents = {"order": orders, "product": products, "seller": sellers}
    hot_keys = find_hot_keys(items, *ORDER_ITEMS.foreign_keys)
    lines = deduplicate_order_lines(items, EXPORT_DATE, "product_id", "seller_id")
    for parent, parent_df in parents.items():
        arrivals = parent_df.groupBy(f"{parent}_id").agg(
            F.min(EXPORT_DATE).alias(f"{parent}_arrival")
        )
        lines = join_on_keys(lines, arrivals, [f"{parent}_id"], hot=hot_keys)

    arrival_dates = {parent: col(f"{parent}_arrival") for parent in parents}
    waiting_for = concat_flag_names(
        {
            parent: day.isNull() | (day > col(EXPORT_DATE))
            for parent, day in arrival_dates.items()
        }
    )
    all_parents_exist = (
        concat_flag_names(
            {parent: day.isNull() for parent, day in arrival_dates.items()}
        )
        == ""
    )
    release_date = when(all_parents_exist, greatest(*arrival_dates.values()))
    return lines.select(
        ROW_NO,
        EXPORT_DATE,
        waiting_for.alias("waiting_for"),
        release_date.alias("release_date"),
        datediff(release_date, EXPORT_DATE).alias("days_waited"),
    ).filter(col("waiting_for") != "")


def price_outliers(items: DataFrame, factor: int = 5, min_lines: int = 3) -> DataFrame:
    """Return order lines priced more than `factor` times above or below their product's exact median."""
    hot_keys = find_hot_keys(items, "product_id")
    lines = deduplicate_order_lines(items, "product_id", "price")
    prices = materialize(
        lines.select(
            ROW_NO, "product_id", cents(col("price")).alias("price_cents")
        ).dropna()
    )
    medians = lower_medians(prices, ["product_id"], "price_cents", hot_keys)
    medians = medians.filter((col("group_size") >= min_lines) & (col("median") > 0))
    medians = medians.select("product_id", col("median").alias("median_cents"))

    price = col("price_cents")
    median = col("median_cents")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    joined = join_on_keys(prices, medians, ["product_id"], "inner", hot=hot_keys)
    outliers = joined.withColumn("direction", direction).filter(
        col("direction").isNotNull()
    )
    return _cast_to_bigint(outliers, "price_cents", "median_cents")


def _cast_to_bigint(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns({name: as_bigint(col(name)) for name in column_names})
