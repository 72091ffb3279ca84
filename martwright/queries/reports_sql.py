"""DuckDB SQL equivalents of the queries in `reports`."""

from martwright.marketplace import ORDER_ITEMS, ORDERS
from martwright.queries.common_sql import (
    any_invalid_timestamp,
    cents,
    cleaned,
    build_conformed_ctes,
    first,
    squeezed,
    parse_timestamp_sql,
    sum_or_zero,
    union,
)

_ORDER_ITEMS = first("raw_order_items", ORDER_ITEMS.dedup_key)
_ORDERS = first("raw_orders", ["order_id"])
_CUSTOMERS = first("raw_customers", ["customer_id"])

_TIMELINE_VIOLATIONS = {
    "unreadable_time": any_invalid_timestamp(ORDERS.time_columns),
    "approved_before_purchased": f"{parse_timestamp_sql('approved_at')} < {parse_timestamp_sql('purchased_at')}",
    "shipped_before_approved": f"{parse_timestamp_sql('shipped_at')} < {parse_timestamp_sql('approved_at')}",
    "delivered_before_shipped": f"{parse_timestamp_sql('delivered_at')} < {parse_timestamp_sql('shipped_at')}",
    "promised_before_purchased": f"{parse_timestamp_sql('promised_at')} < {parse_timestamp_sql('purchased_at')}",
    "delivered_without_time": f"{squeezed('order_status')} = 'delivered' AND {parse_timestamp_sql('delivered_at')} IS NULL",
}
ORDER_TIMELINE_CHECK = union(
    f"SELECT order_id, '{rule}' AS rule_name, row_no FROM {_ORDERS} WHERE order_id IS NOT NULL AND {predicate}"
    for rule, predicate in _TIMELINE_VIOLATIONS.items()
)

PAYMENT_RECONCILIATION = f"""
WITH due AS (
    SELECT order_id, count(*) AS n, {sum_or_zero(cents("price"))} + {sum_or_zero(cents("freight_value"))} AS cents
    FROM {_ORDER_ITEMS} GROUP BY order_id),
paid AS (
    SELECT order_id, count(*) AS n, {sum_or_zero(cents("payment_value"))} AS cents
    FROM {first("raw_order_payments", ["order_id", "payment_sequential"])} GROUP BY order_id)
SELECT order_id, coalesce(due.n, 0) AS line_count, coalesce(paid.n, 0) AS payment_count,
    coalesce(due.cents, 0) AS due_cents, coalesce(paid.cents, 0) AS paid_cents,
    CASE WHEN line_count = 0 THEN 'no_lines' WHEN payment_count = 0 THEN 'no_payments'
        WHEN paid_cents < due_cents THEN 'underpaid' WHEN paid_cents > due_cents THEN 'overpaid'
        ELSE 'balanced' END AS verdict
FROM due FULL JOIN paid USING (order_id) WHERE order_id IS NOT NULL
"""

LATE_PARENT_RELEASE = f"""
SELECT row_no, export_date,
    concat_ws(',', CASE WHEN coalesce(o > export_date, true) THEN 'order' END,
        CASE WHEN coalesce(p > export_date, true) THEN 'product' END,
        CASE WHEN coalesce(s > export_date, true) THEN 'seller' END) AS waiting_for,
    CASE WHEN o IS NOT NULL AND p IS NOT NULL AND s IS NOT NULL THEN greatest(o, p, s) END AS release_date,
    (release_date - export_date)::INT AS days_waited
FROM (
    SELECT row_no, export_date,
        (SELECT min(x.export_date) FROM raw_orders x WHERE x.order_id = l.order_id) AS o,
        (SELECT min(x.export_date) FROM raw_products x WHERE x.product_id = l.product_id) AS p,
        (SELECT min(x.export_date) FROM raw_sellers x WHERE x.seller_id = l.seller_id) AS s
    FROM {_ORDER_ITEMS} l)
WHERE waiting_for <> ''
"""

PRICE_OUTLIERS = f"""
WITH priced AS (SELECT row_no, product_id, {cents("price")} AS price_cents FROM {_ORDER_ITEMS} WHERE isfinite(price)),
medians AS (
    SELECT product_id, list(price_cents ORDER BY price_cents)[(count(*) + 1) // 2] AS median_cents
    FROM priced GROUP BY product_id HAVING count(*) >= 3)
SELECT row_no, product_id, price_cents, median_cents, CASE
    WHEN price_cents > 5 * median_cents THEN 'high' WHEN 5 * price_cents < median_cents THEN 'low' END AS direction
FROM priced JOIN medians USING (product_id) WHERE median_cents > 0 AND direction IS NOT NULL
"""

ORDER_FACTS = f"""
WITH {build_conformed_ctes(voted=False)}
SELECT o.order_id, o.customer_id, purchased_at, customer_state, delivered_at > promised_at AS delivered_late,
    l.*, p.*, r.*
FROM orders o LEFT JOIN customers USING (customer_id),
LATERAL (
    SELECT count(*) AS line_count, count(DISTINCT seller_id) AS seller_count,
        {sum_or_zero(cents("price"))} AS goods_cents, {sum_or_zero(cents("freight_value"))} AS freight_cents
    FROM order_items x WHERE x.order_id = o.order_id) l,
LATERAL (SELECT {sum_or_zero(cents("payment_value"))} AS paid_cents FROM order_payments x WHERE x.order_id = o.order_id) p,
LATERAL (
    SELECT count(*) AS review_count, avg(review_score) AS mean_score
    FROM order_reviews x WHERE x.order_id = o.order_id) r
"""

REVENUE_ROLLUP = f"""
SELECT (3 - bit_count(grouping(purchase_month, customer_state, category)))::INT AS group_depth,
    purchase_month, customer_state, category,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count, {sum_or_zero(cents("price"))} AS revenue_cents
FROM (
    SELECT order_id, price, date_trunc('month', {parse_timestamp_sql("purchased_at")})::DATE AS purchase_month,
        coalesce({cleaned("c.customer_state")}, 'N/A') AS customer_state,
        coalesce({cleaned("product_category_name")}, 'N/A') AS category
    FROM {_ORDER_ITEMS} l JOIN {_ORDERS} o USING (order_id)
    LEFT JOIN {_CUSTOMERS} c USING (customer_id)
    LEFT JOIN {first("raw_products", ["product_id"])} p USING (product_id))
WHERE purchase_month IS NOT NULL
GROUP BY ROLLUP (purchase_month, customer_state, category) HAVING count(*) > 0
"""

SELLER_SCORECARD = f"""
WITH lines AS {_ORDER_ITEMS},
sold AS (
    SELECT DISTINCT seller_id, order_id, {parse_timestamp_sql("delivered_at")} > {parse_timestamp_sql("promised_at")} AS late
    FROM lines JOIN {_ORDERS} o USING (order_id))
SELECT *, rank() OVER (ORDER BY revenue_cents DESC) AS revenue_rank
FROM (SELECT DISTINCT seller_id FROM raw_sellers WHERE seller_id IS NOT NULL) s,
LATERAL (
    SELECT count(*) AS line_count, {sum_or_zero(cents("price"))} AS revenue_cents
    FROM lines x WHERE x.seller_id = s.seller_id),
LATERAL (
    SELECT count(*) AS order_count, count(*) FILTER (late) AS late_orders
    FROM sold x WHERE x.seller_id = s.seller_id),
LATERAL (
    SELECT count(*) AS review_count, avg(review_score) AS mean_score
    FROM sold x JOIN {first("raw_order_reviews", ["review_id"])} r USING (order_id)
    WHERE x.seller_id = s.seller_id AND review_score BETWEEN 1 AND 5)
"""

# DuckDB skips a range filter when a Parquet file's min/max statistics satisfy it, even though they ignore NaN.
_VALID_COORDINATES = """geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
    AND isfinite(geolocation_lat + geolocation_lng)"""
SHIPPING_DISTANCES = f"""
WITH places AS (
    SELECT geolocation_zip_code_prefix AS prefix, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
    FROM {first("raw_geolocation", ["geolocation_zip_code_prefix"], _VALID_COORDINATES)})
SELECT l.row_no, seller_zip_code_prefix, customer_zip_code_prefix,
    CASE WHEN a.prefix IS NOT NULL AND b.prefix IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2
    ))) END AS distance_km
FROM {_ORDER_ITEMS} l
LEFT JOIN {_ORDERS} o USING (order_id)
LEFT JOIN {_CUSTOMERS} c USING (customer_id)
LEFT JOIN {first("raw_sellers", ["seller_id"])} s USING (seller_id)
LEFT JOIN places a ON a.prefix = seller_zip_code_prefix
LEFT JOIN places b ON b.prefix = customer_zip_code_prefix
"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE accounts AS (
    SELECT customer_id, min(row_no) AS row_no FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY ALL),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM raw_customers a JOIN raw_customers b USING (customer_unique_id)
    WHERE customer_unique_id <> repeat('0', 32)),
reached (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT origin, other FROM reached JOIN links ON customer_id = one)
SELECT origin AS customer_id, arg_min(a.customer_id, row_no) AS master_id, count(*) AS group_size
FROM reached JOIN accounts a USING (customer_id) GROUP BY origin
"""
