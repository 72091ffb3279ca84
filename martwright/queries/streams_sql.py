"""DuckDB SQL batch equivalents of the final results in `streams`, excluding the file-based streams."""

from martwright.marketplace import CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDERS
from martwright.queries.common_sql import (
    any_invalid_timestamp,
    cents,
    cleaned,
    complete,
    first,
    parse_timestamp_sql,
    sum_or_zero,
    nan_to_null,
)

_LINES = first("raw_order_items", ORDER_ITEMS.dedup_key)

STREAM_LOAD_NEW_ITEMS = f"SELECT * EXCLUDE (export_date) FROM {_LINES}"

STREAM_UPSERT_CUSTOMERS = f"""
SELECT customer_id, row_no, customer_zip_code_prefix, {cleaned("customer_city")} AS customer_city,
    {cleaned("customer_state")} AS customer_state
FROM {first("raw_customers", ["customer_id"], complete(CUSTOMERS.schema.names), "row_no DESC")}
"""

STREAM_ASSIGN_KEYS = """
SELECT row_no, order_id AS hashed_id, dense_rank() OVER (ORDER BY first_seen) - 1 AS surrogate_id
FROM (SELECT *, min(row_no) OVER (PARTITION BY order_id) AS first_seen FROM raw_orders)
"""

STREAM_MATCH_PAYMENTS = f"""
SELECT o.row_no AS order_row_no, p.row_no AS payment_row_no, order_id, customer_id, payment_value,
    (p.export_date - o.export_date)::INT AS lag_days
FROM raw_orders o JOIN {nan_to_null(ORDER_PAYMENTS)} p USING (order_id) WHERE abs(lag_days) <= 7
"""

STREAM_HOLD_ORPHANS = """
SELECT row_no, order_id,
    CASE WHEN arrival <= export_date THEN 'loaded' WHEN arrival <= export_date + 7 THEN 'released'
        ELSE 'orphan' END AS outcome,
    CASE outcome WHEN 'loaded' THEN export_date WHEN 'released' THEN arrival ELSE export_date + 7 END AS decided_on
FROM raw_order_items
LEFT JOIN (SELECT order_id, min(export_date) AS arrival FROM raw_orders GROUP BY order_id) USING (order_id)
"""

STREAM_QUALITY_WINDOWS = f"""
SELECT export_date - days_in::INT AS window_start, count(*) AS row_count,
    count(*) FILTER (NOT {complete(ORDERS.schema.names)}) AS incomplete_rows,
    count(*) FILTER ({any_invalid_timestamp(ORDERS.time_columns)}) AS bad_time_rows
FROM (SELECT *, unnest(range(7)) AS days_in FROM raw_orders) GROUP BY window_start
"""

STREAM_CATEGORY_REVENUE = f"""
SELECT due_date, category, count(*) FILTER (timely) AS line_count,
    {sum_or_zero(f"CASE WHEN timely THEN {cents('price')} END")} AS revenue_cents,
    count(*) FILTER (NOT timely) AS late_lines
FROM (
    SELECT price, {parse_timestamp_sql("ship_due_at")}::DATE AS due_date, l.export_date - due_date <= 30 AS timely,
        coalesce({cleaned("product_category_name")}, 'N/A') AS category
    FROM {_LINES} l LEFT JOIN {first("raw_products", ["product_id"])} p USING (product_id))
WHERE due_date IS NOT NULL GROUP BY due_date, category
"""
