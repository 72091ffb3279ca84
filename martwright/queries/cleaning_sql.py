"""DuckDB reference SQL for the `cleaning` queries."""

from martwright.marketplace import (
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
)
from martwright.queries.common_sql import (
    cleaned,
    complete,
    first,
    listed,
    squeezed,
    text_columns,
    parse_timestamp_sql,
    nan_to_null,
)

DEDUP_KEEP_FIRST = f"SELECT * EXCLUDE (export_date) FROM {first('raw_order_items', ORDER_ITEMS.dedup_key)}"

DEDUP_ROWS = f"""
SELECT min(row_no) AS row_no, {listed(ORDER_PAYMENTS.schema.names)}, count(*) AS copies
FROM {nan_to_null(ORDER_PAYMENTS)} GROUP BY ALL
"""

_PRODUCT_ATTRIBUTES = PRODUCTS.schema.names[1:]
MERGE_PRODUCT_COPIES = f"""
SELECT product_id,
    {listed(f"first({name} ORDER BY row_no) FILTER ({name} IS NOT NULL) AS {name}" for name in _PRODUCT_ATTRIBUTES)},
    count(*) AS copies,
    {" + ".join(f"(count(p.{name}) > 0 AND first(p.{name} ORDER BY row_no) IS NULL)::INT" for name in _PRODUCT_ATTRIBUTES)}
        AS filled_columns
FROM {nan_to_null(PRODUCTS)} p WHERE product_id IS NOT NULL GROUP BY product_id
"""

FILL_AND_DROP_INCOMPLETE = f"""
SELECT * FROM (
    SELECT * EXCLUDE (export_date) REPLACE (
        coalesce(product_category_name, 'N/A') AS product_category_name,
        coalesce(product_weight_g, 0) AS product_weight_g)
    FROM {nan_to_null(PRODUCTS)})
WHERE {complete(PRODUCTS.schema.names)}
"""

PARSE_TIMESTAMPS = f"""
SELECT row_no, {listed(f"{parse_timestamp_sql(name)} AS {name}" for name in ORDERS.time_columns)} FROM raw_orders
"""

NORMALIZE_TEXT = f"""
SELECT row_no, lower(review_comment) AS lowered, {squeezed("review_comment")} AS squeezed,
    {cleaned("review_comment")} AS cleaned
FROM raw_order_reviews
"""

_INFERRED_REVIEW_COLUMNS = listed(
    f"""CASE WHEN 2 * count({parse_timestamp_sql(name)}) OVER () >= count(*) OVER ()
        THEN {parse_timestamp_sql(name)}::VARCHAR ELSE {cleaned(name)} END AS {name}"""
    for name in text_columns(ORDER_REVIEWS)
)
CLEAN_TABLE = f"SELECT * EXCLUDE (export_date) REPLACE ({_INFERRED_REVIEW_COLUMNS}) FROM raw_order_reviews"
