"""DuckDB reference queries for `keys`."""

from martwright.marketplace import ORDER_ITEMS, ORDERS, PRODUCTS
from martwright.queries.common_sql import (
    BEFORE_GO_LIVE,
    SINCE_GO_LIVE,
    first,
    key_maps,
    listed,
    same,
    union,
)
from martwright.queries.summaries import ID_COLUMNS

SURROGATE_KEYS = f"WITH {key_maps()}\n" + union(
    f"SELECT '{name}' AS id_column, * FROM {name}_map" for name in ID_COLUMNS
)

EXTEND_KEY_MAP = f"""
SELECT row_number() OVER (ORDER BY min(row_no) FILTER ({BEFORE_GO_LIVE}) NULLS LAST, max(row_no) DESC) - 1
        AS surrogate_id,
    order_id AS hashed_id,
    CASE WHEN bool_or({BEFORE_GO_LIVE}) THEN 1 ELSE 2 END AS run_no
FROM raw_orders GROUP BY order_id
"""

REMAP_KEYS = f"""
WITH {key_maps()}
SELECT row_no, o.surrogate_id AS order_id, order_item_id, p.surrogate_id AS product_id,
    s.surrogate_id AS seller_id, ship_due_at, price, freight_value
FROM raw_order_items i
LEFT JOIN order_id_map o ON i.order_id IS NOT DISTINCT FROM o.hashed_id
LEFT JOIN product_id_map p ON i.product_id IS NOT DISTINCT FROM p.hashed_id
LEFT JOIN seller_id_map s ON i.seller_id IS NOT DISTINCT FROM s.hashed_id
"""

DROP_ORPHANS = """
SELECT * EXCLUDE (export_date) FROM raw_order_items i
WHERE EXISTS (FROM raw_orders o WHERE o.order_id IS NOT DISTINCT FROM i.order_id)
    AND EXISTS (FROM raw_products p WHERE p.product_id IS NOT DISTINCT FROM i.product_id)
    AND EXISTS (FROM raw_sellers s WHERE s.seller_id IS NOT DISTINCT FROM i.seller_id)
"""

NEW_ROWS = f"""
SELECT * EXCLUDE (export_date) FROM {first("raw_order_items", ORDER_ITEMS.dedup_key)} s
WHERE NOT EXISTS (FROM raw_order_items t WHERE t.{BEFORE_GO_LIVE} AND {same("s", "t", ORDER_ITEMS.load_key)})
"""

_PRODUCT_VALUES = ["row_no", *PRODUCTS.schema.names[1:]]
MATCH_INDICATOR = f"""
SELECT s.product_id, {listed(f"s.{name}" for name in _PRODUCT_VALUES)},
    {listed(f"t.{name} AS {name}_final" for name in _PRODUCT_VALUES)},
    CASE WHEN t.row_no IS NULL THEN 'left_only' ELSE 'both' END AS match_state
FROM {first("raw_products", ["product_id"], SINCE_GO_LIVE)} s
LEFT JOIN (FROM raw_products WHERE {BEFORE_GO_LIVE}) t ON s.product_id IS NOT DISTINCT FROM t.product_id
"""

PROJECT_BY_SUFFIX = f"""
SELECT product_id, {listed(f"{name} AS {name}_final" for name in _PRODUCT_VALUES)} FROM raw_products t
WHERE {BEFORE_GO_LIVE} AND EXISTS (FROM raw_products s WHERE s.{SINCE_GO_LIVE} AND s.product_id IS NOT DISTINCT FROM t.product_id)
"""

MATCHED_ROWS = f"""
SELECT s.order_id, s.row_no, s.customer_id, s.order_status, s.delivered_at,
    t.row_no AS row_no_final, t.customer_id AS customer_id_final, t.order_status AS order_status_final,
    t.delivered_at AS delivered_at_final, NOT ({same("s", "t", ORDERS.schema.names)}) AS changed
FROM {first("raw_orders", ["order_id"], SINCE_GO_LIVE)} s
JOIN {first("raw_orders", ORDERS.dedup_key, BEFORE_GO_LIVE)} t ON s.order_id IS NOT DISTINCT FROM t.order_id
"""
