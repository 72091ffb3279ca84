"""DuckDB reference queries for `loading`. Identity column and sampling jobs have no fixed expected result."""

from martwright.marketplace import ORDER_ITEMS, ORDER_PAYMENTS
from martwright.queries.common_sql import (
    BEFORE_GO_LIVE,
    SINCE_GO_LIVE,
    cleaned,
    first,
    same,
    squeezed,
    union,
    nan_to_null,
)

APPEND_CUSTOMERS = f"""
SELECT customer_state, customer_city, customer_zip_code_prefix, customer_id, row_no,
    CASE WHEN {BEFORE_GO_LIVE} THEN 'initial' END AS load_note
FROM {first("raw_customers", ["customer_id"], order=f"{SINCE_GO_LIVE}, row_no")}
"""

DELETE_BY_KEY = f"""
SELECT * EXCLUDE (export_date) FROM raw_order_items t
WHERE {BEFORE_GO_LIVE} AND NOT EXISTS (
    FROM raw_order_items d WHERE d.{SINCE_GO_LIVE} AND d.order_id = t.order_id AND d.order_item_id = t.order_item_id)
"""

UPSERT_ORDER_ITEMS = f"""
SELECT * EXCLUDE (export_date), CASE
    WHEN {BEFORE_GO_LIVE} THEN 'kept'
    WHEN EXISTS (FROM raw_order_items t WHERE t.{BEFORE_GO_LIVE} AND {same("t", "w", ORDER_ITEMS.load_key)})
        THEN 'updated'
    ELSE 'inserted' END AS outcome
FROM {first("raw_order_items", ORDER_ITEMS.load_key, order=f"{BEFORE_GO_LIVE}, row_no")} w
"""

UPSERT_PAYMENT_GROUPS = f"""
SELECT * EXCLUDE (export_date) FROM {first(nan_to_null(ORDER_PAYMENTS), [BEFORE_GO_LIVE, *ORDER_PAYMENTS.schema.names])}
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY {BEFORE_GO_LIVE}) = 1
"""

_ADDRESSES = f"""(
    SELECT row_no, export_date, customer_id, customer_zip_code_prefix AS zip,
        {cleaned("customer_city")} AS city, {cleaned("customer_state")} AS state
    FROM raw_customers WHERE customer_id IS NOT NULL)"""

CUSTOMER_CHANGE_SET = f"""
SELECT customer_id,
    CASE WHEN old_row_no IS NULL THEN 'insert' WHEN new_row_no IS NULL THEN 'not_delivered'
        WHEN changes = '' THEN 'unchanged' ELSE 'update' END AS change_kind,
    CASE WHEN change_kind = 'update' THEN changes END AS changed_columns, old_row_no, new_row_no
FROM (
    SELECT customer_id, o.row_no AS old_row_no, n.row_no AS new_row_no, concat_ws(',',
        CASE WHEN o.zip IS DISTINCT FROM n.zip THEN 'customer_zip_code_prefix' END,
        CASE WHEN o.city IS DISTINCT FROM n.city THEN 'customer_city' END,
        CASE WHEN o.state IS DISTINCT FROM n.state THEN 'customer_state' END) AS changes
    FROM {first(_ADDRESSES, ["customer_id"], BEFORE_GO_LIVE)} o
    FULL JOIN {first(_ADDRESSES, ["customer_id"], SINCE_GO_LIVE)} n USING (customer_id))
"""

CUSTOMER_HISTORY = f"""
SELECT customer_id, (row_number() OVER in_order)::INT AS version_no, zip AS customer_zip_code_prefix,
    city AS customer_city, state AS customer_state, export_date AS valid_from,
    lead(export_date) OVER in_order AS valid_to
FROM (
    SELECT * FROM {_ADDRESSES}
    QUALIFY (zip, city, state) IS DISTINCT FROM
        lag((zip, city, state)) OVER (PARTITION BY customer_id ORDER BY export_date, row_no))
WINDOW in_order AS (PARTITION BY customer_id ORDER BY export_date, row_no)
"""

PURGE_CANCELED_ORDERS = f"""
WITH canceled AS (
    SELECT order_id FROM {first("raw_orders", ["order_id"], order="row_no DESC")}
    WHERE {squeezed("order_status")} = 'canceled')
""" + union(
    f"SELECT '{name}' AS source_name, row_no, order_id FROM raw_{name} ANTI JOIN canceled USING (order_id)"
    for name in ("orders", "order_items", "order_payments", "order_reviews")
)
