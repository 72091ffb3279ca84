"""DuckDB reference queries for the `profiles` jobs with exact results."""

from martwright.marketplace import MARKETPLACE, ORDER_ITEMS, ORDER_REVIEWS, ORDERS
from martwright.queries.common_sql import (
    cleaned,
    complete,
    listed,
    text_columns,
    parse_timestamp_sql,
    union,
    nan_to_null,
)
from martwright.queries.profiles import CATEGORICAL_COLUMNS

NULL_COLUMNS = union(
    f"""SELECT '{spec.name}' AS source_name, '{name}' AS column_name, {column_no} AS column_no, count(*) AS missing_count
    FROM {nan_to_null(spec)} WHERE {name} IS NULL HAVING count(*) > 0"""
    for spec in MARKETPLACE
    for column_no, name in enumerate(spec.schema.names, 1)
)

SORTED_DISTINCT = """
SELECT row_number() OVER (ORDER BY order_id NULLS LAST) AS sort_no, order_id
FROM raw_order_items GROUP BY order_id
"""

DATE_VOTE = union(
    f"""SELECT '{spec.name}' AS source_name, '{name}' AS column_name, count(*) AS row_count,
        count({parse_timestamp_sql(name)}) AS valid_count, row_count > 0 AND 2 * valid_count >= row_count AS is_time
    FROM raw_{spec.name}"""
    for spec in MARKETPLACE
    for name in text_columns(spec)
)

COLUMN_PROFILE = union(
    f"""SELECT '{spec.name}' AS source_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS missing_count, count(DISTINCT value) AS distinct_count,
        coalesce(max(alike), 0) AS top_count, min(measure)::DOUBLE AS min_value, max(measure)::DOUBLE AS max_value
    FROM (SELECT {name} AS value, {f"length({name})" if name in text_columns(spec) else name} AS measure,
        count({name}) OVER (PARTITION BY {name}) AS alike FROM {nan_to_null(spec)})"""
    for spec in MARKETPLACE
    for name in spec.schema.names
)

TYPE_DRIFT = union(
    f"""SELECT '{spec.name}' AS source_name, '{name}' AS column_name, *, 2 * valid_count >= row_count AS is_time,
        is_time <> (2 * sum(valid_count) OVER () >= sum(row_count) OVER ()) AS drifted
    FROM (SELECT date_trunc('month', export_date)::DATE AS export_month, count(*) AS row_count,
        count({parse_timestamp_sql(name)}) AS valid_count FROM raw_{spec.name} GROUP BY export_month)"""
    for spec in (ORDERS, ORDER_ITEMS, ORDER_REVIEWS)
    for name in text_columns(spec)
)

SPELLING_VARIANTS = union(
    f"""SELECT '{name}' AS column_name, cleaned_value, sum(n)::BIGINT AS row_count, count(*) AS spellings,
        first(spelling ORDER BY n DESC, spelling) AS top_spelling, max(n) AS top_count
    FROM (SELECT {name} AS spelling, {cleaned(name)} AS cleaned_value, count(*) AS n
        FROM raw_{table} WHERE {name} IS NOT NULL GROUP BY {name})
    GROUP BY cleaned_value"""
    for name, table in CATEGORICAL_COLUMNS.items()
)

_CONFLICTS = listed(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in ORDERS.schema.names
)
CONFLICTING_DUPLICATES = f"""
SELECT order_id, count(*) AS copies, count(DISTINCT [{listed(ORDERS.schema.names)}]) AS versions,
    min(row_no) AS first_row_no, concat_ws(',', {_CONFLICTS}) AS conflicts,
    bool_or(whole) AND NOT first(whole ORDER BY row_no) AS hides_complete
FROM (SELECT *, {complete(ORDERS.schema.names)} AS whole FROM raw_orders)
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""
