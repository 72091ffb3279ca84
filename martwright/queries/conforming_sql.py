"""DuckDB reference SQL for the `conforming` queries."""

from martwright.marketplace import (
    CUSTOMERS,
    GEOLOCATION,
    MARKETPLACE,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from martwright.model import TableSpec, get_id_owner_tables
from martwright.queries.common_sql import (
    conformed,
    build_conformed_ctes,
    filled,
    ids,
    key_maps,
    listed,
    text_columns,
    parse_timestamp_sql,
    union,
)


def _build_conform_query(spec: TableSpec, *lineage_columns: str) -> str:
    columns = [
        *lineage_columns,
        *[name for name in spec.schema.names if name not in spec.withheld],
    ]
    return f"WITH {key_maps()} SELECT {listed(columns)} FROM {conformed(spec)}"


def _build_rejects_query(spec: TableSpec) -> str:
    non_id_columns = [name for name in spec.schema.names if name not in spec.id_columns]
    checks = [
        *[
            (
                f"NOT EXISTS (FROM {name}_map WHERE hashed_id IS NOT DISTINCT FROM f.{name})",
                "unknown_parent",
                name,
            )
            for name in spec.foreign_keys
        ],
        *[(f"f.{name} IS NULL", "missing_value", name) for name in non_id_columns],
        *[
            (
                f"{name}_is_time AND {parse_timestamp_sql('f.' + name)} IS NULL",
                "bad_time",
                name,
            )
            for name in text_columns(spec)
            if name in non_id_columns
        ],
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN ['{reason}', '{name}']"
        for condition, reason, name in checks
    )
    return f"""
    SELECT '{spec.name}' AS source_name, row_no, why[1] AS reason, why[2] AS column_name FROM (
        SELECT r.row_no,
            CASE WHEN f.row_no IS NULL THEN ['duplicate'] {when_clauses} ELSE ['duplicate_after_cleaning'] END AS why
        FROM raw_{spec.name} r LEFT JOIN {filled(spec)} f ON r.row_no = f.row_no
        WHERE r.row_no NOT IN (SELECT row_no FROM {spec.name}))"""


CONFORM_PRODUCTS = _build_conform_query(PRODUCTS)
CONFORM_CUSTOMERS = _build_conform_query(CUSTOMERS)
CONFORM_SELLERS = _build_conform_query(SELLERS)
CONFORM_GEOLOCATION = _build_conform_query(GEOLOCATION)
CONFORM_ORDERS = _build_conform_query(ORDERS)
CONFORM_ORDER_ITEMS = _build_conform_query(ORDER_ITEMS)
CONFORM_ORDER_PAYMENTS = _build_conform_query(ORDER_PAYMENTS, "row_no")
CONFORM_ORDER_REVIEWS = _build_conform_query(ORDER_REVIEWS)

_WITH_TABLES = f"WITH {build_conformed_ctes(voted=True)}\n"

CONFORM_TABLES = _WITH_TABLES + union(
    f"SELECT '{spec.name}' AS source_name, row_no, {ids(spec)} FROM {spec.name}"
    for spec in MARKETPLACE
)

_VALID_ID_QUERIES = {
    "customer_id": "SELECT customer_id FROM customers",
    "product_id": "SELECT product_id FROM products",
    "seller_id": "SELECT seller_id FROM sellers",
    "order_id": "SELECT o.order_id FROM orders o SEMI JOIN customers USING (customer_id)",
}
CONFORM_TABLES_STRICT = _WITH_TABLES + union(
    f"SELECT '{spec.name}' AS source_name, row_no, {ids(spec)} FROM {spec.name} WHERE true"
    + "".join(
        f" AND {name} IN ({_VALID_ID_QUERIES[name]})" for name in spec.foreign_keys
    )
    for spec in MARKETPLACE
)

REJECTED_ROWS = _WITH_TABLES + union(_build_rejects_query(spec) for spec in MARKETPLACE)

DANGLING_REFERENCES = _WITH_TABLES + union(
    f"""SELECT '{spec.name}' AS source_name, '{name}' AS column_name, count(*) AS child_rows,
        count(*) FILTER (dangles) AS dangling_rows, count(DISTINCT id) FILTER (dangles) AS dangling_ids
    FROM (SELECT {name} AS id, {name} NOT IN (SELECT {name} FROM {get_id_owner_tables(MARKETPLACE)[name].name}) AS dangles
        FROM {spec.name})"""
    for spec in MARKETPLACE
    for name in spec.foreign_keys
)
