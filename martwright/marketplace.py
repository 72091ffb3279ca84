"""Data model for an online marketplace: eight related source tables that are exported daily."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from martwright.model import Model, TableSpec

# Warehouse placeholder for string values that are missing in the source.
NOT_AVAILABLE = "N/A"

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


PRODUCTS = TableSpec(
    name="products",
    schema=_build_schema(
        product_id=_TEXT,
        product_category_name=_TEXT,
        product_photos_qty=_WHOLE,
        product_weight_g=_REAL,
        product_length_cm=_REAL,
        product_height_cm=_REAL,
        product_width_cm=_REAL,
    ),
    dedup_key=("product_id",),
    load_key=("product_id",),
    own_id="product_id",
    defaults={"product_category_name": NOT_AVAILABLE, "product_weight_g": 0},
    file_format="json",
    file_name="PRODUCTS.json",
)

CUSTOMERS = TableSpec(
    name="customers",
    schema=_build_schema(
        customer_id=_TEXT,
        customer_unique_id=_TEXT,
        customer_zip_code_prefix=_WHOLE,
        customer_city=_TEXT,
        customer_state=_TEXT,
    ),
    dedup_key=("customer_id",),
    load_key=("customer_id",),
    own_id="customer_id",
    withheld=("customer_unique_id",),
    file_format="csv",
    file_name="CUSTOMERS.csv",
)

ORDERS = TableSpec(
    name="orders",
    schema=_build_schema(
        order_id=_TEXT,
        customer_id=_TEXT,
        order_status=_TEXT,
        purchased_at=_TEXT,
        approved_at=_TEXT,
        shipped_at=_TEXT,
        delivered_at=_TEXT,
        promised_at=_TEXT,
    ),
    dedup_key=("order_id", "customer_id"),
    load_key=("order_id",),
    own_id="order_id",
    foreign_keys=("customer_id",),
    time_columns=(
        "purchased_at",
        "approved_at",
        "shipped_at",
        "delivered_at",
        "promised_at",
    ),
    file_format="csv",
    file_name="ORDERS.csv",
)

SELLERS = TableSpec(
    name="sellers",
    schema=_build_schema(
        seller_id=_TEXT,
        seller_zip_code_prefix=_WHOLE,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
    dedup_key=("seller_id",),
    load_key=("seller_id",),
    own_id="seller_id",
    defaults={"seller_city": NOT_AVAILABLE, "seller_state": NOT_AVAILABLE},
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=_build_schema(
        order_id=_TEXT,
        order_item_id=_WHOLE,
        product_id=_TEXT,
        seller_id=_TEXT,
        ship_due_at=_TEXT,
        price=_REAL,
        freight_value=_REAL,
    ),
    dedup_key=("order_id", "order_item_id"),
    load_key=("order_id", "order_item_id"),
    foreign_keys=("order_id", "product_id", "seller_id"),
    time_columns=("ship_due_at",),
    identity="order_index",
    file_format="csv",
    file_name="ORDER_ITEMS.csv",
    staging_name="orderItems",
    warehouse_name="orderItems",
)

ORDER_PAYMENTS = TableSpec(
    name="order_payments",
    schema=_build_schema(
        order_id=_TEXT,
        payment_sequential=_WHOLE,
        payment_type=_TEXT,
        payment_installments=_WHOLE,
        payment_value=_REAL,
    ),
    load_key=("order_id",),
    foreign_keys=("order_id",),
    identity="payment_id",
    file_format="csv",
    file_name="ORDER_PAYMENTS.csv",
    staging_name="orderPayments",
    warehouse_name="orderPayments",
)

ORDER_REVIEWS = TableSpec(
    name="order_reviews",
    schema=_build_schema(
        review_id=_TEXT,
        order_id=_TEXT,
        review_score=_WHOLE,
        review_comment=_TEXT,
        reviewed_at=_TEXT,
        reply_note=_TEXT,
    ),
    dedup_key=("review_id",),
    load_key=("review_id",),
    own_id="review_id",
    foreign_keys=("order_id",),
    time_columns=("reviewed_at",),
    file_format="csv",
    file_name="ORDER_REVIEW_RATINGS.csv",
    staging_name="orderReviewRatings",
    warehouse_name="orderReviews",
)

GEOLOCATION = TableSpec(
    name="geolocation",
    schema=_build_schema(
        geolocation_zip_code_prefix=_WHOLE,
        geolocation_lat=_REAL,
        geolocation_lng=_REAL,
        geolocation_city=_TEXT,
        geolocation_state=_TEXT,
    ),
    dedup_key=("geolocation_zip_code_prefix",),
    load_key=("geolocation_zip_code_prefix",),
    file_format="csv",
    file_name="GEO_LOCATION.csv",
    staging_name="geoLocation",
    warehouse_name="geoLocations",
)

MARKETPLACE: Model = (
    PRODUCTS,
    CUSTOMERS,
    ORDERS,
    SELLERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    GEOLOCATION,
)
