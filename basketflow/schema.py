"""Declared schemas of the raw marketplace tables and of the derived tables.

Raw tables are matched by column name; the types here are what CSV and stream
ingest cast to, so identifiers stay text (leading zeros survive) and money
stays exact decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _struct(
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _struct(
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _struct(
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    "order_reviews": _struct(
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", INT),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "customers": _struct(
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", INT),
        ("customer_city", STR),
        ("customer_state", STR),
    ),
    "products": _struct(
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_length", INT),
        ("product_description_length", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    "sellers": _struct(
        ("seller_id", STR),
        ("seller_zip_code_prefix", INT),
        ("seller_city", STR),
        ("seller_state", STR),
    ),
    "category_translation": _struct(
        ("product_category_name", STR),
        ("product_category_name_english", STR),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", INT),
        ("geolocation_lat", T.DoubleType()),
        ("geolocation_lng", T.DoubleType()),
        ("geolocation_city", STR),
        ("geolocation_state", STR),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The eight tables the fact table is built from (geolocation is loaded only).
FACT_INPUTS: tuple[str, ...] = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "products",
    "category_translation",
    "sellers",
)

ORDER_COLUMNS: tuple[str, ...] = tuple(RAW_SCHEMAS["shop_orders"].fieldNames())

# Column order of the flat fact table.
FACT_COLUMNS: tuple[str, ...] = ORDER_COLUMNS + (
    "price",
    "freight_value",
    "payment_type",
    "payment_value",
    "review_score",
    "customer_city",
    "customer_state",
    "product_category_name_english",
    "seller_state",
    "delivery_days",
    "is_delivered",
    "is_invoiced",
    "is_shipped",
    "is_processing",
    "is_unavailable",
)
