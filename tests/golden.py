"""A hand-made set of ten orders that exercises the fact table's edge cases.

All rows are made up for the tests. Dates are in 2018.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from basketflow.schema import RAW_SCHEMAS


def ts(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2018, month, day, hour)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


# (order, customer, status, purchased, delivered)
ORDERS = [
    ("o01", "c1", "delivered", ts(1, 10, 23), ts(1, 11, 1)),
    ("o02", "c2", "delivered", ts(1, 20, 10), ts(1, 27, 10)),
    ("o03", "c3", "delivered", ts(3, 5, 12), ts(3, 5, 9)),
    ("o04", "c4", "delivered", ts(3, 15, 8), ts(3, 23, 8)),
    ("o05", "c5", "delivered", ts(6, 1), ts(6, 15)),
    ("o06", "c5", "delivered", ts(7, 1), ts(7, 22)),
    ("o07", "c6", "delivered", ts(8, 1), ts(8, 29)),
    ("o08", "c7", "delivered", ts(8, 10), ts(9, 8)),
    ("o09", "c7", "delivered", ts(9, 2, 6), None),
    ("o10", "c8", "canceled", ts(10, 3), None),
]
# (order, product, seller, price, freight)
ITEMS = [
    ("o01", "p1", "s2", 100, 10), ("o01", "p2", "s1", 50, 5), ("o02", "p1", "s1", 40, None),
    ("o03", "p3", "s1", 20, 2), ("o04", "p4", "s9", 30, 3), ("o05", "p1", "s1", 25, 5),
    ("o06", "p1", "s1", 25, 5), ("o07", "p2", "s2", 90, 10), ("o08", "p2", "s2", 200, 20),
    ("o09", "p1", "s1", 70, 7),
]
PAYMENTS = [("o01", "credit_card", 150), ("o01", "voucher", 15), ("o02", "boleto", 40), ("o10", "credit_card", 60)]
REVIEWS = [("o01", 5), ("o02", 4), ("o02", 2), ("o04", 4), ("o05", 5), ("o06", 4), ("o07", 2), ("o08", 1),
           ("o10", 1)]
CUSTOMER_STATES = {"c1": "SP", "c4": "SP", "c2": "RJ", "c3": "RJ", "c7": "RJ", "c5": "RS", "c6": "RS", "c8": "RS"}
CATEGORIES = {"p1": "cat_a", "p2": "cat_b", "p3": "cat_c", "p4": None}
TRANSLATIONS = {"cat_a": "toys", "cat_b": "office_furniture"}
SELLER_STATES = {"s1": "SP", "s2": "MG"}


def _frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    orders = [dict(order_id=o, customer_id=c, order_status=s, order_purchase_timestamp=p,
                   order_delivered_customer_date=dl, order_estimated_delivery_date=ts(12, 1))
              for o, c, s, p, dl in ORDERS]
    items = [dict(order_id=o, order_item_id=i + 1, product_id=p, seller_id=s, shipping_limit_date=ts(12, 1),
                  price=d(pr), freight_value=d(fr)) for i, (o, p, s, pr, fr) in enumerate(ITEMS)]
    payments = [dict(order_id=o, payment_sequential=i + 1, payment_type=t, payment_installments=1,
                     payment_value=d(v)) for i, (o, t, v) in enumerate(PAYMENTS)]
    reviews = [dict(review_id=f"r{i}", order_id=o, review_score=s, review_creation_date=ts(12, 1),
                    review_answer_timestamp=ts(12, 2)) for i, (o, s) in enumerate(REVIEWS)]
    customers = [dict(customer_id=c, customer_unique_id=f"u{c}", customer_zip_code_prefix=1000,
                      customer_city="city", customer_state=st) for c, st in CUSTOMER_STATES.items()]
    products = [dict(product_id=p, product_category_name=cat) for p, cat in CATEGORIES.items()]
    translation = [dict(product_category_name=k, product_category_name_english=v) for k, v in TRANSLATIONS.items()]
    sellers = [dict(seller_id=s, seller_zip_code_prefix=2000, seller_city="x", seller_state=st)
               for s, st in SELLER_STATES.items()]
    return {
        "shop_orders": _frame(spark, "shop_orders", orders),
        "order_items": _frame(spark, "order_items", items),
        "order_payments": _frame(spark, "order_payments", payments),
        "order_reviews": _frame(spark, "order_reviews", reviews),
        "customers": _frame(spark, "customers", customers),
        "products": _frame(spark, "products", products),
        "category_translation": _frame(spark, "category_translation", translation),
        "sellers": _frame(spark, "sellers", sellers),
    }
