"""Data-quality rules on small rows the test builds (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketflow.operators.quality import RULES, raw_quality_report
from basketflow.schema import RAW_SCHEMAS


def _df(spark, table, rows):
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_every_rule_counts_and_quarantines(spark):
    t0, t1 = dt.datetime(2018, 1, 2), dt.datetime(2018, 1, 1)
    orders = _df(spark, "shop_orders", [
        dict(order_id="a", order_status=None, order_purchase_timestamp=t0),
        dict(order_id="b", order_status="Delivered", order_purchase_timestamp=t0),
        dict(order_id="c", order_status="delivered", order_purchase_timestamp=t0, order_delivered_customer_date=t1),
        dict(order_id="d", order_status="delivered", order_purchase_timestamp=t0),
        dict(order_id="e", order_status="shipped", order_purchase_timestamp=t0),
    ])
    items = _df(spark, "order_items", [
        dict(order_id="a", order_item_id=1, price=Decimal("1.00"), freight_value=None),
        dict(order_id="zz", order_item_id=1, price=Decimal("1.00"), freight_value=Decimal("0.00")),
    ])
    review = dict(review_id="r", order_id="a", review_score=5, review_comment_message="same\r\ntext")
    reviews = _df(spark, "order_reviews", [review, review, review, dict(review_id="s", order_id="b", review_score=7)])
    products = _df(spark, "products", [dict(product_id="p1"), dict(product_id="p2", product_category_name="x")])
    report = raw_quality_report(spark, {"shop_orders": orders, "order_items": items, "order_reviews": reviews,
                                        "products": products}, namespace="quality_test")
    got = {(r.table_name, r.rule): r.bad_rows for r in report.collect()}
    assert set(got) == set(RULES)
    assert got == {
        ("shop_orders", "status_null"): 1, ("shop_orders", "status_unknown"): 1,
        ("shop_orders", "delivery_before_purchase"): 1, ("shop_orders", "delivered_without_date"): 1,
        ("order_items", "freight_missing"): 1, ("order_items", "order_unknown"): 1,
        ("order_reviews", "repeated_row"): 2, ("order_reviews", "score_out_of_range"): 1,
        ("products", "category_missing"): 1,
    }
    quarantined = spark.table("quality_test.order_reviews_quarantine")
    assert quarantined.where("rule = 'repeated_row'").count() == 2
