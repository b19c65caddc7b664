"""The fact tables hold the rows that a plain walk over the raw tables gives."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from basketflow.operators import fact
from basketflow.schema import FACT_COLUMNS, ORDER_COLUMNS
from basketflow.sources.tables import read_fact_inputs
from tests.oracle import assert_rows

FLAGS = ("delivered", "invoiced", "shipped", "processing", "unavailable")


def _greatest(values):
    return max((v for v in values if v is not None), default=None)


def expected_rows(tables, scores_of, seller_label):
    """One row per order and each of the scores that ``scores_of`` makes of its review rows."""
    rows = {name: [r.asDict() for r in df.collect()] for name, df in tables.items()}
    by_order = {name: defaultdict(list) for name in ("order_items", "order_payments", "order_reviews")}
    for name, groups in by_order.items():
        for r in rows[name]:
            groups[r["order_id"]].append(r)
    buyer = {r["customer_id"]: r for r in rows["customers"]}
    label = {r["product_id"]: r["product_category_name"] for r in rows["products"]}
    english = {r["product_category_name"]: r["product_category_name_english"] for r in rows["category_translation"]}
    state = {r["seller_id"]: r["seller_state"] for r in rows["sellers"]}
    for order in rows["shop_orders"]:
        key = order["order_id"]
        items, payments = by_order["order_items"][key], by_order["order_payments"][key]
        prices = [i["price"] for i in items if i["price"] is not None]
        person = buyer.get(order["customer_id"], {})
        bought, arrived = order["order_purchase_timestamp"], order["order_delivered_customer_date"]
        days = (arrived.date() - bought.date()).days if arrived and bought and arrived >= bought else None
        seller = state.get(_greatest(i["seller_id"] for i in items))
        for score in scores_of(by_order["order_reviews"][key]):
            yield (*(order[c] for c in ORDER_COLUMNS), sum(prices) if prices else None,
                   sum((i["freight_value"] or 0 for i in items), Decimal(0)),
                   _greatest(p["payment_type"] for p in payments),
                   sum((p["payment_value"] or 0 for p in payments), Decimal(0)), score,
                   person.get("customer_city"), person.get("customer_state"),
                   english.get(label.get(_greatest(i["product_id"] for i in items))),
                   seller_label if seller is None else seller, days,
                   *(int(order["order_status"] == f) for f in FLAGS))


def _each(neutral):
    return lambda reviews: [neutral if r["review_score"] is None else r["review_score"] for r in reviews] or [neutral]


def _rounded_mean(reviews):
    scores = [dict(r)["review_score"] for r in Counter(tuple(r.items()) for r in reviews)]
    scores = [s for s in scores if s is not None]
    return [(2 * sum(scores) + len(scores)) // (2 * len(scores)) if scores else 3]


@pytest.mark.parametrize("build,scores_of,seller_label", [
    (fact.master_view, _each(None), None), (fact.master_orders, _each(3), "Unknown"),
    (fact.master_orders_one_per_order, _rounded_mean, "Unknown")], ids=["view", "stored", "one per order"])
def test_fact_rows(spark, sf001, odd_dir, build, scores_of, seller_label):
    for folder in (sf001, odd_dir):
        tables = read_fact_inputs(spark, folder)
        assert_rows(build(tables), list(FACT_COLUMNS), list(expected_rows(tables, scores_of, seller_label)))
