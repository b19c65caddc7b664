"""Hand-checked results on the ten-order fixture."""

from __future__ import annotations

import datetime as dt

import pytest

from basketflow.operators import fact, metrics, profile, rfm
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def m(tables):
    return fact.master_orders(tables).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fact_rows(m):
    got = {(r.order_id, r.review_score): r for r in m.collect()}
    assert len(m.collect()) == 11
    o01 = got[("o01", 5)]
    assert (float(o01.price), float(o01.freight_value), o01.payment_type, float(o01.payment_value)) == (150, 15, "voucher", 165)
    assert (o01.product_category_name_english, o01.seller_state, o01.delivery_days) == ("office_furniture", "MG", 1)
    assert {k[1] for k in got if k[0] == "o02"} == {2, 4}
    assert float(got[("o02", 4)].freight_value) == 0
    o03 = got[("o03", 3)]
    assert (o03.delivery_days, o03.product_category_name_english, o03.payment_type, float(o03.payment_value)) == (None, None, None, 0)
    assert got[("o04", 4)].seller_state == "Unknown"
    o10 = got[("o10", 1)]
    assert (o10.price, o10.seller_state, o10.payment_type) == (None, "Unknown", "credit_card")


def test_view_keeps_missing_values(tables):
    view = {r.order_id: r for r in fact.master_view(tables).collect() if r.order_id in ("o03", "o09", "o04", "o10")}
    assert view["o03"].review_score is None and view["o09"].review_score is None
    assert view["o04"].seller_state is None and view["o10"].seller_state is None


def test_status_distribution(tables):
    assert rows(profile.status_distribution(tables["shop_orders"])) == [("canceled", 1, 10.0), ("delivered", 9, 90.0)]


def test_status_breakdown(m):
    assert rows(metrics.status_breakdown(m)) == [("canceled", 9.09), ("delivered", 90.91)]


def test_category_revenue(m):
    assert rows(metrics.category_revenue(m)) == [("office_furniture", 485.0, 3, 2.67), ("toys", 217.0, 4, 3.6)]


def test_payment_breakdown(m):
    assert rows(metrics.payment_breakdown(m)) == sorted(
        [("voucher", 165.0), ("boleto", 80.0), ("credit_card", 60.0), (None, 0.0)], key=repr)


def test_monthly_growth(m):
    assert [tuple(r) for r in metrics.monthly_revenue_growth(m).collect()] == [
        (2018, 1, 245.0, None, None), (2018, 3, 55.0, 245.0, -77.55), (2018, 6, 30.0, 55.0, -45.45),
        (2018, 7, 30.0, 30.0, 0.0), (2018, 8, 320.0, 30.0, 966.67)]


def test_month_completeness(m):
    assert [tuple(r) for r in metrics.month_completeness(m, 2018, 10).collect()] == [(1, None, 2018, 10)]
    assert metrics.month_completeness(m, 2019, 1).count() == 0


def test_delivery_buckets(m):
    got = [(r[0][:2], r[1], r[2]) for r in metrics.delivery_bucket_reviews(m).collect()]
    assert got == [("01", 3.67, 2), ("02", 4.5, 2), ("03", 4.0, 1), ("04", 2.0, 1), ("05", 1.0, 1)]


def test_state_delivery_mix(m):
    got = sorted((r[1], r[0][:2], r[2], r[3], r[4]) for r in metrics.state_delivery_mix(m).collect())
    assert got == [("RJ", "01", 2, 40.0, 3.0), ("RJ", "05", 3, 60.0, 2.33), ("RS", "02", 1, 25.0, 5.0),
                   ("RS", "03", 1, 25.0, 4.0), ("RS", "04", 1, 25.0, 2.0), ("RS", "05", 1, 25.0, 1.0)]


def test_state_freight_ratio(m):
    assert rows(metrics.state_freight_ratio(m)) == [("RJ", 5.8, 74.0, 7.84), ("RS", 5.0, 46.67, 10.71)]


def test_rfm(m):
    values = rfm.rfm_values(rfm.rfm_order_values(m))
    snapshot = rfm.rfm_snapshot(rfm.rfm_order_values(m)).first()[0]
    assert snapshot == dt.datetime(2018, 9, 3, 6)
    edges = rfm.quartile_edges(values)
    assert [e for _, e in edges["recency"]] == [1, 48.5, 171, 203, 235]
    assert [e / 100 for _, e in edges["monetary"]] == [22, 46.5, 80, 132.5, 297]
    segs = {r.customer_id: (r.recency, r.frequency, r.monetary, r.r_score, r.m_score, r.f_score, r.customer_segment)
            for r in rfm.rfm_segments(m).collect()}
    assert segs == {
        "c1": (235, 1, 165.0, 1, 4, 1, "Lost/One-Time Low Spenders"),
        "c2": (225, 2, 80.0, 1, 2, 2, "At Risk"),
        "c3": (181, 1, 22.0, 2, 1, 1, "Lost/One-Time Low Spenders"),
        "c4": (171, 1, 33.0, 3, 1, 1, "Recent New Customers"),
        "c5": (64, 2, 60.0, 3, 2, 2, "Loyal Customers"),
        "c6": (33, 1, 100.0, 4, 3, 1, "Recent New Customers"),
        "c7": (1, 2, 297.0, 4, 4, 2, "Champions"),
    }


def test_one_per_order(tables):
    one = {r.order_id: r.review_score for r in fact.master_orders_one_per_order(tables).collect()}
    assert len(one) == 10
    assert one["o02"] == 3 and one["o03"] == 3 and one["o01"] == 5
