"""Exact rounding, delivery buckets, delivery days and status flags."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from basketflow.functions.measures import delivery_bucket, rounded_ratio
from basketflow.operators import fact, metrics


def test_rounded_ratio_matches_decimal_half_away_from_zero(spark):
    rng = np.random.default_rng(7)
    pairs = [(int(n), int(d)) for n, d in zip(rng.integers(-10 ** 6, 10 ** 6, 500), rng.integers(1, 4000, 500))]
    pairs += [(1005, 1000), (-1005, 1000), (5, 1000), (-5, 1000), (0, 3), (7, 0), (10 ** 20, 3)]
    df = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in pairs], "n decimal(38,0), d decimal(38,0)")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    for (n, d), g in zip(pairs, got):
        if d == 0:
            assert g is None
            continue
        q = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert g == float(q), (n, d, g, q)


def test_delivery_bucket_bounds(spark):
    days = [0, 1, 7, 8, 14, 15, 21, 22, 28, 29, 100, None]
    df = spark.createDataFrame([(x,) for x in days], "delivery_days int")
    got = [r[0][:2] for r in df.select(delivery_bucket()).collect()]
    assert got == ["01", "01", "01", "02", "02", "03", "03", "04", "04", "05", "05", "05"]


def test_delivery_days_and_flags(spark):
    rows = [
        ("a", "delivered", dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 2, 1)),
        ("b", "invoiced", dt.datetime(2018, 1, 1, 12), dt.datetime(2018, 1, 1, 9)),
        ("c", "shipped", dt.datetime(2018, 1, 1, 8), dt.datetime(2018, 1, 1, 20)),
        ("d", "processing", dt.datetime(2018, 1, 1), None),
        ("e", "unavailable", None, dt.datetime(2018, 1, 1)),
        ("f", "Delivered", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 5)),
        ("g", None, dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 5)),
        ("h", "delivered ", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 5)),
    ]
    df = spark.createDataFrame(rows, "order_id string, order_status string, "
                                     "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz")
    days = {r.order_id: r.delivery_days for r in fact.delivery_days(df).collect()}
    assert days == {"a": 1, "b": None, "c": 0, "d": None, "e": None, "f": 4, "g": 4, "h": 4}
    flags = {r.order_id: tuple(r)[1:] for r in fact.status_flags(df).collect()}
    assert flags["a"] == (1, 0, 0, 0, 0) and flags["b"] == (0, 1, 0, 0, 0) and flags["c"] == (0, 0, 1, 0, 0)
    assert flags["d"] == (0, 0, 0, 1, 0) and flags["e"] == (0, 0, 0, 0, 1)
    assert flags["f"] == flags["g"] == flags["h"] == (0, 0, 0, 0, 0)


def test_rollups_pick_maxima_independently(spark):
    items = spark.createDataFrame(
        [("o1", "p1", "s9", Decimal("1.00"), None), ("o1", "p2", "s1", Decimal("2.50"), Decimal("1.00")),
         ("o2", "p1", "s1", Decimal("3.00"), None), ("o2", "p1", "s1", Decimal("3.00"), None)],
        "order_id string, product_id string, seller_id string, price decimal(12,2), freight_value decimal(12,2)")
    got = {r.order_id: tuple(r)[1:] for r in fact.items_rollup(items).collect()}
    assert got["o1"] == ("p2", "s9", Decimal("3.50"), Decimal("1.00"))
    assert got["o2"] == ("p1", "s1", Decimal("6.00"), None)
    pays = spark.createDataFrame([("o1", "credit_card", Decimal("5.00")), ("o1", "voucher", Decimal("1.00")),
                                  ("o1", None, Decimal("2.00"))],
                                 "order_id string, payment_type string, payment_value decimal(12,2)")
    assert tuple(fact.payments_rollup(pays).first()) == ("o1", Decimal("8.00"), "voucher")


def test_city_spellings_merge_whatever_their_accents(spark):
    # The last spelling of Lodz writes its accents as combining characters.
    names = ["São Paulo", " SAO  PAULO", "são\u00a0paulo", "Łódź", "lodz", "Ło\u0301dz\u0301", "Česká", "Recife", None]
    rows = [(f"o{i}", "delivered", "S", name, Decimal("1.50"), Decimal("0.50")) for i, name in enumerate(names)]
    m = spark.createDataFrame(rows, "order_id string, order_status string, customer_state string, customer_city string,"
                                    "price decimal(22,2), freight_value decimal(22,2)")
    assert {r.city: r[2:] for r in metrics.customer_city_revenue(m).collect()} == {
        "sao paulo": (3, 6.0, 3), "lodz": (3, 6.0, 3), "česká": (1, 2.0, 1), "recife": (1, 2.0, 1)}
