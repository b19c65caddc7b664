"""Gaps between a person's consecutive delivered orders, against a brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from basketflow.functions.measures import GAP_BUCKETS, LAST_GAP_BUCKET
from basketflow.operators import metrics

ORDERS_SCHEMA = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz"
CUSTOMERS_SCHEMA = "customer_id string, customer_unique_id string"


def brute_force(orders, customers):
    """Sort each person's orders and walk them pair by pair."""
    person_of = defaultdict(set)
    for cid, person in customers:
        if person is not None:
            person_of[cid].add(person)
    earliest = {}
    for oid, cid, status, ts in orders:
        if status != "delivered" or ts is None:
            continue
        for person in person_of.get(cid, ()):
            key = (person, oid)
            earliest[key] = ts if key not in earliest else min(earliest[key], ts)
    by_person = defaultdict(list)
    for (person, _), ts in earliest.items():
        by_person[person].append(ts)
    buckets = defaultdict(lambda: [0, set(), 0])
    for person, stamps in by_person.items():
        stamps.sort()
        for a, b in zip(stamps, stamps[1:]):
            days = (b - a).days
            rank = next((i for i, (bound, _) in enumerate(GAP_BUCKETS, 1) if days <= bound), len(GAP_BUCKETS) + 1)
            cell = buckets[rank]
            cell[0] += 1
            cell[1].add(person)
            cell[2] += days
    labels = [label for _, label in GAP_BUCKETS] + [LAST_GAP_BUCKET]
    out = []
    for rank in sorted(buckets):
        gaps, persons, total = buckets[rank]
        mean = (Decimal(total) / Decimal(gaps)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        out.append((rank, labels[rank - 1], gaps, len(persons), float(mean)))
    return out


def run(spark, orders, customers):
    got = metrics.repeat_purchase_interval(spark.createDataFrame(orders, ORDERS_SCHEMA),
                                           spark.createDataFrame(customers, CUSTOMERS_SCHEMA))
    return [tuple(r) for r in got.collect()]


def test_hand_made_rows(spark):
    t = dt.datetime
    # Made-up orders: same-day pairs, a gap of 23 h 59 m (0 whole days), a
    # repeated order row, one order at two timestamps, non-delivered and
    # undated orders, a customer without a person and one person behind two
    # customer ids.
    orders = [
        ("o1", "c1", "delivered", t(2018, 1, 1, 8)),
        ("o2", "c1", "delivered", t(2018, 1, 1, 20)),
        ("o2", "c1", "delivered", t(2018, 1, 1, 20)),
        ("o3", "c1", "delivered", t(2018, 1, 2, 19, 59)),
        ("o4", "c2", "delivered", t(2018, 1, 10, 0)),
        ("o4", "c2", "delivered", t(2018, 3, 1, 0)),
        ("o5", "c2", "delivered", t(2019, 6, 1, 0)),
        ("o6", "c1", "shipped", t(2018, 2, 1)),
        ("o7", "c1", "delivered", None),
        ("o8", "c3", "delivered", t(2018, 1, 1)),
        ("o9", "c3", "delivered", t(2018, 2, 1)),
        ("o10", "c4", "delivered", t(2018, 5, 5)),
        ("o11", "c4", "Delivered", t(2018, 5, 6)),
    ]
    customers = [("c1", "p1"), ("c2", "p1"), ("c3", None), ("c4", "p2")]
    expected = brute_force(orders, customers)
    assert run(spark, orders, customers) == expected
    assert [r[1] for r in expected] == ["0 days", "1-7 days", "366+ days"]


def test_random_rows_with_a_hot_person(spark):
    rng = np.random.default_rng(11)
    start = dt.datetime(2017, 1, 1)
    orders, customers = [], []
    for i in range(3000):
        cid = "hot" if i % 3 == 0 else f"c{rng.integers(0, 400)}"
        ts = start + dt.timedelta(minutes=int(rng.integers(0, 60 * 24 * 700)))
        status = "delivered" if rng.random() < 0.9 else "canceled"
        orders.append((f"o{i}", cid, status, ts))
    for j in range(400):
        customers.append((f"c{j}", f"p{j % 150}"))
    customers.append(("hot", "p_hot"))
    assert run(spark, orders, customers) == brute_force(orders, customers)
