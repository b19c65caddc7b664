"""Promises, new sites, second purchases and moves between segments, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketflow.operators import fact, promises, sites
from basketflow.operators.backlog import order_backlog_by_day
from basketflow.operators.cohorts import segment_migration
from basketflow.operators.dashboard import dashboard_cube
from basketflow.operators.offers import second_purchase_products
from basketflow.operators.sql import reference_sql
from basketflow.plans import jobs
from basketflow.schema import RAW_SCHEMAS
from basketflow.sources.tables import read_fact_inputs, read_table
from tests.oracle import duckdb_rows


def test_moves_between_segments(spark, sf001):
    m = fact.master_orders(read_fact_inputs(spark, sf001))
    segment = []
    for date in ("2018-02-01", "2018-08-01"):
        path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/fact"
        m.where(F.col("order_purchase_timestamp") < F.lit(date).cast("timestamp_ntz")).write.parquet(path)
        columns, rows = duckdb_rows(sf001, reference_sql("rfm_segments_by_person"), {"master_orders": path})
        segment.append({r[0]: r[columns.index("customer_segment")] for r in rows})
    before, after = segment
    moves = Counter((before.get(person), now) for person, now in after.items())
    got = jobs.segment_migration(spark, sf001).collect()
    assert {(r["segment_before"], r["segment_after"]): r["persons"] for r in got} == moves
    origin = Counter(before.get(person) for person in after)
    assert all(r["pct_of_before"] == pytest.approx(100 * r["persons"] / origin[r["segment_before"]], abs=0.00501) for r in got)


def _promise_losses(spark, folder):
    rows = jobs.delivery_promise(spark, folder)
    start = dt.datetime(2018, 6, 1)
    past = (read_table(spark, folder, "shop_orders").where((F.col("order_status") == "delivered")
            & (F.greatest("order_purchase_timestamp", "order_delivered_customer_date") < F.lit(start.isoformat(" ")).cast("timestamp_ntz")))
            .select(fact.delivery_days_expr().alias("days")))
    constant = past.agg(F.percentile("days", F.lit(0.9))).first()[0]
    loss = lambda guess: F.avg(F.greatest(0.9 * (F.col("delivery_days") - guess), 0.1 * (guess - F.col("delivery_days"))))
    return rows.agg(F.count("*"), loss(F.col("promised_days")), loss(F.lit(constant)),
                    F.avg((F.col("delivery_days") <= F.col("promised_days")).cast("int")), F.count_if(F.col("promised_days").isNull())).first()


def test_promises_beat_a_constant(spark, sf001):
    n, own, constant, _, unknown = _promise_losses(spark, sf001)
    assert n >= 500 and own < constant and unknown == 0
    n, own, constant, kept, unknown = _promise_losses(spark, sf001.replace("sf0.01", "sf0.1"))
    assert n >= 5000 and own < 0.9 * constant and 0.85 <= kept <= 0.95 and unknown == 0


def test_promises_do_not_know_what_happens_later(spark, sf0001):
    orders, customers = (read_table(spark, sf0001, t) for t in ("shop_orders", "customers"))
    newer = F.col("order_purchase_timestamp") >= F.lit("2018-06-01").cast("timestamp_ntz")
    later = orders.withColumns({c: F.when(newer, F.col(c) + F.expr("INTERVAL 50 DAYS")).otherwise(F.col(c)) for c in (
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")})
    usual, moved = ({r["order_id"]: r["promised_days"] for r in promises.delivery_promise(o, customers).collect()} for o in (orders, later))
    assert usual and usual.items() <= moved.items()
    # Without any history, the date that the order was given is the promise.
    first = promises.delivery_promise(orders, customers, dt.date(2015, 1, 1))
    given = first.join(orders, "order_id").where("promised_date != to_date(order_estimated_delivery_date)")
    assert first.count() > 200 and given.count() == 0


def _plain_sites(places, centers):
    """``places`` maps a prefix to (latitude, longitude, orders)."""
    def km(a, b):
        (p, q, _), (r, s, _) = places[a], places[b]
        p, q, r, s = map(math.radians, (p, q, r, s))
        return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    chosen, total = [], lambda open_: sum(n * min(km(a, c) for c in open_) for a, (_, _, n) in places.items())
    while len(chosen) < min(centers, len(places)):
        totals = {p: total([*chosen, p]) for p in places if p not in chosen}
        chosen.append(min(p for p, t in totals.items() if t < min(totals.values()) + 0.001))
        yield chosen[-1], total(chosen) / sum(n for *_, n in places.values())


def test_sites_are_the_best_one_after_another(spark, sf0001, monkeypatch):
    monkeypatch.setattr(sites, "BLOCK_CELLS", 500)
    tables = [read_table(spark, sf0001, t) for t in ("shop_orders", "customers", "geolocation")]
    places = {r["prefix"]: (r["lat"], r["lng"], r["orders"]) for r in sites.demand_by_prefix(*tables).collect()}
    got = [(r["zip_code_prefix"], r["avg_distance_km"]) for r in sites.fulfillment_center_sites(*tables, centers=4).collect()]
    expected = list(_plain_sites(places, 4))
    assert [p for p, _ in got] == [p for p, _ in expected]
    assert [km for _, km in got] == pytest.approx([km for _, km in expected])


def test_equal_sites_open_by_number_and_no_more_than_there_are(spark):
    day = dt.datetime(2018, 3, 1)
    orders = spark.createDataFrame([(f"o{i}", f"c{i}", "delivered", day, None, None, None, day) for i in range(3)], RAW_SCHEMAS["shop_orders"])
    # Made-up buyers: two at places of the same distance from each other, one in the state that is served already.
    customers = spark.createDataFrame([("c0", "p", 20, "x", "RJ"), ("c1", "p", 10, "x", "RJ"), ("c2", "p", 30, "x", "SP")], RAW_SCHEMAS["customers"])
    points = spark.createDataFrame([(z, float(z), 0.0, "x", "x") for z in (10, 20, 30)], RAW_SCHEMAS["geolocation"])
    rows = sites.fulfillment_center_sites(orders, customers, points).collect()
    assert [(r["opening_order"], r["zip_code_prefix"]) for r in rows] == [(1, 10), (2, 20)] and rows[1]["avg_distance_km"] == 0
    assert sites.fulfillment_center_sites(orders.limit(0), customers, points).count() == 0


def test_totals_of_orders_and_revenue_add_up(spark, sf0001):
    rows = jobs.dashboard_cube(spark, sf0001).collect()
    sums = Counter(), Counter()
    for r in rows:
        for total, column in zip(sums, ("orders", "revenue")):
            total[r["all_months"], r["all_states"], r["all_categories"]] += r[column]
    assert all(len(total) == 8 and len(set(total.values())) == 1 for total in sums)


def test_no_orders_give_no_rows(spark, sf0001):
    t = read_fact_inputs(spark, sf0001)
    none, customers = t["shop_orders"].limit(0), t["customers"]
    m = fact.master_orders_one_per_order(t | {"shop_orders": none})
    for result in (order_backlog_by_day(none, customers), dashboard_cube(m, customers), promises.delivery_promise(none, customers),
                   second_purchase_products(none, t["order_items"], customers), segment_migration(m, customers)):
        assert result.count() == 0
