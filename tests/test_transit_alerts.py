"""Alerts that are raised as time runs out, also across a restart."""

from __future__ import annotations

import datetime as dt

import pytest

from basketflow.streaming import transit_alerts
from basketflow.streaming.transit_alerts import start_transit_alerts

START = dt.datetime(2018, 3, 1)
SCHEMA = "order_id string, customer_id string, event string, event_time timestamp_ntz"


def day(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


# Made-up orders: shipped and delivered, in days from the start.
ORDERS = {"late": (0, 25), "never": (1, None), "last_second": (0, 20), "just_late": (0, 20 + 1 / 86400), "quick": (2, 5),
          "backwards": (9, 3), "unshipped": (None, 4), "due_at_the_end": (10, None), "not_due": (10 + 1 / 86400, None)}
ALERTED = {"late", "never", "just_late", "due_at_the_end"}


def rows_in_order() -> list[tuple]:
    rows = [(order, f"c-{order}", event, day(t)) for order, times in ORDERS.items()
            for event, t in zip(("shipped", "delivered"), times) if t is not None]
    return sorted([*rows, ("other", "c", "returned", day(30)), (None, None, None, day(30) + dt.timedelta(seconds=2))],
                  key=lambda r: r[3])


@pytest.mark.parametrize("cuts", [(), (6,), (1, 3, 4, 5, 9, 11, 13)])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, tmp_path, cuts):
    rows = rows_in_order()
    for i, (a, b) in enumerate(zip((0, *cuts), (*cuts, len(rows)))):
        spark.createDataFrame(rows[a:b], SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        events = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))
        # Each run ends and the next one goes on from the checkpoint.
        start_transit_alerts(events, str(tmp_path / "alerts"), str(tmp_path / "checkpoint")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "alerts")).collect()
    assert sorted(map(tuple, got)) == sorted(
        (o, f"c-{o}", day(ORDERS[o][0]), day(ORDERS[o][0] + 20)) for o in ALERTED)


def test_orders_share_states(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(transit_alerts, "BUCKETS", 3)
    # Made-up orders, shipped on day 0; every second one arrives in time.
    rows = [(f"o{i}", None, "shipped", day(0)) for i in range(500)]
    rows += [(f"o{i}", None, "delivered", day(7)) for i in range(0, 500, 2)] + [(None, None, None, day(21))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "in"))
    events = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))
    query = start_transit_alerts(events, str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    got = [r["order_id"] for r in spark.read.parquet(str(tmp_path / "alerts")).collect()]
    assert sorted(got) == sorted(f"o{i}" for i in range(1, 500, 2))
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) <= 3
