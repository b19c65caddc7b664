"""What the streams leave behind: the stored fact table and the month totals."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from basketflow.schema import RAW_SCHEMAS
from basketflow.streaming import monthly_revenue

DAY = dt.datetime(2018, 3, 1)


def _statuses(df):
    return sorted((r.order_id, r.order_status) for r in df.collect())


def test_month_changes_count_delivered_orders_once_and_all_their_items(spark):
    orders = [("a", "c", "delivered", DAY, None, None, None, DAY)] * 2 + [
        ("b", "c", "shipped", DAY, None, None, None, DAY), ("c", "c", "delivered", DAY, None, None, None, DAY)]
    items = [("a", 1, "p", "s", DAY, Decimal("2.00"), None), ("a", 2, "p", "s", DAY, Decimal("3.00"), Decimal("0.50")),
             ("b", 1, "p", "s", DAY, Decimal("9.00"), None), ("none", 1, "p", "s", DAY, Decimal("9.00"), None)]
    changes = monthly_revenue.month_changes(spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"]),
                                            spark.createDataFrame(items, RAW_SCHEMAS["order_items"]))
    totals = changes.groupBy("year", "month").sum("total_orders", "total_revenue").collect()
    assert [tuple(r) for r in totals] == [(2018, 3, 2, Decimal("5.50"))]


def test_month_totals_keep_one_state_per_order(spark, tmp_path):
    # Made-up batches: items before, with and after their order, a repeated order, and one that is delivered later.
    order = lambda o, status: (o, "c", status, DAY, None, None, None, DAY)
    item = lambda o, n, price: (o, n, "p", "s", DAY, Decimal(price), Decimal("0.50") if n == 1 else None)
    batches = [([order("a", "delivered"), order("b", "shipped")], [item("a", 1, "1.00"), item("b", 1, "2.00"), item("c", 1, "4.00")]),
               ([order("c", "delivered"), order("a", "delivered")], [item("a", 2, "8.00"), item("c", 2, "16.00")]),
               ([order("b", "delivered"), order("d", "delivered")], [item("c", 3, "32.00"), item("none", 1, "64.00")])]
    folders, seen, states = {t: str(tmp_path / t) for t in ("shop_orders", "order_items")}, [], []
    for rows in batches:
        for (table, folder), part in zip(folders.items(), rows):
            spark.createDataFrame(part, RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)
        streams = [spark.readStream.schema(RAW_SCHEMAS[t]).parquet(f) for t, f in folders.items()]
        # Each run goes on from the checkpoint of the one before.
        query = monthly_revenue.start_monthly_revenue_stream(*streams, str(tmp_path / "totals"), str(tmp_path / "checkpoint"))
        query.awaitTermination()
        seen += [tuple(r) for r in monthly_revenue.monthly_totals(spark, str(tmp_path / "totals")).collect()]
        states.append(sum(s.numRowsTotal for s in query.recentProgress[-1].stateOperators))
    assert seen == [(2018, 3, n, Decimal(revenue)) for n, revenue in ((1, "1.50"), (2, "30.00"), (4, "64.50"))]
    assert states == [3, 3, 5]
