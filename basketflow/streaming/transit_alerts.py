"""Alerts for parcels that are in transit for too long, raised as time runs out.

Per order, Spark keeps when it was shipped and delivered until nothing more can happen
to it. Orders are kept in buckets, each with a timer at the time its next parcel is due. A
delivery in time takes the parcel off; when the events as a whole have moved on past the
timer, the alert goes out though that order had no further event.

Time is that of the events. Where these can pause, add *clock rows*: rows with a
time and no order, which only tell how late it is.

Timers and what was written are part of one checkpoint, so a restart neither loses
nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SHIPPED, DELIVERED = "shipped", "delivered"
DAYS = 20
_DAY = 86_400_000_000
# A time that is not known yet.
_NEVER = 2 ** 62
# Orders share states and timers in this many buckets, so that a batch costs a few calls however many orders it has.
# A checkpoint belongs to one number of buckets.
BUCKETS = 256
_STATE = "order_id array<string>, customer_id array<string>, shipped array<long>, delivered array<long>, alerted array<boolean>"
_ALERT = "order_id string, customer_id string, shipped long"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _follow(days: int):
    """Keeps the times of one bucket's orders and raises their alerts. All times are microseconds."""
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Per order: customer, shipped, delivered, alerted.
        orders = {order: known for order, *known in zip(*state.get)} if state.exists else {}
        if not state.hasTimedOut:
            for rows in batches:
                for order, customer, event, at in zip(*[rows[c].tolist() for c in ("order_id", "customer_id", "event", "at")]):
                    known = orders.setdefault(order, [None, _NEVER, _NEVER, False])
                    known[0] = known[0] or customer or None
                    time = 1 if event == SHIPPED else 2
                    known[time] = min(known[time], at)
        now = state.getCurrentWatermarkMs()
        kept, timers, alerts = [], [], []
        for order, (customer, shipped, delivered, alerted) in orders.items():
            due = shipped + days * _DAY if shipped < _NEVER else _NEVER
            in_time = shipped < _NEVER and delivered <= due
            if shipped < _NEVER and not in_time and not alerted:
                # Timers count whole milliseconds and go off once the watermark has passed them.
                alerted = due // 1000 < now
                if alerted:
                    alerts.append((order, customer, shipped))
                else:
                    timers.append(due // 1000)
            # Of other orders, nothing that can still happen matters.
            if not in_time and not (alerted and delivered < _NEVER):
                kept.append((order, customer, shipped, delivered, alerted))
        if kept:
            state.update(tuple(map(list, zip(*kept))))
            if timers:
                state.setTimeoutTimestamp(max(min(timers), now + 1))
        elif state.exists:
            state.remove()
        # The state has to be settled before the first row goes out.
        if alerts:
            yield pd.DataFrame(alerts, columns=["order_id", "customer_id", "shipped"])
    return follow


def transit_alerts(events: DataFrame, days: int = DAYS, lateness: str = "1 second") -> DataFrame:
    """A stream of alerts from a stream of events: one per order that was shipped
    ``days`` x 24 hours ago and not delivered by then.

    ``events`` has ``order_id``, ``customer_id``, ``event`` ("shipped" or "delivered";
    others are ignored) and ``event_time`` without a time zone. An alert waits until
    events are ``lateness`` past its time, and events may come that much out
    of order; later ones are dropped. Of repeated events the earliest counts. A delivery
    dated before the shipping is a delivery; one after the alert doesn't take it back.
    """
    at = F.timestamp_diff("MICROSECOND", _epoch(), F.col("event_time"))
    timed = events.select("order_id", "customer_id", "event", at.alias("at"), F.timestamp_micros(at).alias("clock"))
    # Clock rows go only after they moved the watermark on: a filter that reads the clock stays behind it.
    of_order = F.col("order_id").isNotNull() & F.col("event").isin(SHIPPED, DELIVERED)
    timed = timed.withWatermark("clock", lateness).where(F.when(F.col("clock").isNotNull(), of_order))
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS))
    found = timed.withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        _follow(days), _ALERT, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    shipped_at = F.timestamp_add("MICROSECOND", F.col("shipped"), _epoch())
    return found.select("order_id", "customer_id", shipped_at.alias("shipped_at"),
                        F.timestamp_add("HOUR", F.lit(24 * days), shipped_at).alias("alert_at"))


def start_transit_alerts(events: DataFrame, path: str, checkpoint: str, days: int = DAYS, lateness: str = "1 second",
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream; alerts are appended to Parquet files in ``path``, each exactly once."""
    writer = (transit_alerts(events, days, lateness).writeStream.format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def raised_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts in ``path`` so far."""
    return spark.read.schema("order_id string, customer_id string, shipped_at timestamp_ntz, alert_at timestamp_ntz").parquet(path)
