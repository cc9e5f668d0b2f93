"""Event-time deadline alerts on a stream, kept per key in Spark's state store.

The streaming form of ``container_delay_alerts``, by session windows, and of
``missing_arrival_alerts``, whose starts lie apart from their rows' event time:
a start sets a deadline; an end at or before the deadline clears it; a new
start replaces it. When event time passes a deadline that is still pending,
one alert row is emitted.

For the latter, rows are buffered per key until the watermark passes them and are then
applied in (timestamp, msg_id) order, so the answer does not depend on how
rows were cut into micro-batches. A key has one timer for its earliest buffered
row and one for its pending deadline; the latter is deleted when the end comes.
State per key is one pending deadline plus the rows still inside the watermark
delay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from tidewater.functions import iso_instant
from tidewater.operators.durations import micros_of

ALERT_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("key", StringType()),
        StructField("started", TimestampType()),
        StructField("deadline", TimestampType()),
    ]
)
_PENDING = StructType([StructField("msg_id", LongType()), StructField("start_us", LongType()), StructField("deadline_us", LongType())])
# A row starts a wait at ``start_us``, or at no time if that is negative; it may also end one.
_BUFFER = StructType(
    [StructField("ts_us", LongType()), StructField("msg_id", LongType()), StructField("start_us", LongType()), StructField("ends", BooleanType())]
)


def _ms_after(us: int) -> int:
    """Timer time (ms) that fires only once the watermark is strictly past ``us``."""
    return us // 1000 + 1


class DeadlineProcessor(StatefulProcessor):
    """Per-key state machine: pending deadline + buffered rows, driven by event-time timers."""

    def __init__(self, within_us: int):
        self.within_us = within_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", _PENDING)
        self.buffer = handle.getListState("buffer", _BUFFER)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = []
        for pdf in rows:
            for ts, mid, start, ends in zip(pdf["ts_us"], pdf["msg_id"], pdf["start_us"], pdf["ends"]):
                new.append((int(ts), int(mid), int(start), bool(ends)))
        if new:
            self.handle.registerTimer(_ms_after(min(new)[0]))
            self.buffer.appendList(new)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark_us = timerValues.getCurrentWatermarkInMs() * 1000
        buffered = sorted(self.buffer.get()) if self.buffer.exists() else []
        keep = [row for row in buffered if row[0] >= watermark_us]
        before = pending = self.pending.get() if self.pending.exists() else None
        alerts = []
        for ts, mid, start, ends in buffered[: len(buffered) - len(keep)]:
            if pending and ts > pending[2]:
                alerts.append((pending[0], key[0], pending[1], pending[2]))
                pending = None
            if start >= 0:
                pending = (mid, start, start + self.within_us)
            if ends:
                pending = None
        if pending and pending[2] < watermark_us:
            alerts.append((pending[0], key[0], pending[1], pending[2]))
            pending = None
        if before and before != pending and before[2] >= watermark_us:
            self.handle.deleteTimer(_ms_after(before[2]))
        if pending:
            self.pending.update(pending)
            self.handle.registerTimer(_ms_after(pending[2]))
        else:
            self.pending.clear()
        self.buffer.clear()
        if keep:
            self.buffer.put(keep)
            self.handle.registerTimer(_ms_after(keep[0][0]))
        if not alerts:
            return iter([])
        out = pd.DataFrame(alerts, columns=["msg_id", "key", "start_us", "deadline_us"])
        out["started"] = pd.to_datetime(out["start_us"], unit="us", utc=True)
        out["deadline"] = pd.to_datetime(out["deadline_us"], unit="us", utc=True)
        return iter([out[["msg_id", "key", "started", "deadline"]]])

    def close(self) -> None:
        pass


def _expired(events: DataFrame, key: Column, start: Column, ends: Column, watermark: str, within: str) -> DataFrame:
    """Starts that no end followed in time, from a stream of events; ``start`` is null on rows that start nothing."""
    rows = events.select(
        key.alias("key"),
        "timestamp",
        F.unix_micros("timestamp").alias("ts_us"),
        "msg_id",
        F.coalesce(F.unix_micros(start), F.lit(-1)).alias("start_us"),
        F.coalesce(ends, F.lit(False)).alias("ends"),
    )
    # Rows of other kinds move event time on too. The filter names the event time, or it would be applied before.
    acting = F.when(F.col("timestamp").isNotNull(), (F.col("start_us") >= 0) | F.col("ends"))
    return (
        rows.withWatermark("timestamp", watermark)
        .filter(acting)
        .groupBy("key")
        .transformWithStateInPandas(
            statefulProcessor=DeadlineProcessor(micros_of(within)),
            outputStructType=ALERT_SCHEMA,
            outputMode="Append",
            timeMode="EventTime",
        )
    )


def deadline_alerts_stream(
    events: DataFrame, watermark: str, within: str = "24 hours", start_kind: str = "LOAD", end_kind: str = "DELIVERED"
) -> DataFrame:
    """Streaming deadline alerts per containerId from a stream of container events.

    ``watermark`` is how late a row may arrive and still be applied in order.
    A start or an end clears the deadline before it, so a deadline passes only
    where a container then rests for longer than ``within``. That is where a
    session of its starts and ends closes; it alerts if a start was its last row.
    Copies of a message are harmless: they share its place in the session.
    """
    kinds = F.when(F.col("timestamp").isNotNull(), F.col("eventType").isin(start_kind, end_kind))
    acting = events.select("containerId", "msg_id", "eventType", "timestamp").withWatermark("timestamp", watermark).filter(kinds)
    last = F.max(F.struct("timestamp", "msg_id", "eventType")).alias("last")
    rests = acting.groupBy("containerId", F.session_window("timestamp", within)).agg(last).filter(F.col("last.eventType") == start_kind)
    return rests.select(
        F.col("last.msg_id").alias("load_msg_id"), "containerId", F.col("last.timestamp").alias("load_time"),
        (F.col("last.timestamp") + F.expr(f"INTERVAL {within}")).alias("deadline"),
    )


def missing_arrivals_stream(trucks: DataFrame, watermark: str, within: str = "6 hours") -> DataFrame:
    """Streaming alerts for truck departures that no arrival for the same container follows in time.

    Takes the stream of truck events. A departure counts from the time in its text, as in the batch job.
    """
    key = F.when(F.col("containerId") == "", F.lit("UNK")).otherwise(F.col("containerId"))
    found = _expired(trucks, key, iso_instant("departureTime"), iso_instant("arrivalTime").isNotNull(), watermark, within)
    return found.toDF("departure_msg_id", "containerId", "departure_time", "deadline")
