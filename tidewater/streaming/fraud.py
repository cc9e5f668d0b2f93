"""Per-card fraud scoring on a stream, with state kept only as long as the rules need.

The streaming form of ``plans.payments.fraud_score``. Per card the state holds:

* the rows of the last ``velocity_span`` (for the velocity count);
* the previous row (for impossible travel), dropped by a timer once it is
  older than ``travel_within`` and no newer row came;
* rows not yet applied, buffered until the watermark passes them so that they
  are scored in (timestamp, msg_id) order whatever micro-batch they came in.

A repeated delivery of a message (same timestamp and msg_id as an applied
row) is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidewater.functions.geo import EARTH_RADIUS_KM
from tidewater.operators.durations import micros_of
from tidewater.plans.payments import LOCATION_COORDS

SCORE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("transaction_id", StringType()),
        StructField("card_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("location", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("tx_count", LongType()),
        StructField("score", IntegerType()),
        StructField("status", StringType()),
        StructField("severity", StringType()),
    ]
)
_ROW = StructType(
    [
        StructField("ts_us", LongType()),
        StructField("msg_id", LongType()),
        StructField("transaction_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("location", StringType()),
    ]
)
_SEEN = StructType([StructField("ts_us", LongType()), StructField("msg_id", LongType()), StructField("location", StringType())])


def _km(a: str, b: str) -> float:
    (lat1, lon1), (lat2, lon2) = LOCATION_COORDS[a], LOCATION_COORDS[b]
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


class FraudScoreProcessor(StatefulProcessor):
    """Scores each card's payments in event-time order from bounded per-card state."""

    def __init__(self, amount_over: float, velocity_count: int, span_us: int, within_us: int, travel_km: float):
        self.amount_over, self.velocity_count = amount_over, velocity_count
        self.span_us, self.within_us, self.travel_km = span_us, within_us, travel_km

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", _ROW)
        self.recent = handle.getListState("recent", _SEEN)
        self.prev = handle.getValueState("prev", _SEEN)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = []
        for pdf in rows:
            for r in pdf.itertuples(index=False):
                new.append((int(r.ts_us), int(r.msg_id), _none(r.transaction_id), _none(r.amount), _none(r.location)))
        if new:
            self.handle.registerTimer(min(row[0] for row in new) // 1000 + 1)
            self.buffer.appendList(new)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark_us = timerValues.getCurrentWatermarkInMs() * 1000
        buffered = sorted(self.buffer.get(), key=lambda r: (r[0], r[1])) if self.buffer.exists() else []
        ready = [r for r in buffered if r[0] < watermark_us]
        keep = [r for r in buffered if r[0] >= watermark_us]
        recent = list(self.recent.get()) if self.recent.exists() else []
        prev = self.prev.get() if self.prev.exists() else None
        out = []
        for ts, mid, txn, amount, loc in ready:
            if prev is not None and (ts, mid) <= (prev[0], prev[1]):
                continue
            recent = [r for r in recent if r[0] >= ts - self.span_us]
            tx_count = len(recent) + 1
            travel = (
                prev is not None
                and loc in LOCATION_COORDS
                and prev[2] in LOCATION_COORDS
                and loc != prev[2]
                and ts - prev[0] <= self.within_us
                and _km(prev[2], loc) > self.travel_km
            )
            score = (40 if amount is not None and amount > self.amount_over else 0) + (30 if tx_count >= self.velocity_count else 0)
            score += 50 if travel else 0
            out.append((mid, txn, key[0], amount, loc, ts, tx_count, score, "FRAUD" if score >= 40 else "LEGIT", "HIGH" if score >= 70 else "NONE"))
            recent.append((ts, mid, loc))
            prev = (ts, mid, loc)
        if prev is not None and prev[0] + max(self.within_us, self.span_us) < watermark_us and not keep:
            self.prev.clear()
            self.recent.clear()
        else:
            if prev is not None:
                self.prev.update(prev)
                self.handle.registerTimer((prev[0] + max(self.within_us, self.span_us)) // 1000 + 1)
            self.recent.clear()
            if recent:
                self.recent.put(recent)
        self.buffer.clear()
        if keep:
            self.buffer.put(keep)
            self.handle.registerTimer(keep[0][0] // 1000 + 1)
        if not out:
            return iter([])
        pdf = pd.DataFrame(out, columns=["msg_id", "transaction_id", "card_id", "amount", "location", "ts_us", "tx_count", "score", "status", "severity"])
        pdf["timestamp"] = pd.to_datetime(pdf["ts_us"], unit="us", utc=True)
        return iter([pdf[[f.name for f in SCORE_SCHEMA.fields]]])

    def close(self) -> None:
        pass


def fraud_score_stream(
    payments: DataFrame,
    watermark: str,
    amount_over: float = 200.0,
    velocity_count: int = 3,
    velocity_span: str = "10 seconds",
    travel_within: str = "120 seconds",
    travel_km: float = 500.0,
) -> DataFrame:
    """Streaming fraud scores per card (append mode); ``watermark`` bounds how late a payment may arrive."""
    rows = payments.select(
        "card_id", "timestamp", F.unix_micros("timestamp").alias("ts_us"), "msg_id", "transaction_id", "amount", "location"
    )
    processor = FraudScoreProcessor(amount_over, velocity_count, micros_of(velocity_span), micros_of(travel_within), travel_km)
    return (
        rows.withWatermark("timestamp", watermark)
        .drop("timestamp")
        .groupBy("card_id")
        .transformWithStateInPandas(statefulProcessor=processor, outputStructType=SCORE_SCHEMA, outputMode="Append", timeMode="EventTime")
    )
