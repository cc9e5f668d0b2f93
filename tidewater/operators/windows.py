"""Event-time window aggregation: tumbling, sliding and global gap sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.durations import micros_of


def windowed_agg(
    df: DataFrame,
    ts: str,
    size: str,
    keys: list = (),
    aggs: list[Column] = (),
    slide: str | None = None,
) -> DataFrame:
    """Group rows by epoch-aligned ``[start, end)`` windows of ``ts`` and ``keys``.

    Tumbling when ``slide`` is None, sliding (each row in ``size / slide``
    windows) otherwise. Works on streams too once a watermark is set on ``ts``.
    Output: keys, ``window_start``, ``window_end``, aggregates. Partial
    aggregation runs before the shuffle, so a hot key costs one row per map task.
    """
    win = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    g = df.groupBy(win.alias("__w"), *keys).agg(*aggs)
    rest = [c for c in g.columns if c != "__w"]
    key_cols, agg_cols = rest[: len(keys)], rest[len(keys):]
    return g.select(
        *key_cols,
        F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        *agg_cols,
    )


def global_sessions(df: DataFrame, ts: str, gap: str) -> DataFrame:
    """Assign every row a session across the whole table: a new session starts
    where the gap to the previous timestamp exceeds ``gap`` (a gap of exactly
    ``gap`` joins).

    Adds ``session_start`` (first timestamp) and ``session_end`` (last
    timestamp + gap). No key is involved, so a keyed ``session_window`` does
    not apply. Rows are summarised per gap-wide time slot instead: inside one
    slot all timestamps are less than ``gap`` apart, so a slot never splits.
    Only that summary (one row per active slot, bounded by time span / gap and
    not by data volume) is put in one global order; rows join back by slot.
    """
    g = micros_of(gap)
    us = F.unix_micros(F.col(ts))
    slots = (
        df.select(F.floor(us / F.lit(g)).alias("__slot"), us.alias("__us"))
        .groupBy("__slot")
        .agg(F.min("__us").alias("__lo"), F.max("__us").alias("__hi"))
    )
    slot_map = slot_sessions(slots, gap)
    return df.withColumn("__slot", F.floor(us / F.lit(g))).join(slot_map, "__slot").drop("__slot")


def slot_sessions(slots: DataFrame, gap: str) -> DataFrame:
    """(__slot, session_start, session_end) from the first and last instant, __lo and __hi in microseconds, of every
    active ``gap``-wide slot."""
    g = micros_of(gap)
    w = Window.orderBy("__slot")
    prev_hi = F.lag("__hi").over(w)
    starts = slots.withColumn(
        "__new", F.when(prev_hi.isNull() | (F.col("__lo") - prev_hi > F.lit(g)), 1).otherwise(0)
    ).withColumn("__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    bounds = starts.groupBy("__sid").agg(F.min("__lo").alias("__s_lo"), F.max("__hi").alias("__s_hi"))
    return starts.join(bounds, "__sid").select(
        "__slot",
        F.timestamp_micros(F.col("__s_lo")).alias("session_start"),
        F.timestamp_micros(F.col("__s_hi") + F.lit(g)).alias("session_end"),
    )


def merged_sessions(parts: DataFrame, start: str, end: str) -> DataFrame:
    """(start, end, session_start, session_end) for sessions found in parts of a table: those that meet are one.

    ``end`` lies a gap after a part's last timestamp. Only the distinct spans, bounded by the time that they cover and
    not by data volume, are put in one global order.
    """
    w = Window.orderBy(start, end)
    spans = parts.select(start, end).distinct().withColumn("__reached", F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.when(F.col(start) <= F.col("__reached"), 0).otherwise(1)
    spans = spans.withColumn("__sid", F.sum(opens).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    bounds = spans.groupBy("__sid").agg(F.min(start).alias("session_start"), F.max(end).alias("session_end"))
    return spans.join(bounds, "__sid").select(start, end, "session_start", "session_end")
