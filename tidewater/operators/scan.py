"""Skew-safe running aggregates over a key's events in time order.

A running aggregate over ``Window.partitionBy(key).orderBy(ts)`` sends a whole
key to one task. When one key holds a large share of the rows (a mega-vessel,
a shared corporate card, a single global order) that task becomes the job. The
scan here splits each key into time buckets:

1. rows are hash-partitioned on ``(key, bucket)`` and the running aggregate is
   computed inside each bucket;
2. per-bucket totals (one row per key and bucket) are combined over the
   buckets of a key with a second, small window;
3. the offsets are joined back on ``(key, bucket)``. The big side is already
   partitioned on that key, so only the small offsets table moves.

The per-bucket totals are a second, column-pruned pass over the input with
map-side partial aggregation: one row per key and bucket per task is shuffled.
Copies of a message do not change a ``max`` or ``min``, so only scans with a
``sum`` remove them in that pass too.

This works for any associative aggregate; ``sum``, ``max`` and ``min`` are
offered. "Last value of x among flagged rows" is a ``max`` of
``struct(ts, tiebreak, x)`` restricted to the flagged rows, so lag/lead-like
state (pending starts, previous versions, next events) is expressed the same way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.durations import micros_of

BUCKET = "__bucket"


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    name: output column. func: ``sum``, ``max`` or ``min``. expr: the value
    (null values are skipped). following: aggregate the rows after the current
    one instead of before it. inclusive: include the current row.
    """

    name: str
    func: str
    expr: Column
    following: bool = False
    inclusive: bool = True


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(func: str, local: Column, offset: Column) -> Column:
    if func == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(offset, F.lit(0))
    if func == "max":
        return F.greatest(local, offset)
    return F.least(local, offset)


def keyed_scan(
    df: DataFrame,
    keys: list[str],
    ts: str,
    order: list,
    scans: list[Scan],
    bucket: str | int = "1 hour",
    distinct_on: list[str] | None = None,
) -> DataFrame:
    """Add one column per ``Scan``: the aggregate over the key's rows before/after each row.

    ``order`` is the full row order within a key and must start with ``ts``
    (for example ``["timestamp", "msg_id"]``). ``keys`` may be empty for one
    global order. ``bucket`` bounds the rows one task sees for a hot key.
    ``distinct_on`` (for example ``["msg_id"]``) drops repeated deliveries of a
    message. Copies are equal rows, so they share key and bucket; the
    de-duplication is a ``dropDuplicates`` on ``(key, bucket, msg_id)`` whose
    partial aggregation collapses copies inside each map task before any
    shuffle, so even a message delivered a huge number of times never lands
    whole in one task.
    """
    width = micros_of(bucket)
    d = df.withColumn(BUCKET, F.floor(F.unix_micros(F.col(ts)) / F.lit(width)))
    part = [*keys, BUCKET]
    delivered = d
    if distinct_on:
        d = d.dropDuplicates([*part, *distinct_on])
    w = Window.partitionBy(*part).orderBy(*order)
    for s in scans:
        if s.following:
            frame = w.rowsBetween(0 if s.inclusive else 1, Window.unboundedFollowing)
        else:
            frame = w.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        d = d.withColumn(f"__l_{s.name}", _AGG[s.func](s.expr).over(frame))

    counted = d if any(s.func == "sum" for s in scans) else delivered
    totals = counted.groupBy(*part).agg(*[_AGG[s.func](s.expr).alias(f"__t_{s.name}") for s in scans])
    wb = Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)
    offsets = totals.select(
        *[F.col(k).alias(f"__o_{k}") for k in part],
        *[
            _AGG[s.func](F.col(f"__t_{s.name}"))
            .over(
                wb.rowsBetween(1, Window.unboundedFollowing)
                if s.following
                else wb.rowsBetween(Window.unboundedPreceding, -1)
            )
            .alias(f"__o_{s.name}")
            for s in scans
        ],
    )
    cond = [d[k].eqNullSafe(offsets[f"__o_{k}"]) for k in part]
    out = d.join(offsets, cond, "left")
    for s in scans:
        out = out.withColumn(s.name, _combine(s.func, F.col(f"__l_{s.name}"), F.col(f"__o_{s.name}")))
    drop = [f"__o_{k}" for k in part] + [f"__{p}_{s.name}" for s in scans for p in ("l", "o")]
    return out.drop(*drop, BUCKET)


def bucket_for(df: DataFrame, ts: str, rows: int = 1_000_000, widest: str = "1 minute") -> int:
    """A ``bucket`` for scans in one order over all keys: ``widest``, cut so that its busiest one has some ``rows`` rows.

    Counts the rows of every ``widest`` bucket first, reading ``ts`` only.
    """
    width = micros_of(widest)
    counts = df.groupBy(F.floor(F.unix_micros(ts) / F.lit(width))).count()
    busiest = counts.agg(F.max("count")).first()[0] or 0
    return max(1, width // max(1, math.ceil(busiest / rows)))


def last_where(cond: Column, *fields: Column) -> Column:
    """Value for a ``max`` scan: the struct of ``fields`` on rows where ``cond`` holds, else null.

    The first fields must be the row order (for example timestamp and msg_id), so
    that the max is the latest such row.
    """
    return F.when(cond, F.struct(*fields))
