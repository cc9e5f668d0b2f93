"""Partitions for rules that look back a bounded time from each event.

Velocity counts, "previous event within 120 s" and similar rules only need the
rows of the last ``horizon`` before an event. Each key is split into time
buckets; every row is placed in its own bucket and, as context, in the later
buckets whose start lies within ``horizon`` after it. Window functions over
``partitionBy(key, bucket)`` then see all rows a rule needs, and a hot key is
spread over many tasks. Only rows with ``HOME`` true are results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.durations import micros_of

BUCKET = "__bucket"
HOME = "__home"


def with_lookback(df: DataFrame, ts: str, horizon, bucket: str = "1 hour") -> DataFrame:
    """Add ``__bucket`` (exploded with context copies) and ``__home``.

    Copies are made for the rows in the last ``horizon`` of a bucket, so the
    extra volume is about ``horizon / bucket``.
    """
    width = micros_of(bucket)
    h = micros_of(horizon)
    us = F.unix_micros(F.col(ts))
    home = F.floor(us / F.lit(width))
    last = F.floor((us + F.lit(h)) / F.lit(width))
    return (
        df.withColumn("__home_bucket", home)
        .withColumn(BUCKET, F.explode(F.sequence(home, last)))
        .withColumn(HOME, F.col(BUCKET) == F.col("__home_bucket"))
        .drop("__home_bucket")
    )


def distinct_in_partitions(df: DataFrame, part: list[str]) -> DataFrame:
    """Drop message copies per ``(*part, msg_id)``.

    Copies of a message share every column, so keying the de-duplication on
    the later window's partition columns as well as ``msg_id`` changes
    nothing in the result; partial aggregation collapses the copies inside
    each map task before the shuffle, so a message delivered many times
    costs one row per task.
    """
    return df.dropDuplicates([*part, "msg_id"])
