"""Small helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_of_or_latest(df: DataFrame, ts: str, as_of) -> DataFrame:
    """A one-row DataFrame ``(__as_of)``: the given instant, or the greatest ``ts`` of ``df``."""
    if as_of is not None:
        return df.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("__as_of"))
    return df.agg(F.max(ts).alias("__as_of"))


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row (a broadcast of exactly one row)."""
    return df.crossJoin(F.broadcast(one_row))


def micros_between(start, end) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.unix_micros(e) - F.unix_micros(s)


def hours_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def minutes_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(60_000_000.0)


def seconds_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(1_000_000.0)
