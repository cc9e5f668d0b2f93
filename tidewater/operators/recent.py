"""The last ``n`` values of a key's timeline at every row, split by time buckets for hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.durations import micros_of

BUCKET = "__bucket"


def _last(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def keyed_last_n(df: DataFrame, keys: list[str], ts: str, order: list, value: Column, n: int, name: str, bucket: str = "1 day") -> DataFrame:
    """Add ``name``: the values of the key's last ``n`` rows up to and including each row, oldest first.

    Inside a (key, bucket) partition a bounded ``rowsBetween(1 - n, 0)`` frame
    gives the local tail. The tail of each bucket is taken from its last row (a
    bounded ``max_by``), and the tails of the ``n`` previous active buckets are
    joined back to fill the first rows of a bucket. Nothing unbounded is collected.
    """
    width = micros_of(bucket)
    d = df.withColumn(BUCKET, F.floor(F.unix_micros(F.col(ts)) / F.lit(width)))
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    d = d.withColumn("__local", F.collect_list(value).over(w.rowsBetween(1 - n, 0)))
    tails = d.groupBy(*part).agg(F.max_by("__local", F.struct(*order)).alias("__tail"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)
    prev = tails.select(
        *[F.col(k).alias(f"__p_{k}") for k in part],
        _last(F.flatten(F.collect_list("__tail").over(wb.rowsBetween(-n, -1))), n).alias("__prev"),
    )
    cond = [d[k].eqNullSafe(prev[f"__p_{k}"]) for k in part]
    out = d.join(prev, cond, "left")
    merged = F.concat(F.coalesce(F.col("__prev"), F.array().cast(out.schema["__local"].dataType)), F.col("__local"))
    return out.withColumn(name, _last(merged, n)).drop(*[f"__p_{k}" for k in part], "__prev", "__local", BUCKET)
