"""Joins: time-band joins and as-of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.durations import micros_of
from tidewater.operators.scan import Scan, keyed_scan

def interval_join(
    left: DataFrame,
    right: DataFrame,
    key_l: str,
    key_r: str,
    ts_l: str,
    ts_r: str,
    before: str,
    after: str,
) -> DataFrame:
    """Inner equi-join on the key where ``ts_l - before <= ts_r <= ts_l + after``.

    Both sides are cut into time slots of width ``before + after``; a left row
    is matched against the right rows of the few slots its band touches, so a
    hot key never compares all of its rows pairwise. Both sides are shuffled:
    Spark may take a large table of decoded messages for a small one, and would
    then collect it on the driver to broadcast it.
    """
    b, a = micros_of(before), micros_of(after)
    width = max(b + a, 1)
    lus, rus = F.unix_micros(F.col(ts_l)), F.unix_micros(F.col(ts_r))
    l2 = left.withColumn(
        "__slot", F.explode(F.sequence(F.floor((lus - F.lit(b)) / F.lit(width)), F.floor((lus + F.lit(a)) / F.lit(width))))
    )
    r2 = right.withColumn("__slot_r", F.floor(rus / F.lit(width)))
    cond = (
        (l2[key_l] == r2[key_r])
        & (l2["__slot"] == r2["__slot_r"])
        & (F.unix_micros(r2[ts_r]) >= F.unix_micros(l2[ts_l]) - F.lit(b))
        & (F.unix_micros(r2[ts_r]) <= F.unix_micros(l2[ts_l]) + F.lit(a))
    )
    return l2.join(r2.hint("merge"), cond, "inner").drop("__slot", "__slot_r")


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    attrs: list[str],
    bucket: str = "1 hour",
    distinct_on: str | None = None,
) -> DataFrame:
    """For each fact, the newest version of the same key with ``version.ts <= fact.ts``
    (ties by greater ``tiebreak``); a version at the fact's own time applies.

    Adds ``version`` (a struct of ``ts``, ``tiebreak`` and ``attrs``; null when
    there is none). The whole version travels as one struct, so attributes are
    never filled from older versions. Facts and versions are unioned and one
    skew-safe running ``max`` over the key's timeline carries the latest version
    forward; versions sort before facts at the same instant.

    ``distinct_on`` names a message-id column present in both inputs: repeated
    deliveries are then dropped inside the scan's partitioning rather than by
    a separate shuffle of each input.
    """
    fact_cols = facts.columns
    f = facts.select(
        *[F.col(c) for c in fact_cols],
        F.col(ts).alias("__ts"),
        F.lit(1).alias("__kind"),
        F.col(key).alias("__key"),
        F.lit(None).cast("struct<" + _struct_ddl(versions, ts, tiebreak, attrs) + ">").alias("__ver"),
        (F.col(distinct_on) if distinct_on else F.lit(None)).cast("bigint").alias("__mid"),
    )
    v = versions.select(
        *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols],
        F.col(ts).alias("__ts"),
        F.lit(0).alias("__kind"),
        F.col(key).alias("__key"),
        F.struct(F.col(ts).alias("ts"), F.col(tiebreak).alias("tiebreak"), *[F.col(a) for a in attrs]).alias("__ver"),
        (F.col(distinct_on) if distinct_on else F.lit(None)).cast("bigint").alias("__mid"),
    )
    # Versions without a key can never apply; facts without a key stay and find no version.
    u = f.unionByName(v.filter(F.col("__key").isNotNull()))
    scanned = keyed_scan(
        u,
        ["__key"],
        "__ts",
        ["__ts", "__kind", F.col("__ver.tiebreak")],
        [Scan("version", "max", F.col("__ver"))],
        bucket=bucket,
        distinct_on=["__kind", "__mid"] if distinct_on else None,
    )
    return scanned.filter(F.col("__kind") == 1).select(*fact_cols, "version")


def _struct_ddl(versions: DataFrame, ts: str, tiebreak: str, attrs: list[str]) -> str:
    s = versions.schema
    parts = [f"ts: {s[ts].dataType.simpleString()}", f"tiebreak: {s[tiebreak].dataType.simpleString()}"]
    parts += [f"`{a}`: {s[a].dataType.simpleString()}" for a in attrs]
    return ", ".join(parts)
