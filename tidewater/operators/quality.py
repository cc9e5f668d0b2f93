"""Routing of tagged rows to separate outputs (side outputs, dead letters)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, tag: str, values=(True, False)) -> dict:
    """Split ``df`` by the value of column ``tag``: ``{value: rows with that tag}`` for the given ``values``.

    Each branch is a filter over the same plan; when several branches are
    written from one micro-batch, persist the batch first (see
    ``tidewater.streaming.sinks.fan_out``).
    """
    return {v: df.filter(F.col(tag).eqNullSafe(F.lit(v))) for v in values}
