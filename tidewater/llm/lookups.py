"""Joins of large rows with a table that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

BROADCAST_BYTES = 32_000_000


def with_lookup(rows: DataFrame, table: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Joins ``rows`` with ``table``, which is written first and measured.

    Up to 32 MB it is broadcast, so that ``rows``, which may hold whole texts, need not move. A larger one is joined
    by a shuffle, in which Spark splits hot keys.
    """
    table = cut_lineage(table)
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return rows.join(F.broadcast(table) if size <= BROADCAST_BYTES else table, on, how)
