"""Splitting the comparisons inside large groups over several tasks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 2048


def in_tiles(rows: DataFrame, sizes: DataFrame, spread: Column) -> DataFrame:
    """Copies of ``rows`` (group, ...) for every tile in which they are compared.

    A group of more than TILE_ROWS rows, by ``sizes`` (group, size, ...), is dealt into parts by the hash ``spread``.
    A tile holds the rows of two parts, or of one; each pair of rows meets in exactly one tile. Group by
    ``group``, ``tile_from`` and ``tile_to``.
    """
    parts = sizes.select("group", F.ceil(F.col("size") / TILE_ROWS).cast("int").alias("parts"))
    return (
        rows.join(parts, "group")
        .withColumn("part", F.pmod(spread, F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"tile_from": F.least("part", "other"), "tile_to": F.greatest("part", "other")})
        .drop("parts", "other")
    )


def sides(tile: pd.DataFrame) -> tuple[int, int]:
    """(end of the left side, start of the right side) of a tile's rows, sorted by ``part``.

    Compare the left side's rows with later ones of the right side. In a tile of one part both are the same rows.
    """
    first, last = tile["tile_from"].iloc[0], tile["tile_to"].iloc[0]
    if first == last:
        return len(tile), 0
    border = int((tile["part"] == first).sum())
    return border, border
