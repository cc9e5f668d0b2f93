"""Vectors as whole numbers, many of them packed into one row."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def usable_vectors(table: DataFrame, width: int | None = None) -> DataFrame:
    """The rows (vec_id, embedding) of ``table`` whose vector is not null and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select("vec_id", "embedding").where(F.coalesce(finite, F.lit(False)))
    return rows if width is None else rows.where(F.size("embedding") == width)


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component.

    Numbers so large that a product or squared distance of two vectors would not fit 64 bits are moved to the
    largest that does.
    """
    largest = math.isqrt(2**61 // max(1, vectors.shape[1])) // 2
    return np.clip(np.floor(scale * vectors.astype(np.float64)), -largest, largest).astype(np.int64)


def packed(batch: pd.DataFrame, scale: int, size: int = BLOCK_ROWS) -> Iterator[dict]:
    """Blocks (width, ids, points) of up to ``size`` vectors of one length from rows (vec_id, embedding)."""
    widths = batch["embedding"].map(len).to_numpy()
    for width in np.unique(widths):
        rows = batch[widths == width]
        for begin in range(0, len(rows), size):
            part = rows.iloc[begin : begin + size]
            points = whole_numbers(np.stack(part["embedding"].to_numpy()).reshape(len(part), width), scale)
            yield {"width": int(width), "ids": part["vec_id"].to_numpy(), "points": points.tobytes()}


def points_of(data: bytes, count: int) -> np.ndarray:
    """The vectors of a block, one a row."""
    return np.frombuffer(data, dtype=np.int64).reshape(count, -1) if data else np.empty((count, 0), dtype=np.int64)
