"""Exact search for the highest inner products, by histograms of all scores."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.lookups import with_lookup
from tidewater.llm.vector_blocks import packed, points_of, usable_vectors
from tidewater.session import cut_lineage

QUERY_ROWS = 1024
BINS = 1024
NO_SCORE = -(2**62)
QUERY = ["block", "query_width", "place"]  # where a query stands


def scores(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Inner product of every query with every point; NO_SCORE where both have the same id."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(points).max(initial=0)) * points.shape[1]
    if largest < 2**53:  # then doubles hold every sum exactly, and multiply much faster
        found = (queries.astype(np.float64) @ points.T.astype(np.float64)).astype(np.int64)
    else:
        found = queries @ points.T
    own = np.flatnonzero(np.isin(ids, query_ids))
    found[:, own] = np.where(query_ids[:, None] == ids[own], NO_SCORE, found[:, own])
    return found


def counts_by_bin(found: np.ndarray, low: np.ndarray, wanted: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, bin, count) of the scores in the BINS steps from ``low`` up.

    Bins that have ``wanted`` scores above them in this block alone cannot hold the last one wanted; they are left out. ``step`` is a power of two.
    """
    bins = (found - low[:, None]) >> (step.bit_length() - 1)
    inside = (bins >= 0) & (bins < BINS)
    flat = (bins + np.arange(len(found))[:, None] * BINS)[inside]
    counts = np.bincount(flat, minlength=len(found) * BINS).reshape(-1, BINS)
    above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
    query, place = np.nonzero((counts > 0) & (above < wanted[:, None]))
    return query, place, counts[query, place]


def best_scores(found: np.ndarray, ids: np.ndarray, low: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, point) of each query's ``k`` highest scores from ``low`` up, equal ones by smaller id."""
    query, point = np.nonzero((found >= low[:, None]) & (found != NO_SCORE))
    order = np.lexsort((ids[point], -found[query, point], query))
    query, point = query[order], point[order]
    first = np.searchsorted(query, np.arange(len(found)))
    kept = np.arange(len(query)) - first[query] < k
    return query[kept], point[kept]


def _packed_queries(queries: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Queries as rows (block, query_width, query_ids, queries), and the number of blocks, of about 1024 queries each."""
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    schema = "block int, query_width int, query_ids array<long>, queries binary"

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        found = [(rows["block"].iloc[0], *block.values()) for block in packed(rows, scale, len(rows))]
        return pd.DataFrame(found, columns=["block", "query_width", "query_ids", "queries"])

    dealt = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return cut_lineage(dealt.groupBy("block").applyInPandas(pack, schema)), blocks


def top_scores(table: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row of ``table`` (vec_id long, embedding).

    Components count as floor(scale * x). Returns query_id, rank (from 1), vec_id and score; equal scores go by
    smaller vec_id. A query's own row is no candidate. A query with fewer candidates gets them all.

    Blocks of queries meet blocks of rows, and every score is computed, but none is kept: tasks count scores in bins
    and Spark adds the counts up, which shows the bin that holds each query's k-th score. That bin is split into finer
    ones until it is one score wide. A last pass then keeps only scores from there up.

    Vectors that are null or hold a null or non-finite number take no part; vectors meet others of their own length
    only. A query id that repeats is asked once, with the smallest of its vectors; other rows that repeat each count.
    Components beyond what 64-bit scores allow are cut to that. Other columns are not read.
    """
    usable = usable_vectors(table)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in packed(batch, scale):
                points = points_of(block["points"], len(block["ids"]))
                yield pd.DataFrame([block | {"norm": (points**2).sum(axis=1).max()}])

    points = cut_lineage(usable.mapInPandas(pack, "width int, ids array<long>, points binary, norm long"))
    queries, blocks = _packed_queries(usable.where(is_query), scale)
    largest = int(points.agg(F.max("norm")).first()[0] or 0) + 1  # no score lies further from 0
    step = 1
    while step * BINS < 2 * largest + 1:
        step *= BINS
    limits = queries.select("block", "query_width", F.posexplode("query_ids").alias("place", "query_id")).select(
        *QUERY, F.lit(-largest).cast("long").alias("low"), F.lit(k).cast("long").alias("wanted")
    )
    while step:
        counts = _meet(points, queries, limits, blocks, "place int, bin long, count long", _counting(step))
        limits = cut_lineage(_narrowed(limits, counts, step))
        step //= BINS
    found = _meet(points, queries, limits, blocks, "query_id long, vec_id long, score long", _choosing(k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _meet(points: DataFrame, queries: DataFrame, limits: DataFrame, blocks: int, schema: str, work: Callable) -> DataFrame:
    """The rows that ``work`` makes of every block of points with every block of queries."""
    ordered = F.sort_array(F.collect_list(F.struct("place", "low", "wanted"))).alias("limits")
    asked = queries.join(limits.groupBy("block", "query_width").agg(ordered), ["block", "query_width"])
    asked = asked.select(*queries.columns, F.col("limits.low").alias("low"), F.col("limits.wanted").alias("wanted"))
    pairs = with_lookup(points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))), asked, ["block"], "inner")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                if pair.width == pair.query_width:
                    query_ids, ids = np.asarray(pair.query_ids), np.asarray(pair.ids)
                    found = scores(points_of(pair.queries, len(query_ids)), query_ids, points_of(pair.points, len(ids)), ids)
                    rows = work(found, query_ids, ids, np.asarray(pair.low), np.asarray(pair.wanted))
                    yield rows.assign(block=pair.block, query_width=pair.query_width)

    return pairs.mapInPandas(run, f"block int, query_width int, {schema}")


def _counting(step: int) -> Callable:
    def count(found, query_ids, ids, low, wanted) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("place", "bin", "count"), counts_by_bin(found, low, wanted, step))))

    return count


def _choosing(k: int) -> Callable:
    def choose(found, query_ids, ids, low, wanted) -> pd.DataFrame:
        query, point = best_scores(found, ids, low, k)
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[point], "score": found[query, point]})

    return choose


def _narrowed(limits: DataFrame, counts: DataFrame, step: int) -> DataFrame:
    """``limits`` moved to the bin that holds the last score wanted, if there are that many."""
    totals = counts.groupBy(*QUERY, "bin").agg(F.sum("count").alias("count"))
    reached = F.sum("count").over(Window.partitionBy(*QUERY).orderBy(F.desc("bin")))
    bins = totals.withColumn("above", reached - F.col("count")).join(limits, QUERY)
    last = bins.where((F.col("above") < F.col("wanted")) & (F.col("above") + F.col("count") >= F.col("wanted")))
    moved = last.select(*QUERY, (F.col("low") + F.col("bin") * step).alias("to"), "above")
    return limits.join(moved, QUERY, "left").select(
        *QUERY, F.coalesce("to", "low").alias("low"), (F.col("wanted") - F.coalesce("above", F.lit(0))).alias("wanted")
    )


def top_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for each whose id is divisible by 20."""
    return top_scores(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
