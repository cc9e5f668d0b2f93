"""Clusters of embeddings around centroids, exact in whole numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.vector_blocks import packed, points_of, usable_vectors, whole_numbers
from tidewater.session import cut_lineage

FAR = 2**63 - 1
FLAT = 1e-6  # a pivot this close to the others' plane, for its distance, adds nothing
SLACK = 1e-4  # allowance for rounding, as a share of the squared distances from the first pivot


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every other, in doubles."""
    points, others = points.astype(np.float64), others.astype(np.float64)
    squares = (points**2).sum(axis=1)[:, None] + (others**2).sum(axis=1) - 2 * points @ others.T
    return np.maximum(squares, 0)


class Simplex:
    """A simplex of pivots. With its distances to the pivots, any point becomes an apex above that base.

    An apex has one coordinate for every pivot after the first, and a height. Two points are at least as far apart
    as their apexes, and at most as far as one apex and the other's mirror image below the base.
    """

    def __init__(self, pivots: np.ndarray):
        first = pivots[:1]
        kept, base = [first[0]], np.zeros((0, 0))
        for pivot in pivots[1:]:
            apex = self._apexes(squared_distances(pivot[None], np.array(kept)), base)[0]
            if apex[-1] ** 2 > FLAT * (apex**2).sum():
                base = np.block([[base, np.zeros((len(base), 1))], [apex]])
                kept.append(pivot)
        self.pivots, self.base = np.array(kept), base

    @staticmethod
    def _apexes(squares: np.ndarray, base: np.ndarray) -> np.ndarray:
        along = (squares[:, :1] + (base**2).sum(axis=1) - squares[:, 1:]) / 2
        along = np.linalg.solve(base, along.T).T if len(base) else along
        height = np.sqrt(np.maximum(squares[:, 0] - (along**2).sum(axis=1), 0))
        return np.column_stack([along, height])

    def apexes(self, points: np.ndarray) -> np.ndarray:
        return self._apexes(squared_distances(points, self.pivots), self.base)


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(centroid, squared distance) for every point, the smaller number on ties. ``tops`` are the centroids' apexes.

    Centroids whose lower bound lies above another's upper bound are ruled out; the others are compared exactly.
    """
    reach = (apexes**2).sum(axis=1)[:, None] + (tops**2).sum(axis=1)
    lower = reach - 2 * apexes @ tops.T
    upper = lower + 4 * apexes[:, -1:] * tops[:, -1]
    possible = lower - SLACK * reach - 1 <= (upper + SLACK * reach).min(axis=1, keepdims=True)
    best, cluster = np.full(len(points), FAR), np.zeros(len(points), dtype=np.int32)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        distance = ((points[rows] - centroid) ** 2).sum(axis=1)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], number
    return cluster, best


def _sums(blocks: DataFrame, centroids: np.ndarray, simplex: Simplex) -> dict[tuple[int, int], int]:
    """Sum of each component over the points of each cluster, and at component -1 their number."""
    tops = simplex.apexes(centroids)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                points = points_of(block.points, len(block.ids))
                cluster, _ = nearest(points, np.frombuffer(block.apexes).reshape(len(points), -1), centroids, tops)
                for number in np.unique(cluster):
                    members = points[cluster == number]
                    total = [len(members), *members.sum(axis=0)]
                    yield pd.DataFrame({"cluster": int(number), "component": range(-1, len(total) - 1), "total": total})

    found = blocks.mapInPandas(add, "cluster int, component int, total long")
    rows = found.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return {(row["cluster"], row["component"]): int(row["total"]) for row in rows}


def clusters(table: DataFrame, count: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """The vectors of ``table`` (vec_id long, embedding) in ``count`` clusters, after ``rounds`` rounds of k-means.

    Components count as floor(scale * x). The first centroids are the vectors whose ids have the smallest hash with
    ``seed``; they also serve as pivots. Each vector's place above the pivots' simplex is computed once and written
    with it. In every round it rules out most centroids, and the rest are compared exactly. New centroids are the
    exact means, rounded down; a centroid without vectors stays. Ties go to the smaller number.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (sums of distance over the cluster and
    over all; null beyond 64 bits), and centroid. Only vectors with exactly ``width`` finite numbers take part, and rows that repeat count
    each time. With fewer vectors than ``count`` there are as many clusters as vectors; an empty table gives no rows.
    Components beyond what 64-bit distances allow are cut to that. Other columns are not read.
    """
    usable = usable_vectors(table, width)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [row["embedding"] for row in usable.orderBy(digest, "embedding").limit(count).collect()]
    spark = table.sparkSession
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = whole_numbers(np.array(first), scale)
    simplex = Simplex(centroids)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in packed(batch, scale):
                apexes = simplex.apexes(points_of(block["points"], len(block["ids"])))
                yield pd.DataFrame([block | {"apexes": apexes.tobytes()}])

    blocks = cut_lineage(usable.mapInPandas(pack, "width int, ids array<long>, points binary, apexes binary"))
    for _ in range(rounds):
        sums = _sums(blocks, centroids, simplex)
        moved = centroids.copy()
        for number in range(len(centroids)):
            if size := sums.get((number, -1)):
                moved[number] = [sums[number, component] // size for component in range(width)]
        if np.array_equal(moved, centroids):
            break  # later rounds would change nothing
        centroids = moved
    tops = simplex.apexes(centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                points = points_of(block.points, len(block.ids))
                cluster, distance = nearest(points, np.frombuffer(block.apexes).reshape(len(points), -1), centroids, tops)
                yield pd.DataFrame({"vec_id": block.ids, "cluster": cluster, "distance": distance})

    assigned = cut_lineage(blocks.mapInPandas(assign, "vec_id long, cluster int, distance long"))
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    inertia = {row["cluster"]: int(row["inertia"]) for row in sums}
    fitting = lambda total: total if total <= FAR else None
    rows = [(number, fitting(total), fitting(sum(inertia.values())), centroids[number].tolist()) for number, total in inertia.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in eight clusters, each centroid as the digest of its components."""
    found = clusters(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
