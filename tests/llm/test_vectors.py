import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.clusters import Simplex, clusters, nearest, vector_clusters_job
from tidewater.llm.top_scores import top_scores, top_scores_job

SCHEMA = "vec_id long, embedding array<double>, rank string, score string, cluster string, width string"


def vector_table(spark, rows):
    """An embeddings table with columns that the operators also use as names of their own."""
    return spark.createDataFrame([(i, v, "x", "x", "x", "x") for i, v in rows], SCHEMA)


def best_by_hand(rows, k, every):
    """(query_id, rank, vec_id, score) with Python's whole numbers."""
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for query, asked in whole:
        if query % every == 0:
            scores = [(-sum(a * b for a, b in zip(asked, v)), i) for i, v in whole if i != query and len(v) == len(asked)]
            found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def odd_vectors(draw, count, width):
    """Vectors with ties, copies, nulls, non-finite numbers, other lengths and zeros."""
    rows = [(i, draw.normal(size=width).round(1).tolist()) for i in range(count)]
    rows += [(count + i, rows[3][1]) for i in range(count // 2)]
    rows += [(5000, None), (5010, [None] * width), (5020, [math.nan] * width), (5030, [math.inf] * width), (5040, [])]
    return rows + [(5050, [1.0]), (5060, [2.0]), (5070, [0.0] * width), (5080, [])]


@pytest.mark.parametrize("k", [1, 4, 500])
def test_best_scores_equal_all_scores(spark, k):
    rows = odd_vectors(np.random.default_rng(2), 120, 6)
    found = top_scores(vector_table(spark, rows), F.col("vec_id") % 10 == 0, k)
    assert sorted(map(tuple, found.collect())) == best_by_hand(rows, k, 10)


def test_best_scores_of_large_numbers_many_queries_and_none(spark):
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(size=3) * 10.0 ** draw.integers(0, 5)).tolist()) for i in range(1500)]
    found = top_scores(vector_table(spark, rows), F.col("vec_id") >= 0, 2)
    assert sorted(map(tuple, found.collect())) == best_by_hand(rows, 2, 1)
    assert top_scores(vector_table(spark, rows), F.lit(False)).count() == 0
    assert top_scores(vector_table(spark, []), F.lit(True)).count() == 0
    assert top_scores(vector_table(spark, [(1, [1e300]), (2, [-1e300])]), F.lit(True)).count() == 2


def clusters_by_hand(rows, count, rounds, width, scale=1024):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in kept]
    order = sorted(range(len(kept)), key=lambda at: (hashlib.sha256(f"3:{kept[at][0]}".encode()).hexdigest(), kept[at][1]))
    centroids = [points[at][1] for at in order[:count]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(rounds + 1):
        assigned = [min((square(v, c), number) for number, c in enumerate(centroids)) for _, v in points]
        if step < rounds:
            for number in range(len(centroids)):
                members = [v for (_, v), (_, cluster) in zip(points, assigned) if cluster == number]
                if members:
                    centroids[number] = [math.floor(Fraction(sum(c), len(members))) for c in zip(*members)]
    inertia = [sum(d for d, c in assigned if c == number) for number in range(len(centroids))]
    return sorted((i, c, d, inertia[c], sum(inertia), centroids[c]) for (i, _), (d, c) in zip(points, assigned))


@pytest.mark.parametrize("count,rounds", [(8, 10), (3, 1), (400, 2)])
def test_clusters_equal_a_comparison_of_all(spark, count, rounds):
    rows = odd_vectors(np.random.default_rng(6), 150, 5)
    found = clusters(vector_table(spark, rows), count, rounds, width=5)
    assert sorted(map(tuple, found.collect())) == clusters_by_hand(rows, count, rounds, 5)


def test_clusters_of_few_equal_huge_and_no_vectors(spark):
    same = [(i, [0.5, 0.5]) for i in range(5)]
    assert sorted(map(tuple, clusters(vector_table(spark, same), width=2).collect())) == clusters_by_hand(same, 8, 10, 2)
    assert clusters(vector_table(spark, []), width=2).count() == 0
    huge = [(i, [(-1) ** i * 1e300, 1e300]) for i in range(4)]
    assert clusters(vector_table(spark, huge), count=1, width=2).count() == 4


def test_apexes_bound_distances_and_rule_centroids_out():
    draw = np.random.default_rng(8)
    points, centroids = draw.integers(-1000, 1000, (300, 64)), draw.integers(-1000, 1000, (8, 64))
    points[:150] = centroids[draw.integers(0, 8, 150)] + draw.integers(-50, 50, (150, 64))
    simplex = Simplex(np.vstack([centroids, centroids[:1]]))
    assert len(simplex.pivots) == 8
    low, top = simplex.apexes(points), simplex.apexes(centroids)
    exact = ((points[:, None] - centroids) ** 2).sum(axis=2)
    lower = ((low[:, None] - top) ** 2).sum(axis=2)
    upper = lower + 4 * low[:, None, -1] * top[:, -1]
    assert (lower <= exact * 1.0001 + 1).all() and (upper >= exact * 0.9999 - 1).all()
    cluster, distance = nearest(points, low, centroids, top)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_jobs_read_the_whole_table(spark, tmp_path):
    draw = np.random.default_rng(9)
    rows = [(i, draw.normal(size=64).tolist()) for i in range(60)]
    vector_table(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, top_scores_job(spark, str(tmp_path)).collect())) == best_by_hand(rows, 20, 20)
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    wanted = [(*row[:5], digest(row[5])) for row in clusters_by_hand(rows, 8, 10, 64)]
    assert sorted(map(tuple, vector_clusters_job(spark, str(tmp_path)).collect())) == wanted
