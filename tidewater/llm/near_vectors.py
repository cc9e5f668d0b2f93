"""Near-duplicate embeddings by a forest of random-projection trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, local_components
from tidewater.llm.tiles import in_tiles, sides
from tidewater.session import cut_lineage

SIMILARITY = 0.9
TREES = 8
LEAF_ROWS = 512
SAMPLE_ROWS = 20_000
SAMPLE_PER_LEAF = 16
MOST = 0.8
LEVELS_AGAIN = 5
BLOCK_ROWS = 1024


class Forest:
    """Trees that split vectors by random projections, again and again.

    Vectors within ``margin`` of a split go down both sides, so that near ones seldom part; where they do, another
    tree finds them. Where most would go down both sides, all stay on one. ``splits`` come from a forest of the same
    size and seed that was fitted on a sample.
    """

    def __init__(self, width: int, depth: int, margin: float, trees: int = TREES, seed: int = 11, splits: np.ndarray | None = None):
        self.depth, self.margin, self.trees = depth, margin, trees
        self.directions = np.random.default_rng(seed).standard_normal((trees, 2**depth, width))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.splits = np.zeros((trees, 2**depth)) if splits is None else splits

    def fit(self, sample: np.ndarray) -> Forest:
        for tree in range(self.trees):
            self._descend(tree, sample, fit=True)
        return self

    def _descend(self, tree: int, vectors: np.ndarray, fit: bool = False) -> list[tuple[int, np.ndarray]]:
        """(leaf, rows) of all leaves that get rows. Node n has the children 2n and 2n + 1."""
        level = [(1, np.arange(len(vectors)))]
        for _ in range(self.depth):
            below = []
            for node, rows in level:
                at = vectors[rows] @ self.directions[tree, node]
                if fit and len(rows):
                    split = np.median(at)
                    both = np.mean(np.abs(at - split) <= self.margin)
                    self.splits[tree, node] = split if both < MOST else np.inf
                split = self.splits[tree, node]
                below += [(2 * node, rows[at <= split + self.margin]), (2 * node + 1, rows[at >= split - self.margin])]
            level = below
        return [(node, rows) for node, rows in level if len(rows)]

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf of every tree in which a row lies, by row. Leaves are numbered through."""
        found = [
            (rows, np.full(len(rows), (tree << self.depth) + node - 2**self.depth))
            for tree in range(self.trees)
            for node, rows in self._descend(tree, vectors)
        ]
        rows, leaf = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((leaf, rows))
        return rows[order], leaf[order]


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    array = np.stack(vectors.to_numpy()).astype(np.float64)
    return array / np.linalg.norm(array, axis=1, keepdims=True)


def linked_vectors(tile: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links among the vectors of a tile: how many each has, and one that it is connected with.

    A pair that shares several leaves counts in the first of them only.
    """
    tile = tile.sort_values("part", kind="stable").reset_index(drop=True)
    vectors, leaf = unit_vectors(tile["embedding"]), tile["group"].iloc[0]
    earlier = [leaves[leaves < leaf] for leaves in tile["leaves"]]
    known = np.unique(np.concatenate(earlier))
    shared = np.zeros((len(tile), len(known)), dtype=np.float32)
    for row, leaves in enumerate(earlier):
        shared[row, np.searchsorted(known, leaves)] = 1
    end, start = sides(tile)
    pairs = [np.empty((2, 0), dtype=np.int64)]
    for begin in range(0, end, BLOCK_ROWS):
        block = slice(begin, min(end, begin + BLOCK_ROWS))
        near = (vectors[block] @ vectors[start:].T >= similarity) & (shared[block] @ shared[start:].T == 0)
        a, b = np.nonzero(near)
        a, b = a + begin, b + start
        pairs.append(np.stack([a, b])[:, a < b])
    a, b = np.concatenate(pairs, axis=1)
    copies = tile["copies"].to_numpy(dtype=np.float64)
    links = np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    root = tile.iloc[local_components(len(tile), a, b)]
    result = tile[["vec_id", "hash"]].assign(
        links=links.astype(np.int64), root_id=root["vec_id"].to_numpy(), root_hash=root["hash"].to_numpy()
    )
    return result[links > 0]


def similar_vectors(table: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``table`` (vec_id, embedding) with its links: cosine similarity of ``similarity`` or more.

    Returns ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id that links reach) and
    ``kept`` (whether that is the row's own). Vectors that are null, of length zero, empty, or hold a null or
    non-finite number have no links; vectors are compared with others of their length. Equal vectors are compared
    once, for all their copies; repeated rows are copies of each other. Other columns are not read.

    The splits are fitted on at most 20,000 vectors of a length, chosen by hash; every vector is then sent down every
    tree. Up to 512 vectors of a length are one leaf. A table too large for these trees has its large leaves split
    again, each by a sample of its own, so that leaves do not grow with it.
    Inside the leaves all pairs are compared exactly, in double precision. A leaf with more than 2048 vectors is
    compared in tiles, so no task gets more than two parts of it.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    hashed = table.select("vec_id", "embedding", F.xxhash64("embedding").alias("hash"), F.hash("embedding").alias("check"))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = cut_lineage(
        hashed.where(usable)
        .groupBy("hash", "check")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    lengths = distinct.groupBy(F.size("embedding").alias("width")).count().where("count > 1").collect()
    found = _links(distinct, {row["width"]: row["count"] for row in lengths}, similarity) if not distinct.isEmpty() else None
    spark = table.sparkSession
    id_type = table.schema["vec_id"].dataType.simpleString()
    if found is None:
        found = spark.createDataFrame([], f"hash long, check int, copies long, links long, component {id_type}")
    return hashed.drop("embedding").join(found, ["hash", "check"], "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def _margin(width: int, similarity: float) -> float:
    """Half the standard deviation of how far a random projection takes apart two vectors at the limit."""
    return 0.5 * math.sqrt(2 * max(0.0, 1 - similarity) / width)


def _levels(count: int) -> int:
    """Splits above a leaf of usual size in a tree of ``count`` vectors."""
    return max(0, math.ceil(math.log2(count / LEAF_ROWS)))


def _forest(distinct: DataFrame, width: int, count: int, similarity: float) -> Forest:
    """Trees for the ``count`` vectors of length ``width``."""
    sample = distinct.where(F.size("embedding") == width).orderBy("hash").limit(SAMPLE_ROWS).select("embedding")
    vectors = unit_vectors(sample.toPandas()["embedding"])
    deepest = int(math.log2(max(1, len(vectors) / SAMPLE_PER_LEAF)))
    return Forest(width, min(deepest, _levels(count)), _margin(width, similarity)).fit(vectors)


def split_again(rows: DataFrame, similarity: float) -> DataFrame:
    """``rows`` (vec_id, hash, copies, embedding, leaves) with up to 32 smaller leaves in place of each large one.

    Some 16 rows for each new leaf, chosen by hash from the old one, tell where to split it.
    """
    in_leaves = rows.select("hash", "embedding", F.explode("leaves").alias("leaf"))
    sizes = in_leaves.groupBy("leaf").agg(F.count("*").alias("size")).where(F.col("size") > 2 * LEAF_ROWS)
    levels = F.least(F.ceil(F.log2(F.col("size") / LEAF_ROWS)), F.lit(LEVELS_AGAIN)).cast("int").alias("levels")
    wanted = SAMPLE_PER_LEAF << LEVELS_AGAIN
    chosen = in_leaves.join(sizes, "leaf").where(F.pmod(F.xxhash64("hash", "leaf"), F.col("size")) < wanted)

    def fitted(sample: pd.DataFrame) -> pd.DataFrame:
        vectors, leaf = unit_vectors(sample["embedding"]), int(sample["leaf"].iloc[0])
        width, depth = vectors.shape[1], int(sample["levels"].iloc[0])
        tree = Forest(width, depth, _margin(width, similarity), trees=1, seed=leaf).fit(vectors)
        return pd.DataFrame({"leaf": [leaf], "splits": [tree.splits[0]]})

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for leaf, part in batch.groupby("leaf"):
                hashes, below, splits = part["hash"].to_numpy(), 0, part["splits"].iloc[0]
                if splits is not None:
                    vectors = unit_vectors(part["embedding"])
                    width, depth = vectors.shape[1], len(splits).bit_length() - 1
                    tree = Forest(width, depth, _margin(width, similarity), trees=1, seed=int(leaf), splits=splits[None])
                    row, below = tree.leaves(vectors)
                    hashes = hashes[row]
                yield pd.DataFrame({"hash": hashes, "leaf": (leaf << LEVELS_AGAIN) + below})

    splits = chosen.select("leaf", "embedding", levels).groupBy("leaf").applyInPandas(fitted, "leaf long, splits array<double>")
    # Sorted, so that a batch has few leaves.
    asked = in_leaves.join(splits, "leaf", "left").sortWithinPartitions("leaf")
    leaves = asked.mapInPandas(placed, "hash long, leaf long").groupBy("hash").agg(F.collect_set("leaf").alias("leaves"))
    return rows.drop("leaves").join(leaves, "hash").select(rows.columns)


def _links(distinct: DataFrame, counts: dict[int, int], similarity: float) -> DataFrame:
    """(hash, check, copies, links, component) of every distinct vector. ``counts`` has the lengths that several have."""
    forests = {width: _forest(distinct, width, count, similarity) for width, count in counts.items() if count > LEAF_ROWS}
    missing = max((_levels(counts[width]) - forest.depth for width, forest in forests.items()), default=0)
    shared = distinct.sparkSession.sparkContext.broadcast(forests)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            widths = batch["embedding"].map(len).to_numpy()
            for width in np.unique(widths):
                part = batch[widths == width]
                # The leaves of each length have numbers of their own.
                own = [np.array([int(width) << 16])] * len(part)
                if width in shared.value:
                    rows, leaf = shared.value[width].leaves(unit_vectors(part["embedding"]))
                    own = np.split(leaf + (int(width) << 16), np.flatnonzero(np.diff(rows)) + 1)
                yield part.assign(leaves=own)

    id_type = distinct.schema["vec_id"].dataType.simpleString()
    ids = f"vec_id {id_type}, hash long"
    element = distinct.schema["embedding"].dataType.simpleString()
    rows = cut_lineage(
        distinct.select("vec_id", "hash", "copies", "embedding").mapInPandas(
            placed, f"{ids}, copies long, embedding {element}, leaves array<long>"
        )
    )
    for _ in range(math.ceil(missing / LEVELS_AGAIN)):
        rows = cut_lineage(split_again(rows, similarity))
    in_leaves = rows.withColumn("group", F.explode("leaves"))
    sizes = in_leaves.groupBy("group").agg(F.count("*").alias("size"))
    links = cut_lineage(
        in_tiles(in_leaves, sizes, F.col("hash"))
        .groupBy("group", "tile_from", "tile_to")
        .applyInPandas(lambda tile: linked_vectors(tile, similarity), f"{ids}, links long, root_id {id_type}, root_hash long")
    )
    node = F.struct("vec_id", "hash")
    root = F.struct(F.col("root_id").alias("vec_id"), F.col("root_hash").alias("hash"))
    components = connected_components(links.select(node.alias("a"), root.alias("b")))
    counted = links.groupBy(node.alias("node")).agg(F.sum("links").alias("links"))
    return cut_lineage(
        distinct.select("hash", "check", "copies", "vec_id", node.alias("node"))
        .join(counted, "node", "left")
        .join(components, "node", "left")
        .select("hash", "check", "copies", "links", F.coalesce("component.vec_id", "vec_id").alias("component"))
    )


def similar_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their near duplicates, whatever their labels."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
