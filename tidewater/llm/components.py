"""Connected components of links between rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that links reach from it.

    Works by alternating stars: every node passes its smallest neighbour to its larger ones, then to its
    smaller ones, until each component is one star around its smallest node. Each round is checkpointed.
    Links of a node to itself and repeated links do no harm; nodes without links do not appear.
    """
    a, b = F.col("a"), F.col("b")
    edges = cut_lineage(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    )
    while not _all_stars(edges):
        edges = cut_lineage(_small_stars(_large_stars(edges)))
    centres = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.union(centres)


def _all_stars(edges: DataFrame) -> bool:
    """Whether no node has two smaller neighbours or stands between two others."""
    kinds = edges.select("node", F.lit(1).alias("out"), F.lit(0).alias("in")).union(
        edges.select("component", F.lit(0), F.lit(1))
    )
    counts = kinds.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return counts.where((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("in") == 1))).isEmpty()


def _large_stars(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    around = edges.union(edges.select("component", "node")).toDF("node", "other")
    # A centre can have any number of neighbours. Checkpointed, both sides of the join are plain exchanges, whose
    # hot keys Spark splits.
    smallest = cut_lineage(around.groupBy("node").agg(F.min(F.least("node", "other")).alias("component")))
    larger = around.join(smallest, "node").where(F.col("other") > F.col("node"))
    return larger.select(F.col("other").alias("node"), "component").distinct()


def _small_stars(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours, which are few, to the smallest of them."""
    smallest = F.min("component").over(Window.partitionBy("node"))
    both = F.explode(F.array("node", "other"))
    return (
        edges.select("node", F.col("component").alias("other"), smallest.alias("component"))
        .select(both.alias("node"), "component")
        .where(F.col("node") != F.col("component"))
        .distinct()
    )


def local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` places, the smallest place that the links between ``a`` and ``b`` reach."""
    label = np.arange(count)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_links = low != high
        if not open_links.any():
            return label
        np.minimum.at(label, high[open_links], low[open_links])
        while not np.array_equal(label, label[label]):
            label = label[label]
