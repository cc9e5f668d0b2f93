"""Balanced shards of documents by best-fit-decreasing bin packing."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

PARCELS_PER_SHARD = 256
SHARDS_PER_TASK = 64
GROUPS_PER_BLOCK = 50_000
ROWS_PER_NUMBERING = 100_000


class RoomTree:
    """Balanced search tree (a treap) of shards by the room they have left."""

    def __init__(self):
        self._root = None
        self._random = random.Random(0)

    def add(self, room: int, shard: int) -> None:
        less, more = self._split(self._root, (room, shard))
        node = [(room, shard), self._random.random(), None, None]
        self._root = self._join(self._join(less, node), more)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the (room, shard) with the least room that still holds ``size``."""
        less, fits = self._split(self._root, (size, -1))
        if fits is None:
            self._root = less
            return None
        first = fits
        while first[2] is not None:
            first = first[2]
        _, fits = self._split(fits, (first[0][0], first[0][1] + 1))
        self._root = self._join(less, fits)
        return first[0]

    def _split(self, node, key):
        """The parts of the tree below ``key`` and from ``key`` on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        less, node[2] = self._split(node[2], key)
        return less, node

    def _join(self, low, high):
        if low is None or high is None:
            return high if low is None else low
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Shard of each item: largest first, each into the tightest shard that holds it, else into a new one.

    An item over the capacity gets a shard of its own.
    """
    tree, shards, opened = RoomTree(), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, shard = tree.take_tightest(sizes[item]) or (capacity, opened)
        opened += shard == opened
        shards[item] = shard
        tree.add(max(0, room - sizes[item]), shard)
    return shards


def best_fit_into(sizes: Sequence[int], shards: int) -> list[int]:
    """Shard of each item under the least capacity found at which ``shards`` shards suffice."""
    low = max(max(sizes, default=0), -(-sum(sizes) // shards))
    high, best = 2 * low, best_fit(sizes, 2 * low)
    while low < high:
        middle = (low + high) // 2
        found = best_fit(sizes, middle)
        if max(found, default=0) < shards:
            best, high = found, middle
        else:
            low = middle + 1
        if high - low <= high // 10_000:
            break
    return best


def shard_groups(groups: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """A shard for every indivisible group of ``groups`` (group, size): one row (group, shard) each.

    Give ``shards`` for that many shards of near equal size, or ``capacity`` for few shards of at most that size. A
    group over the capacity gets a shard of its own.

    Best-fit-decreasing packing runs twice, in tasks of bounded size: blocks of groups go into parcels of 1/256 of a
    shard, then parcels into shards, for up to 64 shards at a time. Groups larger than a parcel are parcels themselves.
    With ``capacity``, each 64 shards can end with one that is partly filled.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    total, count = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    wanted = shards or max(1, -(-total // capacity))
    room = max(1, (capacity or total // wanted) // PARCELS_PER_SHARD)
    blocks = -(-count // (GROUPS_PER_BLOCK * -(-wanted // SHARDS_PER_TASK))) or 1

    def into_parcels(block: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that a task that runs again finds the same.
        block = block.sort_values("group")
        return block.assign(parcel=best_fit(block["size"].tolist(), room))

    def into_shards(region: pd.DataFrame) -> pd.DataFrame:
        region = region.sort_values(["block", "parcel"])
        sizes = region["size"].tolist()
        if capacity:
            return region.assign(shard=best_fit(sizes, capacity))
        first = int(region["region"].iloc[0]) * SHARDS_PER_TASK
        return region.assign(shard=[first + shard for shard in best_fit_into(sizes, min(SHARDS_PER_TASK, shards - first))])

    mixed = F.xxhash64("group")
    region = F.floor(F.pmod(mixed, F.lit(wanted)) / SHARDS_PER_TASK).cast("int")
    block = F.pmod(F.xxhash64(mixed), F.lit(blocks)).cast("int")
    parcels = cut_lineage(
        groups.select(region.alias("region"), block.alias("block"), "group", "size")
        .groupBy("region", "block")
        .applyInPandas(into_parcels, "region int, block int, group long, size long, parcel int")
    )
    placed = (
        parcels.groupBy("region", "block", "parcel")
        .agg(F.sum("size").alias("size"))
        .groupBy("region")
        .applyInPandas(into_shards, "region int, block int, parcel int, size long, shard int")
    )
    if capacity:
        placed = cut_lineage(placed)
        # One row for each 64 shards.
        before = Window.orderBy("region").rowsBetween(Window.unboundedPreceding, -1)
        used = placed.groupBy("region").agg((F.max("shard") + 1).alias("used"))
        firsts = used.select("region", F.coalesce(F.sum("used").over(before), F.lit(0)).alias("first"))
        placed = placed.join(firsts, "region").withColumn("shard", (F.col("first") + F.col("shard")).cast("int"))
    return parcels.join(placed.select("region", "block", "parcel", "shard"), ["region", "block", "parcel"]).select("group", "shard")


def text_group() -> Column:
    """Equal texts are one group. A collision of the 64-bit hash only keeps two texts together."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def text_size() -> Column:
    """A text's UTF-8 bytes plus 1; a null text counts as empty."""
    return F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """A shard for every row of ``docs`` (doc_id, text), with equal texts always in the same one.

    Give ``shards`` for that many shards of near equal bytes, or ``capacity`` for few shards of at most so many bytes.
    ``slot`` numbers the rows of a shard from 0. Repeated rows are kept, an empty table gives no rows. Other columns
    are not read; ``write_shards`` writes them.

    A group of equal texts larger than a shard's even share cannot be split: its shard is larger then.
    """
    text = F.coalesce("text", F.lit(""))
    # The number of each row is written with it, so that copies of a row can be told apart.
    rows = cut_lineage(
        docs.select(
            "doc_id", text_size().alias("size"), F.crc32(text).alias("text_crc32"), text_group().alias("group"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    # The table of groups grows with the documents, so it is never broadcast; Spark splits hot groups of this join.
    sharded = cut_lineage(rows.join(shard_groups(groups, shards, capacity).hint("merge"), "group"))
    return number_rows(sharded)


def number_rows(sharded: DataFrame) -> DataFrame:
    """Adds ``slot``, gapless from 0 within each shard, by numbering parts of bounded size apart."""
    most = sharded.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    split = sharded.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(8 + most // ROWS_PER_NUMBERING)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        split.groupBy("shard", "part")
        .agg(F.count("*").alias("rows"))
        .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return (
        split.withColumn("place", place)
        .join(offsets, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, shards: int | None = None, capacity: int | None = None) -> None:
    """Writes ``docs`` with all columns as Parquet, one folder ``shard=<number>`` for each shard.

    Shards are those of ``shard_documents``. A column of ``docs`` that is named shard is left out. Each
    shard is written by several tasks, so that a large one takes no longer than others. ``path`` must not exist.
    """
    groups = docs.groupBy(text_group().alias("group")).agg(F.sum(text_size()).alias("size"))
    # Written first: each use of it must see the same shards.
    placed = cut_lineage(shard_groups(groups, shards, capacity))
    own = [name for name in docs.columns if name.lower() != "shard"]
    rows = docs.select(text_group().alias("__group"), F.struct(*(F.col(f"`{name}`") for name in own)).alias("__row"))
    joined = rows.join(placed.withColumnRenamed("group", "__group").hint("merge"), "__group")
    joined.select("__row.*", "shard").write.partitionBy("shard").parquet(path)


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes.

    ``law`` names what the shards keep equal. Growing to one more shard means packing anew, so no row has a
    ``grown_shard``.
    """
    sharded = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), shards=16)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
