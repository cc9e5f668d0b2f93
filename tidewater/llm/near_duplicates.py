"""Similarity join of documents on the Jaccard similarity of their word n-grams, by MinHash banding."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, local_components
from tidewater.llm.slices import text_slices
from tidewater.llm.tiles import TILE_ROWS, in_tiles, sides
from tidewater.llm.words import BASE, mixed, ngram_sets
from tidewater.session import cut_lineage

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9995
MOST_HASHES = 240
TILE_CHARS = 32_000_000
FREQUENT = 64
BLOCK_ROWS = 512
BLOCK_COLUMNS = 2048


def banding(similarity: float, recall: float = RECALL, hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the most rows a band, hence the fewest false candidates, that still reach the recall.

    A pair at that similarity agrees in a band with probability similarity ** rows.
    """
    for rows in range(hashes, 0, -1):
        miss = 1 - similarity**rows
        bands = next((b for b in range(1, hashes // rows + 1) if miss**b <= 1 - recall), None)
        if bands:
            return bands, rows
    raise ValueError("no banding reaches this recall with so few hashes")


def band_hashes(sets: Sequence[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash a band for each set; equal where all MinHash values of the band are."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    odd = np.random.default_rng(5).integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(sets), bands), dtype=np.uint64)
    for k, factor in enumerate(odd):
        lowest = np.minimum.reduceat(mixed_lightly(values, factor), starts)
        out[:, k // rows] = out[:, k // rows] * np.uint64(BASE) + lowest
    return mixed(out).view(np.int64)


def mixed_lightly(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A permutation of 64-bit values for each odd factor."""
    values = values * factor
    return values ^ (values >> np.uint64(32))


def shared_counts(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Sizes of the intersections of all sets in ``left`` with all in ``right``, in blocks of rows.

    N-grams that many sets hold are counted by a matrix product, the others by walking their lists of sets.
    """
    sizes = [len(s) for s in right]
    values, owner = np.concatenate(right), np.repeat(np.arange(len(right)), sizes)
    order = np.argsort(values, kind="stable")
    distinct, first, count = np.unique(values[order], return_index=True, return_counts=True)
    owner, gram = owner[order], np.repeat(np.arange(len(distinct)), count)
    often = np.flatnonzero(count > FREQUENT)
    column = np.full(len(distinct), -1)
    for begin in range(0, len(left), BLOCK_ROWS):
        found = []
        for values in left[begin : begin + BLOCK_ROWS]:
            at = np.minimum(np.searchsorted(distinct, values), len(distinct) - 1)
            found.append(at[distinct[at] == values])
        shared = np.zeros((len(found), len(right)), dtype=np.float32)
        for part in range(0, len(often), BLOCK_COLUMNS):
            chosen = often[part : part + BLOCK_COLUMNS]
            column[chosen] = np.arange(len(chosen))
            rows, columns = np.zeros((len(found), len(chosen)), np.float32), np.zeros((len(chosen), len(right)), np.float32)
            for i, at in enumerate(found):
                rows[i, column[at][column[at] >= 0]] = 1
            held = column[gram] >= 0
            columns[column[gram[held]], owner[held]] = 1
            shared += rows @ columns
            column[chosen] = -1
        for i, at in enumerate(found):
            rare = at[count[at] <= FREQUENT]
            lengths = count[rare]
            skipped = np.repeat(first[rare] - np.cumsum(lengths) + lengths, lengths)
            shared[i] += np.bincount(owner[skipped + np.arange(len(skipped))], minlength=len(right))
        yield begin, shared


def met_before(groups: Sequence[np.ndarray], group: int) -> np.ndarray:
    """For each row a 1 in the column of every group that it is in and that comes before ``group``."""
    earlier = [own[own < group] for own in groups]
    known = np.unique(np.concatenate(earlier))
    met = np.zeros((len(groups), len(known)), dtype=np.float32)
    for row, own in enumerate(earlier):
        met[row, np.searchsorted(known, own)] = 1
    return met


def linked_rows(group: pd.DataFrame, n: int, similarity: float) -> pd.DataFrame:
    """Links among the texts of one tile: how many each has, and a place that it is connected with.

    Of a tile with two parts, only links between them count, and a pair that shares several groups counts in the
    first of them.
    """
    group = group.drop_duplicates(["doc_id", "text_hash"]).sort_values("part", kind="stable").reset_index(drop=True)
    met = met_before(group["groups"], group["group"].iloc[0])
    sets = [s for part in text_slices(group["text"]) for s in ngram_sets(part, n)]
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    end, start = sides(group)
    a, b = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for begin, shared in shared_counts(sets[:end], sets[start:]) if start < len(sets) else ():
        own = sizes[begin : begin + len(shared), None]
        new = met[begin : begin + len(shared)] @ met[start:].T == 0
        i, j = np.nonzero((shared / (own + sizes[None, start:] - shared) >= similarity) & new)
        i, j = i + begin, j + start
        a.append(i[i < j])
        b.append(j[i < j])
    a, b = np.concatenate(a), np.concatenate(b)
    copies = group["copies"].to_numpy(dtype=np.float64)
    links = np.bincount(a, copies[b], len(group)) + np.bincount(b, copies[a], len(group))
    root = group.iloc[local_components(len(group), a, b)]
    result = group[["doc_id", "text_hash"]].assign(
        links=links.astype(np.int64), root_id=root["doc_id"].to_numpy(), root_hash=root["text_hash"].to_numpy()
    )
    return result[links > 0]


def similar_documents(docs: DataFrame, n: int = NGRAM, similarity: float = SIMILARITY) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), the documents with similar text.

    Texts are linked when the Jaccard similarity of their sets of word n-grams reaches ``similarity``. Returns
    ``doc_id``, ``text_hash`` (of the text as it is), ``class_id`` (smallest doc_id that links reach),
    ``n_links`` (other rows linked directly, exact copies included) and ``kept`` (whether the row's text is the
    one that stands for its class; of repeated rows each is marked).

    Texts with equal n-grams are compared once, for all their copies. Texts that share the hash of a band form a
    group, which is compared on full n-gram sets; of groups with the same members one is. A group above 2048 texts or
    32 million characters is compared in tiles of two parts. No pairs are written: each tile gives counts and one link
    a text, so the output grows with the rows, but counting the links inside a very large group of near copies takes
    time in proportion to the square of its distinct texts.

    A null text counts as empty, and empty texts are copies of each other. Other columns are not read.
    """
    bands, rows = banding(similarity)

    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            begin = 0
            for texts in text_slices(batch["text"]):
                part = batch.iloc[begin : begin + len(texts)]
                begin += len(texts)
                sets = ngram_sets(texts, n)
                starts, values = np.cumsum([0, *map(len, sets[:-1])]), np.concatenate(sets)
                yield part[["doc_id", "text_hash"]].assign(
                    set_1=np.add.reduceat(mixed(values), starts).view(np.int64),
                    set_2=np.add.reduceat(mixed(values ^ np.uint64(BASE)), starts).view(np.int64),
                    chars=[len(text) for text in texts],
                    bands=list(band_hashes(sets, bands, rows)),
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    ids = f"doc_id {id_type}, text_hash long"
    signed = cut_lineage(texts.mapInPandas(signatures, f"{ids}, set_1 long, set_2 long, chars long, bands array<long>"))
    node = F.struct("doc_id", "text_hash")
    classes = cut_lineage(
        signed.groupBy("set_1", "set_2").agg(
            F.min(node).alias("node"), F.count("*").alias("copies"), F.max("chars").alias("chars"), F.first("bands").alias("bands")
        )
    )

    # A group has the number of its band's hash, and a size in rows, or in characters where those weigh more.
    banded = classes.select("node", "copies", "chars", F.posexplode("bands").alias("band", "hash"))
    banded = banded.select("node", "copies", "chars", F.xxhash64("band", "hash").alias("group"))
    members = [F.count("*").alias("rows"), F.min("node").alias("first"), F.bit_xor(F.xxhash64("node")).alias("all")]
    buckets = banded.groupBy("group").agg(*members, F.sum("chars").alias("chars")).where("rows > 1")
    weight = F.greatest(F.col("rows"), F.ceil(F.col("chars") * TILE_ROWS / TILE_CHARS))
    sizes = cut_lineage(buckets.withColumn("size", weight).groupBy("rows", "first", "all").agg(F.min(F.struct("group", "size")).alias("one")).select("one.*"))
    grouped = cut_lineage(banded.join(sizes.select("group"), "group").select("node", "copies", "group"))
    tile = F.struct("group", "part", "tile_from", "tile_to")
    tiles = in_tiles(grouped, sizes, F.col("node.text_hash")).groupBy("node", "copies").agg(
        F.collect_set("group").alias("groups"), F.collect_list(tile).alias("tiles")
    )
    # Texts are joined once a document, and only then dealt to all its tiles.
    links = cut_lineage(
        tiles.join(texts.select(node.alias("node"), "text"), "node")
        .select("node.*", "text", "copies", "groups", F.inline("tiles"))
        .groupBy("group", "tile_from", "tile_to")
        .applyInPandas(
            lambda group: linked_rows(group, n, similarity), f"{ids}, links long, root_id {id_type}, root_hash long"
        )
    )
    linked = connected_components(
        links.select(node.alias("a"), F.struct(F.col("root_id").alias("doc_id"), F.col("root_hash").alias("text_hash")).alias("b"))
    )
    counted = links.groupBy(node.alias("node")).agg(F.sum("links").alias("links"))
    found = cut_lineage(
        classes.drop("bands", "chars")
        .join(counted, "node", "left")
        .join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    return signed.join(found, ["set_1", "set_2"]).select(
        "doc_id",
        "text_hash",
        F.col("component.doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (node == F.col("component")).alias("kept"),
    )


def one_of_each(docs: DataFrame, n: int = NGRAM, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class of similar texts one row stays, all its columns."""
    kept = similar_documents(docs, n, similarity).where("kept").select("doc_id", "text_hash").distinct()
    row = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    one = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(0)))
    same = row["doc_id"].eqNullSafe(kept["doc_id"]) & (row["text_hash"] == kept["text_hash"])
    return row.join(kept, same, "left_semi").withColumn("copy", one).where("copy = 1").select("row.*")


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their class of near duplicates: five-word shingles, Jaccard similarity 0.8 or more."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_hash")
