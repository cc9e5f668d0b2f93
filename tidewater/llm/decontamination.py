"""Finds and removes benchmark passages in training documents, with an FM-index over each shard of text."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_table
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.slices import text_slices
from tidewater.llm.words import Words, hashed_words
from tidewater.session import checkpoint_dir

WINDOW = 10
BLOCK_BYTES = 4_000_000
SHARD_CHARS = 4_000_000
SAMPLE_STEP = 8
END, BREAK, FIRST_WORD = 0, 1, 2


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order, by doubling the length that is compared.

    The last symbol must be smaller than all others.
    """
    rank, length = symbols.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-length] = rank[length:] + 1
        keys = rank * (int(rank.max()) + 2) + after
        order = np.argsort(keys)
        ordered = keys[order]
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        length *= 2
        if rank[order[-1]] == len(rank) - 1 or length >= len(rank):
            return order


class WaveletMatrix:
    """Counts a symbol's occurrences before a place, one bit of the symbols at a time."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            bit = (symbols >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit)])
            self.levels.append((shift, ones, len(symbols) - ones[-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        starts = np.zeros_like(places)
        for shift, ones, zeros in self.levels:
            bit = ((symbols >> shift) & 1).astype(bool)
            places, starts = (np.where(bit, zeros + ones[x], x - ones[x]) for x in (places, starts))
        return places - starts


class FmIndex:
    """A sequence of symbols in which phrases are found from their last word to their first."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.counts = WaveletMatrix(self.last)
        self.sampled = order % SAMPLE_STEP == 0
        self.places = np.where(self.sampled, order, 0)

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.counts.rank(symbols, rows)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, place) of each occurrence. Phrases are rows, filled up on their left."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), len(self.last))
        for back in range(1, phrases.shape[1] + 1):
            at = np.flatnonzero((lengths >= back) & (low < high))
            symbols = phrases[at, -back]
            known = symbols < len(self.smaller) - 1
            high[at[~known]] = low[at[~known]]
            at, symbols = at[known], symbols[known]
            low[at], high[at] = self._step(symbols, low[at]), self._step(symbols, high[at])
        counts = np.maximum(high - low, 0)
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(np.arange(len(phrases)), counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Places of suffixes: steps back to the next sampled one, plus its place."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        while len(open_rows := np.flatnonzero(~self.sampled[rows])):
            rows[open_rows] = self._step(self.last[rows[open_rows]], rows[open_rows])
            steps[open_rows] += 1
        return self.places[rows] + steps


class Phrases:
    """The windows of some benchmark items: runs of ``window`` words, or all words of a shorter item."""

    def __init__(self, items: Sequence[tuple[object, str | None]], window: int = WINDOW):
        self.ids = [str(item_id) for item_id, _ in items]
        words = hashed_words([(text or "").encode().lower() for _, text in items])
        self.words = np.unique(words.hashes)
        codes = np.searchsorted(self.words, words.hashes) + FIRST_WORD
        bounds = np.searchsorted(words.text, np.arange(len(items) + 1))
        size = np.minimum(window, np.diff(bounds))
        counts = np.where(size > 0, np.diff(bounds) - size + 1, 0)
        item = np.repeat(np.arange(len(items)), counts)
        start = np.repeat(bounds[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        place = np.arange(window) - window + size[item][:, None]
        rows = np.where(place >= 0, codes[start[:, None] + np.maximum(place, 0)], 0)
        self.rows, phrase = np.unique(rows, axis=0, return_inverse=True)
        self.lengths = np.count_nonzero(self.rows, axis=1)
        phrase, self.item = np.unique(np.stack([phrase.reshape(-1), item]), axis=1)
        self.first_item = np.searchsorted(phrase, np.arange(len(self.rows) + 1))

    def items(self, phrase: int) -> list[str]:
        """Ids of the items that hold a phrase."""
        return [self.ids[item] for item in self.item[self.first_item[phrase] : self.first_item[phrase + 1]]]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, number of its first word) of each occurrence in a shard of documents.

        Only runs of benchmark words that are long enough for a window can hold one, so the index leaves out
        all others.
        """
        code = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        known = self.words[code] == words.hashes
        starts = known.copy()
        starts[1:] &= ~(known[:-1] & (words.text[1:] == words.text[:-1]))
        run = np.cumsum(starts) - 1
        kept = np.flatnonzero(known)
        kept = kept[np.bincount(run[kept])[run[kept]] >= self.lengths.min()] if len(kept) else kept
        if not len(kept):
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        place = np.arange(len(kept)) + np.cumsum(starts[kept])
        symbols = np.full(place[-1] + 2, BREAK, dtype=np.int64)
        symbols[place], symbols[-1] = code[kept] + FIRST_WORD, END
        word = np.zeros(len(symbols), dtype=np.int64)
        word[place] = kept
        phrase, at = FmIndex(symbols).find(self.rows, self.lengths)
        return phrase, word[at]


class Found(NamedTuple):
    """What one text holds: words, words inside benchmark windows, items, and the bytes to remove."""

    n_words: int
    n_hit: int
    items: list[str]
    spans: list[tuple[int, int]]


def search(texts: Sequence[str], blocks: Iterable[Phrases]) -> list[Found]:
    """Looks for all phrases in one shard of texts."""
    words = hashed_words([text.encode().lower() for text in texts])
    cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    items: list[set[str]] = [set() for _ in texts]
    for phrases in blocks:
        phrase, word = phrases.find(words)
        np.add.at(cover, word, 1)
        np.add.at(cover, word + phrases.lengths[phrase], -1)
        for p, t in np.unique(np.stack([phrase, words.text[word]]), axis=1).T.tolist():
            items[t].update(phrases.items(p))
    hit = np.cumsum(cover[:-1]) > 0
    n_words, n_hit = (np.bincount(x, minlength=len(texts)).tolist() for x in (words.text, words.text[hit]))
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    first = hit.copy()
    first[1:] &= ~(hit[:-1] & (words.text[1:] == words.text[:-1]))
    last = hit.copy()
    last[:-1] &= ~(hit[1:] & (words.text[1:] == words.text[:-1]))
    for text, start, end in zip(words.text[first].tolist(), words.start[first].tolist(), words.end[last].tolist()):
        shift = int(words.text_start[text])
        spans[text].append((start - shift, end - shift))
    return [Found(*found) for found in zip(n_words, n_hit, map(sorted, items), spans)]


def phrase_blocks(benchmark: DataFrame, window: int = WINDOW) -> list[str]:
    """Writes the benchmark's phrases to the shared checkpoint folder and returns the files.

    Tasks build them. A file has the phrases of some 4 MB of text, at most 8 MB or one longer item.
    """
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            phrases = Phrases(block, window)
            if len(phrases.rows):
                yield pa.RecordBatch.from_pydict({"phrases": [pickle.dumps(phrases)]})

    path = f"{checkpoint_dir(benchmark.sparkSession)}/phrases-{uuid4().hex}"
    blocks = items.repartition(size // BLOCK_BYTES + 1).mapInArrow(built, "phrases binary")
    blocks.write.option("maxRecordsPerFile", 1).parquet(path)
    return sorted(benchmark.sparkSession.read.schema("phrases binary").parquet(path).inputFiles())


def _blocks(items: Iterable[tuple[object, str | None]]) -> Iterator[list[tuple[object, str | None]]]:
    block, size = [], 0
    for item_id, text in items:
        length = len((text or "").encode())
        if block and size + length > 2 * BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += length
    if block:
        yield block


@lru_cache(maxsize=1)
def _read_block(file: str) -> list[Phrases]:
    """The phrases in a file. A task keeps the last one only, so its memory has a bound whatever the benchmark's size."""
    files, path = FileSystem.from_uri(file)
    return [pickle.loads(block) for block in read_table(path, filesystem=files)["phrases"].to_pylist()]


def _read_blocks(files: Sequence[str]) -> Iterator[Phrases]:
    return (phrases for file in files for phrases in _read_block(file))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the benchmark items whose passages its text repeats.

    Words are runs of ASCII letters, digits and characters outside ASCII; A-Z are lower-cased. A passage is any
    ``window`` words in a row of a ``benchmark`` item (item_id, text), or all words of a shorter item. Returns
    ``n_words``, ``n_hit`` (words inside passages), ``items`` (sorted ids as strings) and ``spans`` (the bytes
    of the UTF-8 text that merged passages take). Null texts have no words; items without words match nothing.
    Other columns are not read.
    """
    files = phrase_blocks(benchmark, window)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for part in text_slices(batch["text"].to_pylist(), SHARD_CHARS) for row in search(part, _read_blocks(files))]
            columns = zip(*rows) if rows else ([], [], [], [])
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            types = (pa.int64(), pa.int64(), pa.list_(pa.string()), spans)
            arrays = [pa.array(list(column), kind) for column, kind in zip(_as_structs(columns), types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", "n_words", "n_hit", "items", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"
    return docs.select("doc_id", "text").mapInArrow(found, schema)


def _as_structs(columns: Iterable[Sequence]) -> Iterator[Sequence]:
    n_words, n_hit, items, spans = columns
    yield from (n_words, n_hit, items)
    yield [[{"start": start, "end": end} for start, end in row] for row in spans]


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with all columns, their texts without the benchmark's passages.

    Only the passages go, and rows of which nothing but passages is left. ``n_chars``, if there, counts the new
    text. Rows without a passage stay as they are.
    """
    files = phrase_blocks(benchmark, window)
    text_at = docs.columns.index("text")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch.column(text_at).to_pylist(), []
            rows = (row for part in text_slices(texts, SHARD_CHARS) for row in search(part, _read_blocks(files)))
            for i, row in enumerate(rows):
                keep.append(row.n_hit == 0 or row.n_hit < row.n_words)
                if row.spans:
                    texts[i] = cut_out(texts[i], row.spans)
            changed = batch.set_column(text_at, batch.schema.field(text_at), pa.array(texts, batch.schema.field(text_at).type))
            yield changed.filter(pa.array(keep, pa.bool_()))

    clean = docs.mapInArrow(cleaned, docs.schema)
    if "n_chars" in docs.columns:
        count = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", count.cast(docs.schema["n_chars"].dataType))
    return clean


def cut_out(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """The text without some spans of its UTF-8 bytes."""
    data, at, parts = text.encode(), 0, []
    for start, end in spans:
        parts.append(data[at:start])
        at = end
    return b"".join([*parts, data[at:]]).decode()


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats the benchmark table, with a digest of the items it repeats."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "benchmark"))
    return find_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
