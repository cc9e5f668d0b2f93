"""Fill-in-the-middle training texts: a text's middle part moves to its end, behind marks that tell the parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK_BYTES = 3
FORMS = np.array(["plain", "psm", "spm"])
PLAIN, PSM, SPM = range(3)
PLAIN_FROM, SPM_BELOW = 90, 20  # per cent
SLICE_BYTES = 8_000_000


class Texts:
    """The bytes of many texts in a row; text i lies from ``ends[i]`` to ``ends[i + 1]``."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.data, self.ends = data, ends

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """The texts of an Arrow column, null as an empty text."""
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, ends, data = column.buffers()
        ends = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
        return cls(data[ends[0] : ends[-1]], ends - ends[0])

    def column(self) -> pa.Array:
        buffers = [pa.py_buffer(self.ends.astype(np.int64)), pa.py_buffer(self.data)]
        return pa.LargeStringArray.from_buffers(len(self.ends) - 1, *buffers).cast(pa.string())

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """(place, text) of every mark, in order."""
        data = self.data
        at = np.flatnonzero(data[:-2] == PREFIX[0])
        at = at[(data[at + 2] == PREFIX[2]) & np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
        text = np.searchsorted(self.ends, at, side="right") - 1
        whole = at + MARK_BYTES <= self.ends[text + 1]
        return at[whole], text[whole]


def displacement(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """How far each of ``size`` bytes moves, if those from ``starts[i]`` up to the next start move by ``shifts[i]``.

    Each start notes only the change from the shift before it; the running sum of the changes gives every byte's own.
    """
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))
    return np.cumsum(change[:-1])


def rearranged(texts: Texts, cuts: np.ndarray, form: np.ndarray) -> Texts:
    """Every text in its form. ``cuts`` holds, for each text, the places where its middle begins and ends."""
    begin, end, moved = texts.ends[:-1], texts.ends[1:], form != PLAIN
    ends = texts.ends + MARK_BYTES * np.concatenate([[0], np.cumsum(3 * moved)])
    prefix, middle, suffix = np.diff(np.column_stack([begin, cuts, end])).T
    first = np.where(form == SPM, suffix, prefix)  # length of the part that comes first
    last = ends[1:] - middle
    places = np.column_stack([
        np.select([form == PSM, form == SPM], [ends[:-1] + MARK_BYTES, ends[:-1] + 2 * MARK_BYTES + suffix], ends[:-1]),
        np.where(moved, last, ends[:-1] + prefix),
        np.select([form == PSM, form == SPM], [ends[:-1] + 2 * MARK_BYTES + prefix, ends[:-1] + MARK_BYTES], ends[:-1] + prefix + middle),
    ])
    starts = np.column_stack([begin, cuts])
    shift = displacement(starts.ravel(), (places - starts).ravel(), len(texts.data))
    data = np.empty(ends[-1], dtype=np.uint8)
    data[np.arange(len(shift)) + shift] = texts.data
    psm = (form == PSM)[moved, None]
    one, two = np.frombuffer(PREFIX, np.uint8), np.frombuffer(SUFFIX, np.uint8)
    for place, mark in (
        (ends[:-1], np.where(psm, one, two)),
        (ends[:-1] + MARK_BYTES + first, np.where(psm, two, one)),
        (last - MARK_BYTES, np.frombuffer(MIDDLE, np.uint8)),
    ):
        data[place[moved, None] + np.arange(MARK_BYTES)] = mark
    return Texts(data, ends)


def put_back(texts: Texts, form: np.ndarray) -> Texts:
    """The texts that ``rearranged`` was given, read from what it made of them and their forms alone."""
    begin, end, moved = texts.ends[:-1], texts.ends[1:], form != PLAIN
    place, text = texts.marks()
    place = place[moved[text]].reshape(-1, 3)  # a moved text has each mark once
    sections = np.column_stack([begin, end, end, end])  # a plain text is all prefix
    sections[moved] = np.column_stack([place + MARK_BYTES, end[moved]])
    stops = np.column_stack([end, end, end])
    stops[moved] = np.column_stack([place[:, 1:], end[moved]])
    # Where prefix, middle and suffix stand: third is always the middle.
    order = np.where((form == SPM)[:, None], [1, 2, 0], [0, 2, 1])
    source = np.take_along_axis(sections[:, :3], order, axis=1)
    length = np.take_along_axis(stops - sections[:, :3], order, axis=1)
    ends = np.concatenate([[0], np.cumsum(length.sum(axis=1))])
    starts = np.cumsum(length.ravel()) - length.ravel()
    shift = displacement(starts, source.ravel() - starts, int(ends[-1]))
    return Texts(texts.data[np.arange(len(shift)) + shift], ends)


def code_points(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Place of the first byte of every code point and, at last, the end; and each text's first one in that list."""
    starts = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    return starts, np.searchsorted(starts[:-1], texts.ends)


def in_slices(work: Callable[[pa.RecordBatch], pa.RecordBatch], text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for Arrow batches, in slices of at most 8 MB of text or one longer text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, filled = 0, 0
            for row, size in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)):
                if row > begin and filled + size > SLICE_BYTES:
                    yield work(batch.slice(begin, row - begin))
                    begin, filled = row, 0
                filled += size
            if begin < batch.num_rows:
                yield work(batch.slice(begin))

    return run


def _rearrange(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts.of(batch.column("text"))
    draws = np.stack([batch.column(f"draw{i}").to_numpy() for i in range(4)])
    starts, first = code_points(texts)
    count = np.diff(first)
    cuts = np.sort(draws[:2] % (count + 1), axis=0).T
    marked = np.bincount(texts.marks()[1], minlength=len(count)) > 0
    form = np.where(draws[3] % 100 < SPM_BELOW, SPM, PSM)
    form[(count == 0) | marked | (draws[2] % 100 >= PLAIN_FROM)] = PLAIN
    places = np.clip(starts[first[:-1, None] + cuts], texts.ends[:-1, None], texts.ends[1:, None])
    made = rearranged(texts, places, form)
    chars = [pa.array(c, mask=form == PLAIN) for c in (cuts[:, 0], cuts[:, 1] - cuts[:, 0])]
    columns = [batch.column("doc_id"), pa.array(count), pa.array(FORMS[form]), *chars, made.column()]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _restore(batch: pa.RecordBatch) -> pa.RecordBatch:
    form = np.searchsorted(FORMS, batch.column("form").to_numpy(zero_copy_only=False).astype(str))
    restored = put_back(Texts.of(batch.column("output")), form).column()
    return pa.RecordBatch.from_arrays([*batch.columns, restored], [*batch.schema.names, "restored"])


def draw(doc_id: Column, seed: int, number: int) -> Column:
    """A number from 0 up to 2^32 that hangs only on the document's id and ``seed``; there are eight of them."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Each text of ``documents`` (doc_id, text) cut in three at two random places, with its middle moved to the end.

    ``output`` holds prefix, suffix and middle (form "psm"), suffix, prefix and middle ("spm", a fifth of them), each
    behind its mark, or the text as it was ("plain", a tenth). Texts that are empty or hold a mark already stay plain,
    so that ``restored_texts`` can always undo it. ``n``, ``prefix_chars`` and ``middle_chars`` count code points; the
    last two are null for plain ones. The draws hang on ``seed`` and doc_id alone.

    Null texts are empty texts, and a null doc_id is drawn for like an empty one. Rows that repeat stay, with equal
    results. Other columns are not read. Texts are worked on in slices of 8 MB, or one longer text at a time.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    drawn = documents.select("doc_id", "text", *(draw(F.col("doc_id"), seed, i).alias(f"draw{i}") for i in range(4)))
    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    return drawn.mapInArrow(in_slices(_rearrange, "text"), schema)


def restored_texts(examples: DataFrame) -> DataFrame:
    """Adds ``restored``, the original text, to ``examples`` (form, output, ...) from ``fill_in_middle``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in examples.schema)
    return examples.mapInArrow(in_slices(_restore, "output"), f"{schema}, restored string")


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in their form for training, as digests of that text and of the original rebuilt from it."""
    examples = restored_texts(fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet")))
    digests = [F.sha2(F.col(name), 256).alias(f"{name}_sha256") for name in ("output", "restored")]
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
