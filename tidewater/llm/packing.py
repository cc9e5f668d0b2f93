"""Packing of tokenised examples into training sequences under several limits at once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.arrays import MergeTable
from tidewater.llm.slices import text_slices

END_ID = 1
CACHED_WORDS = 500_000
ID_BYTES = 4
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, loss_tokens long"


def byte_kinds() -> np.ndarray:
    """What each byte of UTF-8 text is part of. Characters from U+00C0 to U+027F count as letters, later ones as OTHER."""
    kinds = np.full(256, OTHER, dtype=np.uint8)
    kinds[0x21:0x7F] = SIGN
    for kind, chars in (SPACE, b" \t\n\v\f\r"), (DIGIT, b"0123456789"), (OTHER, b"'|"):
        kinds[list(chars)] = kind
    for first, last in (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xBF), (0xC3, 0xC9):
        kinds[first : last + 1] = LETTER
    return kinds


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, pieces of examples, and tokens that bear loss."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class WordEncoder:
    """Ids of whole texts under a vocabulary that drops white space and so encodes each word by itself.

    Words of plain letters, digits and signs are merged on arrays, many at once; words with anything else go
    through the tokenizer library. Either way a word's ids are remembered, and so are those of its parts, which
    other words share.
    """

    PLAIN = re.compile(r"[!-~À-ɏ]+")
    UNUSUAL = re.compile(r"[^\x00-ɏ]")
    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    KINDS = byte_kinds()

    def __init__(self, path: str):
        self.table = MergeTable(path)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        words, ends = self._split([self._lowered(text).encode() for text in texts])
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = words.indices.to_numpy()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        ids = list(map(self.known.get, distinct))
        new = [at for at, found in enumerate(ids) if found is None]
        self._add([distinct[at] for at in new])
        for at in new:
            ids[at] = self.known[distinct[at]]
        return [b"".join(map(ids.__getitem__, places[start:end].tolist())) for start, end in zip([0, *ends], ends)]

    def _lowered(self, text: str) -> str:
        # The vocabulary is lower-case, so fewer words are new if the text is lowered first. Where that could
        # change how marks combine, or a special token's string, the library does it word by word.
        return text if "<|" in text or not text.isascii() and self.UNUSUAL.search(text) else text.lower()

    def _split(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, list[int]]:
        """The words of all texts, and how many there are up to the end of each text.

        Words are also cut between letters, digits and signs, unless they have an apostrophe, a bar or a character
        that is none of these: where such words are cut depends on more than two neighbours.
        """
        data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        kind = self.KINDS[data]
        lead, second = data[:-1], data[1:]
        kind[:-1][(lead == 0xC3) & (second | 0x20 == 0xB7) | (lead == 0xC4) & (second == 0xB0)] = OTHER  # ×, ÷ and İ
        space = kind == SPACE
        if len(other := np.flatnonzero(kind == OTHER)):
            edges = np.flatnonzero(np.diff(space, prepend=True)).reshape(-1, 2)
            uncut = edges[np.unique(np.searchsorted(edges[:, 0], other, side="right") - 1)]
            inside = np.zeros(len(data), dtype=np.int8)
            inside[uncut[:, 0]], inside[uncut[:, 1]] = 1, -1
            kind[np.cumsum(inside, dtype=np.int8) > 0] = OTHER
        first = kind == DIGIT
        first[1:] |= kind[1:] != kind[:-1]
        first[:1] = True
        ends = np.searchsorted(np.flatnonzero(first & ~space), np.cumsum([len(text) + 1 for text in texts]))
        letters = data[~space]
        starts = np.append(np.flatnonzero(first[~space]), len(letters))
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(letters))
        return words.dictionary_encode(), ends.tolist()

    def _add(self, words: list[str]) -> None:
        whole, split, other = set(), {}, []
        for word in words:
            if not self.PLAIN.fullmatch(word) or "<|" in word:
                other.append(word)
            elif word.isalpha() and word == word.lower():
                whole.add(word)
            else:
                split[word] = self.PARTS.findall(word.lower())
        for word, found in zip(other, self.library.encode_batch(other, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype="<u4").tobytes()
        self._add_parts(list(whole.union(*split.values()).difference(self.known)))
        for word, parts in split.items():
            self.known[word] = b"".join(map(self.known.__getitem__, parts))

    def _add_parts(self, parts: list[str]) -> None:
        ids, counts = self.table.encode([part.encode() for part in parts])
        data, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * ID_BYTES).tolist()
        self.known.update((part, data[start:end]) for part, start, end in zip(parts, [0, *ends], ends))


@dataclass
class Piece:
    """Tokens ``start`` to ``start + length`` of one example; the first ``prompt`` tokens of it bear no loss."""

    doc_id: object
    ids: bytes
    prompt: int
    start: int
    length: int

    @property
    def loss(self) -> int:
        return self.length - min(self.length, max(0, self.prompt - self.start))

    def fitting(self, tokens: int, loss: int) -> int:
        """How many tokens from ``start`` on fit into that much room."""
        return min(self.length, tokens, loss + max(0, self.prompt - self.start))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        rest = Piece(self.doc_id, self.ids, self.prompt, self.start + length, self.length - length)
        return Piece(self.doc_id, self.ids, self.prompt, self.start, length), rest


class Packer:
    """Fills one sequence after another from a pool of waiting pieces.

    Among the pieces that fit, the one whose sizes have the largest dot product with the room left goes in
    next: the measure prefers large pieces that use what is still plentiful. With ``cut``, the piece that no
    longer fits is cut to close the gap. The pool is bounded, and so is memory.
    """

    def __init__(self, limits: Limits, cut: bool, pool: int = 1024):
        self.limits, self.cut = limits, cut
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
        self.pieces: list[Piece | None] = [None] * (pool + 1)
        self.sizes = np.full((pool + 1, 3), np.inf)
        self.free = list(range(pool + 1))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Takes in a piece and gives the sequences that are full by now."""
        while piece.length > (n := piece.fitting(self.limits.tokens, self.limits.loss_tokens)):
            whole, piece = piece.cut(n)
            yield [whole]
        self._put(piece)
        if not self.free:
            yield self._fill()

    def rest(self) -> Iterator[list[Piece]]:
        """The sequences of all that still waits. With ``cut``, the last one is cut at powers of two."""
        while len(self.free) < len(self.pieces):
            sequence = self._fill()
            last = self.cut and len(self.free) == len(self.pieces)
            yield from powers_of_two(sequence, self.limits.tokens) if last else [sequence]

    def _put(self, piece: Piece) -> None:
        at = self.free.pop()
        self.pieces[at] = piece
        self.sizes[at] = piece.length, 1, piece.loss

    def _take(self, at: int) -> Piece:
        piece, self.pieces[at] = self.pieces[at], None
        self.sizes[at] = np.inf
        self.free.append(at)
        return piece

    def _fill(self) -> list[Piece]:
        room, sequence = self.most.copy(), []
        while True:
            fits = np.flatnonzero(np.logical_and.reduce([sizes <= most for sizes, most in zip(self.sizes.T, room)]))
            if not len(fits):
                break
            score = self.sizes[fits] @ (room / self.most**2)
            piece = self._take(fits[np.argmax(score)])
            sequence.append(piece)
            room -= (piece.length, 1, piece.loss)
        waiting = np.flatnonzero(np.isfinite(self.sizes[:, 0]))
        if self.cut and len(waiting) and room.min() >= 1:
            longest = self._take(waiting[np.argmax(self.sizes[waiting, 0])])
            piece, left = longest.cut(longest.fitting(int(room[0]), int(room[2])))
            sequence.append(piece)
            if left.length:
                self._put(left)
        return sequence


def powers_of_two(sequence: list[Piece], full: int) -> Iterator[list[Piece]]:
    """The same tokens as sequences whose lengths are powers of two, so that none needs padding."""
    left = sum(piece.length for piece in sequence)
    if left == full:
        yield sequence
        return
    waiting = sequence[::-1]
    while left:
        room = size = 1 << (left.bit_length() - 1)
        part = []
        while room:
            piece = waiting.pop()
            if piece.length > room:
                piece, rest = piece.cut(room)
                waiting.append(rest)
            part.append(piece)
            room -= piece.length
        left -= size
        yield part


def pack_examples(
    examples: DataFrame, vocabulary: str, limits: Limits = Limits(), prompt: str | None = None, cut: bool = True
) -> DataFrame:
    """Packs every row of ``examples`` (doc_id, text) into sequences; one row per piece of an example.

    An example is its text's ids and an end id. With ``prompt``, the name of a text column, the prompt's ids
    come first and bear no loss, as in instruction data. With ``cut=False`` only examples over the limits are
    cut, the others stay whole. ``ids`` holds the piece's token ids, little-endian unsigned 32-bit; ``offset`` is
    the place in the sequence. A sequence is its pieces' ids in the order of their offsets.

    Null texts count as empty, so every row has at least its end id; repeated rows are packed each; other
    columns are not read. Each task packs the rows it reads, without a shuffle, and numbers its sequences
    from its partition's number.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = WordEncoder(vocabulary), Packer(limits, cut)
        sequence_id = TaskContext.get().partitionId() << 33
        end = np.array([END_ID], dtype="<u4").tobytes()

        def table(sequences: list[list[Piece]]) -> pd.DataFrame:
            nonlocal sequence_id
            rows = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    ids = p.ids[p.start * ID_BYTES : (p.start + p.length) * ID_BYTES]
                    rows.append((p.doc_id, p.start, p.length, ids, len(p.ids) // ID_BYTES, sequence_id, offset, p.loss))
                    offset += p.length
                sequence_id += 1
            return pd.DataFrame(rows, columns=names)

        for batch in batches:
            doc_ids = iter(batch["doc_id"])
            prompts = text_slices(batch["prompt"], 0) if prompt else None
            for part in text_slices(batch["text"]):
                full = []
                for body in encoder.encode(part):
                    head = encoder.encode(next(prompts))[0] if prompts else b""
                    data = head + body + end
                    piece = Piece(next(doc_ids), data, len(head) // ID_BYTES, 0, len(data) // ID_BYTES)
                    full.extend(packer.add(piece))
                yield table(full)
        yield table(list(packer.rest()))

    id_type = examples.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(column.split()[0] for column in PIECES.split(", "))]
    columns = ["doc_id", "text", *([F.col(prompt).alias("prompt")] if prompt else [])]
    return examples.select(*columns).mapInPandas(packed, f"doc_id {id_type}, {PIECES}")


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with the vocabulary in the folder that TOKENIZER_DIR names.

    Each piece's ids are given as their CRC-32.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_examples(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    digests = {"ids": F.crc32("ids").alias("ids_crc32")}
    return pieces.select(*(digests.get(name, F.col(name)) for name in pieces.columns))
