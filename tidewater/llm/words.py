"""Hashes of the words and word n-grams of many texts at once, on numpy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np

# A word is a run of ASCII digits, lower-case ASCII letters and anything outside ASCII.
IN_WORD = np.array([chr(b).isdigit() or chr(b).islower() or b >= 128 for b in range(128)] + [True] * 128)
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)
BLOCK_BYTES = 1 << 16


class Words(NamedTuple):
    """All words of some texts in order: hash, bytes from ``start`` to ``end`` of ``data``, text's number."""

    data: bytes
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    text_start: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    values = (values ^ (values >> HALF)) * MIXER
    values = (values ^ (values >> HALF)) * MIXER
    return values ^ (values >> HALF)


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of BASE and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        powers = np.full(count, base, dtype=np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def _polynomials(array: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each word the sum of its bytes' values times powers of BASE, from power 0 on.

    It is a difference of running sums, moved back to power 0. The sums take far more room than the text, so they are
    made for BLOCK_BYTES of it at a time, or for one longer word.
    """
    found = np.empty(len(start), dtype=np.uint64)
    first = 0
    while first < len(start):
        begin = start[first]
        last = max(first + 1, int(np.searchsorted(end, begin + BLOCK_BYTES, side="right")))
        block = array[begin : end[last - 1]]
        powers, inverse = _powers(1 << max(BLOCK_BYTES.bit_length() - 1, len(block).bit_length()))
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[block] * powers[: len(block)], out=sums[1:])
        own = slice(first, last)
        found[own] = (sums[end[own] - begin] - sums[start[own] - begin]) * inverse[start[own] - begin]
        first = last
    return found


def hashed_words(texts: Sequence[bytes]) -> Words:
    """Words of UTF-8 texts that are lower-case already."""
    data = b"\n".join([b"", *texts, b""])
    array = np.frombuffer(data, dtype=np.uint8)
    inside = IN_WORD[array]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    hashes = mixed(_polynomials(array, start, end))
    text_start = 1 + np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(data, hashes, start, end, np.searchsorted(text_start, start, side="right") - 1, text_start)


def ngram_sets(texts: Sequence[str], n: int) -> list[np.ndarray]:
    """The sorted set of hashed word n-grams of each text, whatever its case.

    A text of fewer than ``n`` words has one n-gram of them all; one without words has the hash of its
    characters, so that only equal texts match.
    """
    words = hashed_words([text.lower().encode() for text in texts])
    bounds = np.searchsorted(words.text, np.arange(len(texts) + 1))
    grams = rolled(words.hashes, n)
    sets = []
    for text, begin, end in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= n:
            sets.append(np.unique(grams[begin : end - n + 1]))
        elif end > begin:
            sets.append(rolled(words.hashes[begin:end], end - begin))
        else:
            sets.append(np.frombuffer(blake2b(text.encode(), digest_size=8).digest(), dtype=np.uint64))
    return sets


def rolled(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` values."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k : k + count]
    return mixed(total)
