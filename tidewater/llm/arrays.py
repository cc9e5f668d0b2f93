"""Byte-pair merging of many words at once on numpy arrays."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np

NO_MERGE = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each of the 256 bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class MergeTable:
    """The merges of a byte-level BPE vocabulary file, held as sorted arrays.

    Words are kept as one flat array of symbols with the start of each word. In every round each word
    applies its own lowest-rank pair, so the number of rounds follows the longest word and not the
    number of words.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.size = max(vocab.values()) + 1
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.inner = np.array([vocab[s] for s in byte_symbols()], dtype=np.int64)
        self.last = np.array([vocab[s + end] for s in byte_symbols()], dtype=np.int64)
        # A symbol that two rules make can take part in a rule of lower rank than the one that made it just
        # now. Then only the leftmost occurrence may merge in a round, as the others may no longer be there.
        first_use = np.full(self.size, NO_MERGE, dtype=np.int64)
        for side in (0, 1):
            np.minimum.at(first_use, np.array([vocab[p[side]] for p in pairs]), np.arange(len(pairs)))
        self.alone = first_use[self.merged] < np.arange(len(pairs))

    def encode(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes)[sizes > 0] - 1
        symbols[ends] = self.last[data[ends]]
        return self._merge(symbols, sizes)

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        done: list[tuple[np.ndarray, np.ndarray]] = []  # word of each symbol, symbol
        word = np.repeat(np.arange(len(sizes)), sizes)
        rank = self._pair_ranks(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            first = np.ones(len(symbols), dtype=bool)
            np.not_equal(word[1:], word[:-1], out=first[1:])
            starts = np.flatnonzero(first)
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(symbols)))
            keep = best != NO_MERGE
            done.append((word[~keep], symbols[~keep]))
            at = np.flatnonzero((rank == best) & keep)
            at = at[self._independent(at, word[at], rank[at])]
            symbols[at] = self.merged[rank[at]]
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            merged = place[at]
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            rank[changed] = self._pair_ranks(symbols, word, changed)
        if not done:
            return np.empty(0, dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pairs that start at ``at``, NO_MERGE where that is a word's last symbol."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[found] == keys) & (word[at] == word[after]) & (after > at), self.ranks[found], NO_MERGE)

    def _independent(self, at: np.ndarray, word: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Which of the places merge now: every second one in a run like "aaaa", or the leftmost of a word."""
        new_run = np.ones(len(at), dtype=bool)
        new_run[1:] = (np.diff(at) != 1) | (word[1:] != word[:-1])
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
        leftmost = np.ones(len(at), dtype=bool)
        leftmost[1:] = word[1:] != word[:-1]
        return np.where(self.alone[rank], leftmost, (np.arange(len(at)) - run_start) % 2 == 0)
