"""Exact token counts of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import MergeTable
from tidewater.llm.slices import text_slices

# The words into which byte-level vocabularies of this family cut a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 500_000
CONTEXT_TOKENS = 1024


class TokenCounter:
    """Counts tokens; each new word is merged once and its count remembered."""

    def __init__(self, path: str):
        self.table = MergeTable(path)
        with open(path, encoding="utf-8") as file:
            special = [token["content"] for token in json.load(file).get("added_tokens", [])]
        longest_first = sorted(special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if special else None
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. A special token's string inside a text is one token."""
        split = [self._words(text) for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*(words for words, _ in split)).difference(self.known))
        if new:
            self.known.update(zip(new, self.table.encode([word.encode() for word in new])[1].tolist()))
        return [sum(map(self.known.__getitem__, words)) + marks for words, marks in split]

    def _words(self, text: str) -> tuple[list[str], int]:
        marks = self.special.findall(text) if self.special else []
        if not marks:
            return WORDS.findall(text), 0
        return [word for part in self.special.split(text) for word in WORDS.findall(part)], len(marks)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): UTF-8 bytes, tokens, and whether tokens exceed ``limit``.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can read. A null text counts
    as empty (0 tokens), repeated rows each give a row, other columns are not read. Texts are counted whole;
    long ones are taken one at a time, so memory follows the longest text.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            counts = [n for part in text_slices(batch["text"]) for n in counter.count(part)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": counts})

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text", size.alias("n_bytes"))
        .mapInPandas(counted, f"doc_id {id_type}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
