"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, documents, folder of the tables) and returns the documents it keeps, with all their
columns; the last returns sequences. ``run`` writes every stage's result as Parquet in the shared checkpoint folder
and reads it again, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.decontamination import without_passages
from tidewater.llm.near_duplicates import one_of_each
from tidewater.llm.packing import pack_examples
from tidewater.llm.quality import good_documents
from tidewater.llm.secrets import without_secrets
from tidewater.session import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts benchmark passages out of the texts."""
    return without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", remove_benchmarks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, from the documents table."""
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
