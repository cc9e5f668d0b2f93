"""Landed topics as tables.

Each topic is landed as a Parquet table with the broker's ``msg_id`` and
``broker_ts``. A broker may deliver a message twice; the copies are equal in
every column, so de-duplication is by ``msg_id`` alone.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed topic or dimension as a batch DataFrame (columns are pruned by the plan)."""
    return spark.read.parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The same table as a file stream with its declared (file) schema, replayed from the start.

    A table landed as a folder of files is watched as that folder; a table
    landed as one file is read by watching its folder for that file name.
    """
    path = table_path(folder, name)
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark lists the files, as the folder can be in a store that only Spark reads.
    if [os.path.basename(file) for file in table.inputFiles()] == [os.path.basename(path)]:
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def distinct_messages(df: DataFrame, *co_keys: str) -> DataFrame:
    """One row per ``msg_id``.

    ``co_keys`` are columns that every copy shares (for example the key a later
    window partitions on). Adding them lets the de-duplication run inside that
    later partitioning instead of needing a shuffle of its own.

    On a stream (which must carry an event-time watermark, as windowed jobs
    need anyway) copies are dropped with ``dropDuplicatesWithinWatermark``: a
    message id is kept in state only for the watermark delay, since copies
    arrive right after the original.
    """
    if df.isStreaming:
        return df.dropDuplicatesWithinWatermark([*co_keys, "msg_id"])
    return df.dropDuplicates([*co_keys, "msg_id"])


def is_delete_row(df: DataFrame, keep=("msg_id", "shipId", "timestamp", "broker_ts")) -> Column:
    """True for an upsert-stream delete: every column but the key and broker fields is null."""
    others = [F.col(c).isNull() for c in df.columns if c not in keep]
    out = F.lit(True)
    for c in others:
        out = out & c
    return out


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Bounded text files as a table of lines (column ``value``)."""
    return spark.read.text(path)
