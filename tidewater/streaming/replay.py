"""Landed tables read again as streams, from their first file to the end of the stream.

A stream never ends by itself, so rows that wait for event time to pass them would wait for ever. ``Replay`` first
runs a query over all files. Then it adds one closing row to each table's stream, just late enough that event time
comes to stand at the table's latest timestamp, and runs the query on from where it was.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tidewater.session import DEFAULT_CONF, stream_checkpoint
from tidewater.sources.tables import read_stream_table, read_table

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
#: A replay goes on from its last batch only, and its state can be as large as its tables.
SMALL_STATE = {"spark.sql.streaming.minBatchesToRetain": "2", "spark.sql.streaming.stateStore.rocksdb.compression": "zstd"}
BROADCASTS, KNOWN_BROADCASTS = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
ONCE = {"availableNow": True}
#: A batch has work of its own besides its rows, such as reading what earlier ones kept, so large tables come in larger batches.
BATCHES = 6


def file_time() -> Column:
    """When the file that a row was read from was written."""
    return F.col("_metadata.file_modification_time").alias("file_time")


def lateness_ms(rows: DataFrame) -> int:
    """How far, in milliseconds, a row of (file_time, seen_at) can lie behind rows that were read before it.

    Files are read in order of their time, and those of one time in any order. A watermark with this delay drops no
    row; it stays a millisecond behind the last one, as a row at the watermark is late. Only one row a file is put in
    order.
    """
    files = rows.groupBy("file_time").agg(F.min("seen_at").alias("first"), F.max("seen_at").alias("last"))
    so_far = F.max("last").over(Window.orderBy("file_time").rowsBetween(Window.unboundedPreceding, 0))
    behind = files.select((F.unix_micros(so_far) - F.unix_micros("first")).alias("behind"))
    return -(-(behind.agg(F.max("behind")).first()[0] or 0) // 1000) + 1


class Replay:
    """Replays tables of ``folder`` as streams. Progress, state and results lie in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.work = stream_checkpoint(spark, f"replay-{uuid4().hex}")
        self.checkpoint, self.results = os.path.join(self.work, "progress"), os.path.join(self.work, "results")
        self.closing: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """A table as a stream of at most ``BATCHES`` batches of whole files."""
        files = len(read_table(self.spark, self.folder, name).inputFiles())
        return read_stream_table(self.spark, self.folder, name, max(1, -(-files // BATCHES)))

    def stream(self, name: str) -> tuple[DataFrame, str]:
        """A table with a ``timestamp`` as a stream that can be closed, and the watermark delay that drops none of its rows."""
        table = read_table(self.spark, self.folder, name)
        delay = lateness_ms(table.select(file_time(), F.col("timestamp").alias("seen_at")))
        # Timers go off, and waiting rows go on, two milliseconds after their own.
        end = F.max("timestamp") + F.expr(f"INTERVAL '{(delay + 2) / 1000:.3f}' SECOND")
        times = {"timestamp", "broker_ts"}
        row = [
            (F.col("end") if f.name in times else F.lit(-1 if f.dataType == LongType() and f.name == "msg_id" else None)).cast(f.dataType).alias(f.name)
            for f in table.schema
        ]
        self.closing[name] = table.agg(end.alias("end")).where("end is not null").select(*row)
        path = self._closing_path(name)
        table.limit(0).write.parquet(path)
        closing = self.spark.readStream.schema(table.schema).parquet(path)
        return self.table(name).unionByName(closing), f"{delay} milliseconds"

    def _closing_path(self, name: str) -> str:
        return os.path.join(self.work, "closing", name)

    def run(self, start: Callable[[], StreamingQuery], stateful: bool = True) -> None:
        """Runs the query that ``start`` starts, with trigger ``ONCE`` and ``checkpoint``, to the end of its streams.

        State is kept in as many parts as the cluster has cores. A query without state joins its batches with what
        earlier ones wrote. Packed files tell little of their rows' size, so it broadcasts only what was measured.
        """
        conf = self.spark.conf
        if stateful:
            wanted = {STATE_STORE: DEFAULT_CONF[STATE_STORE], PARTITIONS: str(self.spark.sparkContext.defaultParallelism), **SMALL_STATE}
        else:
            wanted = {BROADCASTS: "-1", KNOWN_BROADCASTS: conf.get(KNOWN_BROADCASTS, None) or conf.get(BROADCASTS)}
        before = {key: conf.get(key, None) for key in wanted}
        for key, value in wanted.items():
            conf.set(key, value)
        try:
            start().awaitTermination()
            if self.closing:
                for name, row in self.closing.items():
                    row.write.mode("append").parquet(self._closing_path(name))
                start().awaitTermination()
        finally:
            for key, value in before.items():
                conf.unset(key) if value is None else conf.set(key, value)

    def rows(self, answers: DataFrame) -> DataFrame:
        """All rows that a streaming query gives until its streams end."""
        writer = answers.writeStream.format("parquet").option("checkpointLocation", self.checkpoint).trigger(**ONCE)
        self.run(lambda: writer.start(self.results))
        return self.spark.read.schema(answers.schema).parquet(self.results)
