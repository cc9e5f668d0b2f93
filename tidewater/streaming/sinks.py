"""Streaming sinks.

* ``json_records`` / ``publish`` / ``write_topic``: rows as JSON messages (nulls kept), keyed for compaction.
* ``upsert_batches`` / ``read_upserted``: an upsert table as an append-only log of
  micro-batches, of which readers keep the newest row per key.
* ``replace_output`` / ``read_output``: an answer over all rows so far, anew after every micro-batch.
* ``write_jdbc`` / ``upsert_jdbc``: relational sinks per micro-batch.
* ``hourly_json_files``: rows as JSON files in hourly folders, exactly once through the file sink log.
* ``fan_out``: one micro-batch to several sinks, computed once.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from uuid import uuid4
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions import utc_text


def json_records(df: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """``(key, value)`` JSON text columns; null fields are written as null, not dropped."""
    opts = {"ignoreNullFields": "false"}
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), opts)
    key = F.to_json(F.struct(*[F.col(c) for c in key_cols]), opts) if key_cols else F.lit(None).cast("string")
    return df.select(key.alias("key"), value.alias("value"))


def start(writer_df: DataFrame, checkpoint: str, fmt: str = "memory", output_mode: str = "append", trigger: dict | None = None,
          options: dict | None = None, query_name: str | None = None, path: str | None = None) -> StreamingQuery:
    """Start a restartable query: state and progress live in ``checkpoint`` (default trigger: every 10 s)."""
    w = writer_df.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"processingTime": "10 seconds"}))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if query_name:
        w = w.queryName(query_name)
    return w.start(path) if path else w.start()


def write_console(df: DataFrame, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Print rows (or changelog updates in update mode) to the console."""
    return start(df, checkpoint, fmt="console", output_mode=output_mode, options={"truncate": "false"})


def publish(df: DataFrame, servers: str, topic: str, key_cols: list[str] | None = None) -> None:
    """Publish the rows of a table, or of one micro-batch, as JSON messages."""
    writer = json_records(df, key_cols).write.format("kafka")
    writer.option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str, key_cols: list[str] | None = None,
                output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream's rows as JSON messages; with ``key_cols`` and update mode a compacted topic keeps the last value per key."""
    return start(
        json_records(df, key_cols), checkpoint, fmt="kafka", output_mode=output_mode, trigger=trigger,
        options={"kafka.bootstrap.servers": servers, "topic": topic},
    )


def newest_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Each key's row with the greatest ``order`` columns; a null key is a key like any other."""
    newest = F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("__newest")
    return rows.groupBy(*keys).agg(newest).select("__newest.*")


def upsert_batches(df: DataFrame, path: str, keys: list[str], checkpoint: str, output_mode: str = "update",
                   trigger: dict | None = None, order: list[str] | None = None) -> StreamingQuery:
    """Keep the newest row per key in a Parquet upsert log at ``path``.

    ``order`` names the columns that tell which of a key's rows is newest, for example
    ``["broker_ts", "msg_id"]``. Leave it out for an aggregation in update mode, which gives one
    row a key and batch; then the latest batch counts.

    Each micro-batch lands in ``path/batch=<id>``. A batch that is replayed after a
    restart lands beside its first attempt with the same rows, and ``read_upserted``
    takes one row a key, the newest.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = newest_rows(batch, keys, order) if order else batch.dropDuplicates(keys)
        rows.write.mode("append").parquet(os.path.join(path, f"batch={batch_id}"))

    return df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"processingTime": "10 seconds"})
    ).foreachBatch(write).start()


def read_upserted(spark: SparkSession, path: str, keys: list[str], order: list[str] | None = None,
                  deleted: Column | None = None) -> DataFrame:
    """The current state of an upsert log: for each key its newest row, by ``order`` and then by batch.

    Keys whose newest row meets ``deleted`` are gone.
    """
    state = newest_rows(spark.read.parquet(path), keys, [*(order or []), "batch"]).drop("batch")
    return state if deleted is None else state.filter(~deleted)


def replace_output(df: DataFrame, job: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Answer ``job`` over all rows so far after every micro-batch, each time in place of the answer before.

    For answers that new rows can withdraw, such as rows above a mean. The rows are kept under ``path/rows``, the
    answers under ``path/answers``; ``read_output`` gives the newest. ``job`` must not mind copies of a message.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/rows")
        answer = job(batch.sparkSession.read.schema(batch.schema).parquet(f"{path}/rows"))
        answer.write.parquet(f"{path}/answers/version={batch_id}/attempt={uuid4().hex}")

    return df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"processingTime": "10 seconds"})
    ).foreachBatch(write).start()


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """The newest answer of ``replace_output``."""
    answers = spark.read.parquet(f"{path}/answers")
    newest = answers.agg(F.max(F.struct("version", "attempt")).alias("newest"))
    return answers.join(F.broadcast(newest), F.struct("version", "attempt") == F.col("newest")).drop("version", "attempt", "newest")


def late_rows_dropped(query: StreamingQuery) -> int:
    """Rows that a query's windows refused as too late, over the batches it still remembers."""
    return sum(int(state["numRowsDroppedByWatermark"]) for batch in query.recentProgress for state in batch["stateOperators"])


def write_jdbc(df: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None) -> StreamingQuery:
    """Append every micro-batch to a relational table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").jdbc(url, table, properties=properties or {})

    return df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: list[str], checkpoint: str, properties: dict | None = None,
                output_mode: str = "update") -> StreamingQuery:
    """Upsert every micro-batch into a relational table by primary key.

    The batch goes to a staging table of this query, then one ``MERGE`` statement
    moves it into the target inside the database, so each batch is applied
    atomically. Null keys match each other.
    """
    props = properties or {}
    staging = f"{table}_staging_{crc32(checkpoint.encode()):08x}"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").jdbc(url, staging, properties=props)
        cols = batch.columns
        on = " AND ".join(f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in keys)
        sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
        ins = ", ".join(cols)
        vals = ", ".join(f"s.{c}" for c in cols)
        stmt = (
            f"MERGE INTO {table} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({ins}) VALUES ({vals})"
        )
        jvm = batch.sparkSession.sparkContext._jvm
        conn = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
        try:
            conn.createStatement().executeUpdate(stmt)
        finally:
            conn.close()

    return df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write).start()


def hourly_json_files(df: DataFrame, path: str, checkpoint: str, ts_col: str, trigger: dict | None = None,
                      max_records_per_file: int = 100_000) -> StreamingQuery:
    """Write rows as JSON files in hourly folders (``hour=yyyy-MM-dd--HH``) of ``ts_col``.

    The file sink records committed files in its log under ``path``, so a
    restart from ``checkpoint`` does not produce duplicate files.
    """
    out = df.withColumn("hour", utc_text(ts_col, "yyyy-MM-dd--HH"))
    return (
        out.writeStream.format("json")
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("hour")
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start(path)
    )


def fan_out(df: DataFrame, writers: list[Callable[[DataFrame, int], None]], checkpoint: str, output_mode: str = "append",
            trigger: dict | None = None) -> StreamingQuery:
    """Send each micro-batch to several sinks; the batch is persisted so it is computed once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for w in writers:
                w(batch, batch_id)
        finally:
            batch.unpersist()

    return df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"processingTime": "10 seconds"})
    ).foreachBatch(write).start()
