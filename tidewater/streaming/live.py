"""Answers kept up to date batch by batch, in folders that only grow.

A batch writes what it adds to an answer. Should it run again after a failure, it writes the same once more, and
readers take one attempt of each batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import Scan, bucket_for, keyed_scan
from tidewater.operators.windows import global_sessions, merged_sessions
from tidewater.plans.containers import ORDER, is_in_port, port_changes
from tidewater.streaming.sinks import newest_rows


def add_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Writes what a batch adds and gives it as written, so that nothing that follows computes it again."""
    target = f"{path}/batch={batch_id}/attempt={uuid4().hex}"
    rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def added(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """What all batches have added, or those before ``before``: one attempt of each."""
    if before == 0:
        return spark.createDataFrame([], schema)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    # Of a batch's attempts the last in this order stays.
    attempts = dict(sorted(re.search(r"/batch=(\d+)/attempt=(\w+)/[^/]+$", file).groups() for file in files))
    wanted = [f"{path}/batch={batch}/attempt={attempt}" for batch, attempt in attempts.items() if before is None or int(batch) < before]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def _new_messages(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """A batch's messages that no batch before has kept under ``path``, each once."""
    messages = batch.dropDuplicates(["msg_id"])
    if batch_id == 0:
        return messages
    # The ids of all batches before outgrow a broadcast, however small their files are.
    return messages.join(added(batch.sparkSession, path, "msg_id long", batch_id).hint("merge"), "msg_id", "left_anti")


def _in_batches(stream: DataFrame, add: Callable[[DataFrame, int], None], path: str, checkpoint: str, trigger: dict | None,
                copies: bool = False) -> StreamingQuery:
    """Starts a query that keeps every batch under ``path`` and hands it to ``add``, unless it has no rows and is not the first.

    With ``copies`` the stream may bring a message again, however late, and only its first row is kept.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = add_batch(_new_messages(batch, path, batch_id) if copies else batch, path, batch_id)
        if batch_id == 0 or not rows.isEmpty():
            add(rows, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.foreachBatch(write).start()


# --------------------------------------------------------------------------- containers in port


_STATUSES = "msg_id long, containerId string, timestamp timestamp, in_port boolean"


def count_in_port(events: DataFrame, watermark: str, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """``plans.containers.in_port_count`` live: counts for every event, once the watermark has passed it.

    An aggregate by event time holds the events until then. So each batch follows all batches before, and counts on
    from the latest status that they left of every container. ``in_port_counts`` reads the answer.
    """
    rows = events.select("msg_id", "containerId", "timestamp", is_in_port().alias("in_port")).withWatermark("timestamp", watermark)
    passed = rows.groupBy("msg_id", "containerId", "timestamp").agg(F.max("in_port").alias("in_port"))

    def add(batch: DataFrame, batch_id: int) -> None:
        newest = lambda statuses: newest_rows(statuses, ["containerId"], ["timestamp", "msg_id"])
        known = newest(added(batch.sparkSession, f"{path}/statuses", _STATUSES, batch_id))
        total = known.where("in_port").count()
        rows = known.withColumn("new", F.lit(False)).unionByName(batch.withColumn("new", F.lit(True)))
        # The running sum reads the changes twice.
        changes = port_changes(rows, distinct_on=None).where("new").select("msg_id", "containerId", "timestamp", "change")
        changes = add_batch(changes, f"{path}/changes", batch_id)
        counted = keyed_scan(changes, [], "timestamp", ORDER, [Scan("so_far", "sum", F.col("change"))], bucket=bucket_for(batch, "timestamp"))
        counts = counted.select("msg_id", "containerId", "timestamp", (F.col("so_far") + total).alias("in_port_count"))
        add_batch(counts, f"{path}/counts", batch_id)
        add_batch(newest(batch), f"{path}/statuses", batch_id)

    return _in_batches(passed, add, f"{path}/rows", checkpoint, trigger)


def in_port_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts that ``count_in_port`` has written so far."""
    return added(spark, f"{path}/counts", "msg_id long, containerId string, timestamp timestamp, in_port_count long")


# --------------------------------------------------------------------------- port-wide sessions


_WEIGHTS = """part_start timestamp, part_end timestamp, shipId string, location string,
    weighed long, total_kg double, max_kg double, min_kg double"""


def sum_weight_sessions(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, gap: str = "2 minutes") -> StreamingQuery:
    """Weights per ship and location within the sessions of every batch's own rows.

    More rows can extend such a session or merge it with others, but never split it, so ``weight_sessions`` can put
    them together as they stand.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        sessions = global_sessions(batch, "timestamp", gap)
        parts = [F.col("session_start").alias("part_start"), F.col("session_end").alias("part_end")]
        weights = sessions.groupBy(*parts, "shipId", "location").agg(
            F.count("weightKg").alias("weighed"), F.sum("weightKg").alias("total_kg"), F.max("weightKg").alias("max_kg"), F.min("weightKg").alias("min_kg")
        )
        add_batch(weights, f"{path}/weights", batch_id)

    rows = events.select("msg_id", "timestamp", "shipId", "location", "weightKg")
    return _in_batches(rows, add, f"{path}/rows", checkpoint, trigger, copies=True)


def weight_sessions(spark: SparkSession, path: str) -> DataFrame:
    """``plans.containers.container_weight_sessions`` from the batches so far.

    A late row may have extended a session, or closed the gap between two, which are then one.
    """
    weights = added(spark, f"{path}/weights", _WEIGHTS)
    # A session can hold most rows, so its few spans go to them.
    rows = weights.join(F.broadcast(merged_sessions(weights, "part_start", "part_end")), ["part_start", "part_end"])
    return rows.groupBy("session_start", "session_end", "shipId", "location").agg(
        F.try_divide(F.sum("total_kg"), F.sum("weighed")).alias("avg_weight_kg"),
        F.max("max_kg").alias("max_weight_kg"),
        F.min("min_kg").alias("min_weight_kg"),
    )


# --------------------------------------------------------------------------- yard dwell

_HANDLING = "msg_id long, containerId string, timestamp timestamp, yard string, delivered boolean"
_PAIRS = "yard string, minute timestamp, pairs decimal(38,0), micros decimal(38,0)"
#: A touched container is looked up among kept rows if a batch has no more of them than this; else all kept rows are scanned.
LOOKED_UP = 10_000


def _new_pairs(kept: DataFrame, batch: DataFrame) -> DataFrame:
    """Pairs of an unload and a later delivery, and their micros, per yard and minute: those with a row of ``batch``.

    A new unload goes with all later deliveries of its container, a kept one with the new deliveries only. Time runs
    backwards in the scan, so that later deliveries are the rows before.
    """
    rows = kept.withColumn("new", F.lit(False)).unionByName(batch.withColumn("new", F.lit(True)))
    rows = rows.withColumn("us", F.unix_micros("timestamp")).withColumn("back", F.timestamp_micros(-F.col("us")))
    unloads = rows.where("yard IS NOT NULL").select("containerId", "back", "us", "new", "yard", F.lit(False).alias("delivery"))
    deliveries = rows.where("delivered").select("containerId", "back", "us", "new", F.lit(None).cast("string").alias("yard"), F.lit(True).alias("delivery"))
    one, micros = F.lit(1).cast("bigint"), F.col("us").cast("decimal(38,0)")
    fresh = F.col("delivery") & F.col("new")
    scans = [
        Scan("n", "sum", F.when(F.col("delivery"), one)), Scan("sum_us", "sum", F.when(F.col("delivery"), micros)),
        Scan("new_n", "sum", F.when(fresh, one)), Scan("new_sum_us", "sum", F.when(fresh, micros)),
    ]
    scanned = keyed_scan(unloads.unionByName(deliveries), ["containerId"], "back", ["back", "delivery"], scans, bucket="1 week")
    pairs = scanned.where(~F.col("delivery")).select(
        "yard", F.window(F.timestamp_micros("us"), "1 minute").start.alias("minute"), F.col("us").cast("decimal(19,0)").alias("us"),
        F.when(F.col("new"), F.col("n")).otherwise(F.col("new_n")).alias("n"),
        F.when(F.col("new"), F.col("sum_us")).otherwise(F.col("new_sum_us")).alias("sum_us"),
    )
    between = F.col("sum_us") - F.col("n").cast("decimal(18,0)") * F.col("us")
    sums = pairs.where("n > 0").groupBy("yard", "minute").agg(F.sum("n").alias("pairs"), F.sum(between).alias("micros"))
    return sums.select("yard", "minute", F.col("pairs").cast("decimal(38,0)"), F.col("micros").cast("decimal(38,0)"))


def sum_yard_dwell(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """``plans.containers.yard_dwell`` live: every batch adds the pairs that its unloads and deliveries make.

    A delivery counts for all earlier unloads of its container, however old, so these rows are kept for good.
    ``yard_dwell_means`` reads the answer.
    """
    yard = F.when(F.col("eventType") == "UNLOAD", F.col("location")).alias("yard")
    rows = events.select("msg_id", "containerId", "timestamp", yard, F.col("status").eqNullSafe("DELIVERED").alias("delivered"))

    def add(batch: DataFrame, batch_id: int) -> None:
        kept = added(batch.sparkSession, f"{path}/rows", _HANDLING, batch_id)
        touched = batch.select("containerId").distinct().limit(LOOKED_UP + 1)
        if batch_id and touched.count() <= LOOKED_UP:
            kept = kept.join(F.broadcast(touched), "containerId", "left_semi")
        add_batch(_new_pairs(kept, batch), f"{path}/pairs", batch_id)

    return _in_batches(rows.where("yard IS NOT NULL OR delivered"), add, f"{path}/rows", checkpoint, trigger, copies=True)


def yard_dwell_means(spark: SparkSession, path: str) -> DataFrame:
    """Mean seconds from unloading to delivery per yard and minute, from the pairs added so far."""
    sums = added(spark, f"{path}/pairs", _PAIRS).groupBy("yard", "minute").agg(F.sum("pairs").alias("pairs"), F.sum("micros").alias("micros"))
    return sums.where(F.col("pairs") > 0).select(
        F.lit("yard_dwell").alias("label"),
        "yard",
        F.col("minute").alias("window_start"),
        (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        (F.col("micros").cast("double") / F.col("pairs").cast("double") / 1_000_000.0).alias("metric_value"),
    )
