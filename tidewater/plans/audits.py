"""Checks across feeds: containers that leave without release, and messages that come too late for a watermark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import iso_instant
from tidewater.operators import Scan, keyed_scan
from tidewater.plans.operations import _ISO_SQL
from tidewater.plans.products import _DECODED_PRODUCTS_SQL
from tidewater.plans.retail import _INVENTORY_FEED_SQL
from tidewater.sources import decode_inventory, decode_products, read_table


def gate_clearance_audit(trucks: DataFrame, inspections: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Every container leaving by truck with its latest inspection by then, and when it was released if it was not yet.

    Departures and inspections of a container stand on one time line, which is scanned both ways.
    """
    leaves = trucks.filter(F.col("containerId") != "").select("truckId", "containerId", iso_instant("departureTime").alias("at"))
    leaves = leaves.filter(F.col("at").isNotNull()).distinct().withColumns({"leaves": F.lit(1), "msg_id": F.lit(None).cast("bigint"), "result": F.lit(None).cast("string")})
    checks = inspections.select(F.lit(None).cast("string").alias("truckId"), "containerId", F.col("timestamp").alias("at"), F.lit(0).alias("leaves"), "msg_id", "result")
    check = F.when(F.col("leaves") == 0, F.struct("at", "msg_id", "result"))
    release = F.when(F.col("result") == "RELEASED", F.col("at"))
    line = keyed_scan(
        leaves.unionByName(checks), ["containerId"], "at", ["at", "leaves"],
        [Scan("check", "max", check), Scan("next_release", "min", release, following=True, inclusive=False)], bucket=bucket,
    )
    clearance = F.when(F.col("check").isNull(), "NOT_INSPECTED").when(F.col("check.result") == "RELEASED", "RELEASED").otherwise("NOT_RELEASED")
    return line.filter(F.col("leaves") == 1).withColumn("clearance", clearance).select(
        "truckId", "containerId", F.col("at").alias("departed_at"), "clearance", F.col("check.result").alias("result"),
        F.col("check.at").alias("inspected_at"), F.when(F.col("clearance") == "NOT_RELEASED", F.col("next_release")).alias("released_at"),
    )


def gate_clearance_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return gate_clearance_audit(read_table(spark, folder, "truck_events"), read_table(spark, folder, "inspection_events"))


GATE_CLEARANCE_AUDIT_SQL = f"""
WITH t AS (SELECT truckId, containerId, {_ISO_SQL.format(c="departureTime")} AS departed_at FROM truck_events WHERE containerId <> ''),
l AS (SELECT DISTINCT * FROM t WHERE departed_at IS NOT NULL),
c AS (SELECT l.*, arg_max(struct_pack(result := i.result, at := i."timestamp"), (i."timestamp", i.msg_id)) FILTER (WHERE i."timestamp" <= departed_at) AS found,
             min(i."timestamp") FILTER (WHERE i."timestamp" > departed_at AND i.result = 'RELEASED') AS next_release
      FROM l LEFT JOIN inspection_events i USING (containerId) GROUP BY ALL)
SELECT truckId, containerId, departed_at,
       CASE WHEN found IS NULL THEN 'NOT_INSPECTED' WHEN found.result = 'RELEASED' THEN 'RELEASED' ELSE 'NOT_RELEASED' END AS clearance,
       found.result AS result, found.at AS inspected_at,
       CASE WHEN found IS NOT NULL AND found.result IS DISTINCT FROM 'RELEASED' THEN next_release END AS released_at
FROM c
"""

# Feeds whose event time is a column of their own.
TIMED_FEEDS = ["container_events", "ship_events", "truck_events", "staff_events", "inspection_events", "payments", "user_activity", "flight_positions"]
# Watermark delays that the stream jobs use, in seconds.
DELAYS = [2, 5, 10, 30, 60]


def watermark_loss(feeds: dict[str, DataFrame], delays: list[int] = DELAYS, bucket: str = "1 hour") -> DataFrame:
    """For each feed and watermark delay, how many messages would come too late.

    ``feeds`` are rows (event_time, broker_ts, msg_id) by name. A message lies behind by the latest event time that
    came before it. Rows are read in order of arrival within ``bucket``-wide parts, so a feed is never in one task.
    """
    named = [rows.filter(F.col("event_time").isNotNull()).select(F.lit(name).alias("feed"), "event_time", "broker_ts", "msg_id") for name, rows in feeds.items()]
    arrivals = keyed_scan(
        reduce(DataFrame.union, named), ["feed"], "broker_ts", ["broker_ts", "msg_id"],
        [Scan("latest_before", "max", F.col("event_time"), inclusive=False)], bucket=bucket,
    )
    behind = F.unix_micros("latest_before") - F.unix_micros("event_time")
    counts = arrivals.groupBy("feed").agg(
        F.count(F.lit(1)).alias("messages"), F.max("event_time").alias("latest_event_time"),
        *(F.count_if(behind > delay * 1_000_000).alias(f"late_{delay}") for delay in delays),
    )
    late = F.explode(F.create_map(*(column for delay in delays for column in (F.lit(delay), F.col(f"late_{delay}")))))
    return counts.select("feed", "messages", "latest_event_time", late.alias("delay_seconds", "late_messages")).select(
        "feed", "delay_seconds", "messages", "late_messages", (F.col("late_messages") / F.col("messages")).alias("late_share"), "latest_event_time"
    )


def watermark_loss_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = {name: read_table(spark, folder, name).withColumnRenamed("timestamp", "event_time") for name in TIMED_FEEDS}
    feeds["product_messages"] = decode_products(read_table(spark, folder, "product_messages"))
    feeds["inventory_messages"] = decode_inventory(read_table(spark, folder, "inventory_messages"))
    return watermark_loss(feeds)


_TIMED_SQL = " UNION ALL ".join(f"""SELECT '{name}' AS feed, "timestamp" AS event_time, broker_ts, msg_id FROM {name}""" for name in TIMED_FEEDS)
WATERMARK_LOSS_SQL = f"""
WITH pt AS ({_DECODED_PRODUCTS_SQL} SELECT msg_id, event_time FROM products),
it AS ({_INVENTORY_FEED_SQL} SELECT msg_id, event_time FROM feed),
a AS ({_TIMED_SQL}
      UNION ALL SELECT 'product_messages', pt.event_time, broker_ts, msg_id FROM product_messages JOIN pt USING (msg_id)
      UNION ALL SELECT 'inventory_messages', it.event_time, broker_ts, msg_id FROM inventory_messages JOIN it USING (msg_id)),
b AS (SELECT *, max(epoch_us(event_time)) OVER (PARTITION BY feed ORDER BY broker_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - epoch_us(event_time) AS behind FROM a WHERE event_time IS NOT NULL)
SELECT feed, delay_seconds::INT AS delay_seconds, count(*) AS messages, count(*) FILTER (WHERE behind > delay_seconds * 1000000) AS late_messages,
       count(*) FILTER (WHERE behind > delay_seconds * 1000000) / count(*) AS late_share, max(event_time) AS latest_event_time
FROM b, (VALUES (2), (5), (10), (30), (60)) t(delay_seconds) GROUP BY ALL
"""
