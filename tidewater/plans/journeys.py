"""Where containers have been: journeys rebuilt from handling events, delivery forecasts, and the cargo inside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import Scan, asof_join, keyed_scan
from tidewater.plans.common import as_of_or_latest, hours_between, with_scalar
from tidewater.plans.containers import ORDER
from tidewater.plans.products import _DECODED_PRODUCTS_SQL
from tidewater.session import cut_lineage
from tidewater.sources import decode_products, distinct_messages, is_delete_row, read_table

STAGES = {"gate_in_at": "GATE_IN", "loaded_at": "LOAD", "unloaded_at": "UNLOAD", "delivered_at": "DELIVERED"}


def container_journeys(events: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Each container's journeys, numbered: when it passed each stage, where it was last seen, hours to delivery.

    A DELIVERED event ends a journey, and the container's next event begins another. So an event's journey is the
    number of deliveries before it, plus one: a running sum that splits busy containers by time.
    """
    delivered = (F.col("eventType") == "DELIVERED").cast("bigint")
    rows = keyed_scan(
        events.select("msg_id", "containerId", "eventType", "location", "timestamp"),
        ["containerId"], "timestamp", ORDER, [Scan("ended", "sum", delivered, inclusive=False)], bucket=bucket, distinct_on=["msg_id"],
    )
    journeys = rows.groupBy("containerId", (F.col("ended") + 1).alias("journey_no")).agg(
        F.min("timestamp").alias("started_at"),
        *(F.min(F.when(F.col("eventType") == kind, F.col("timestamp"))).alias(name) for name, kind in STAGES.items()),
        F.max(F.struct(*ORDER, "location")).alias("last"),
        F.count(F.lit(1)).alias("events"),
    )
    return journeys.select(
        "containerId", "journey_no", "started_at", *STAGES, F.col("last.location").alias("last_location"), "events",
        hours_between("started_at", "delivered_at").alias("journey_hours"),
    )


def container_journeys_job(spark: SparkSession, folder: str) -> DataFrame:
    return container_journeys(read_table(spark, folder, "container_events"))


CONTAINER_JOURNEYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM container_events),
n AS (SELECT *, 1 + coalesce(count(*) FILTER (WHERE eventType = 'DELIVERED') OVER (
               PARTITION BY containerId ORDER BY "timestamp", msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey_no FROM d),
j AS (SELECT containerId, journey_no, min("timestamp") AS started_at,
             min("timestamp") FILTER (WHERE eventType = 'GATE_IN') AS gate_in_at,
             min("timestamp") FILTER (WHERE eventType = 'LOAD') AS loaded_at,
             min("timestamp") FILTER (WHERE eventType = 'UNLOAD') AS unloaded_at,
             min("timestamp") FILTER (WHERE eventType = 'DELIVERED') AS delivered_at,
             arg_max(struct_pack(location), ("timestamp", msg_id)).location AS last_location, count(*) AS events
      FROM n GROUP BY ALL)
SELECT *, (epoch_us(delivered_at) - epoch_us(started_at)) / 3600000000.0 AS journey_hours FROM j
"""


def delivery_forecast(events: DataFrame) -> DataFrame:
    """When each unloaded container that still waits will be delivered, from longer waits at the same yard.

    ``expected_at`` and ``late_at`` are reached by half and by nine tenths of the comparable waits. Waits are put on a
    time line per yard, in buckets, where a running count gives each its place. So a forecast is a lookup by place,
    and a busy yard's waits never have to be sorted in one task.
    """
    journeys = container_journeys(events).filter(F.col("unloaded_at").isNotNull())
    now = as_of_or_latest(events, "timestamp", None)
    until = F.coalesce("delivered_at", "__as_of")
    waits = cut_lineage(with_scalar(journeys, now).select(
        "containerId", "journey_no", F.col("last_location").alias("yard"), "unloaded_at",
        F.col("delivered_at").isNull().cast("int").alias("waiting"),
        (F.unix_micros(until) - F.unix_micros("unloaded_at")).alias("wait"),
    ))
    past = F.when(F.col("waiting") == 0, F.lit(1).cast("bigint"))
    placed = keyed_scan(
        waits.withColumn("length", F.timestamp_micros("wait")), ["yard"], "length", ["length", "waiting", "containerId", "journey_no"],
        [Scan("place", "sum", past), Scan("longer", "sum", past, following=True, inclusive=False)], bucket="10 minutes",
    )
    open_waits = placed.filter(F.col("waiting") == 1).withColumn("longer", F.when(F.col("yard").isNull(), 0).otherwise(F.col("longer")))
    lengths = placed.filter((F.col("waiting") == 0) & F.col("yard").isNotNull()).select("yard", "place", F.col("wait").alias("reached"))
    # The share s of n waits is reached at the wait in place ceil(s * n) after those that are no longer.
    goals = F.create_map(F.lit("expected"), F.floor((F.col("longer") + 1) / 2), F.lit("late"), F.floor((9 * F.col("longer") + 9) / 10))
    wanted = open_waits.filter(F.col("longer") > 0).select("containerId", "journey_no", "yard", "place", F.explode(goals).alias("goal", "steps"))
    wanted = wanted.withColumn("place", F.col("place") + F.col("steps")).join(lengths, ["yard", "place"])
    reached = wanted.groupBy("containerId", "journey_no").agg(
        *(F.max(F.when(F.col("goal") == goal, F.col("reached"))).alias(goal) for goal in ("expected", "late"))
    )
    after = lambda wait: F.timestamp_micros(F.unix_micros("unloaded_at") + F.col(wait))
    return open_waits.join(reached, ["containerId", "journey_no"], "left").select(
        "containerId", "journey_no", "yard", "unloaded_at", (F.col("wait") / 3_600_000_000.0).alias("waited_hours"),
        F.col("longer").cast("bigint").alias("comparable_waits"), after("expected").alias("expected_at"), after("late").alias("late_at"),
    )


def delivery_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_forecast(read_table(spark, folder, "container_events"))


DELIVERY_FORECAST_SQL = f"""
WITH journeys AS ({CONTAINER_JOURNEYS_SQL}),
u AS (SELECT *, epoch_us(unloaded_at) AS since FROM journeys WHERE unloaded_at IS NOT NULL),
past AS (SELECT last_location AS yard, epoch_us(delivered_at) - since AS wait FROM u WHERE delivered_at IS NOT NULL),
w AS (SELECT u.*, last_location AS yard, (SELECT max(epoch_us("timestamp")) FROM container_events) - since AS wait FROM u WHERE delivered_at IS NULL),
c AS (SELECT w.containerId, w.journey_no, list_sort(list(past.wait)) AS waits
      FROM w JOIN past ON past.yard = w.yard AND past.wait > w.wait GROUP BY ALL)
SELECT w.containerId, w.journey_no, w.yard, w.unloaded_at, w.wait / 3600000000.0 AS waited_hours,
       coalesce(len(c.waits), 0)::BIGINT AS comparable_waits,
       make_timestamptz(since + c.waits[(len(c.waits) + 1) // 2]) AS expected_at,
       make_timestamptz(since + c.waits[(9 * len(c.waits) + 9) // 10]) AS late_at
FROM w LEFT JOIN c USING (containerId, journey_no)
"""


def cargo_trace(products_raw: DataFrame, containers: DataFrame, ships: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """For every product event, its container's record at that moment and the state then of the ship on that record.

    Two as-of joins in a row: the first finds the container event, whose shipId is the key of the second. A deleted
    ship counts as none. Values are those of the record found and never come from older ones.
    """
    decoded = decode_products(products_raw).filter(F.col("event_time").isNotNull())
    products = distinct_messages(
        decoded.select("msg_id", "productId", F.col("status").alias("productStatus"), F.col("event_time").alias("timestamp"), "containerId")
    )
    boxes = asof_join(products, containers, "containerId", "timestamp", "msg_id", ["location", "status", "shipId"], bucket=bucket)
    found = boxes.select(
        *products.columns, F.col("version.location").alias("location"), F.col("version.status").alias("containerStatus"),
        F.col("version.shipId").alias("shipId"),
    )
    states = ships.select("shipId", "timestamp", "msg_id", "status", "berthId", is_delete_row(ships).alias("deleted"))
    traced = asof_join(found, states, "shipId", "timestamp", "msg_id", ["status", "berthId", "deleted"], bucket=bucket)
    there = ~F.col("version.deleted")
    return traced.select(
        "msg_id", "productId", "productStatus", F.col("timestamp").alias("event_time"), "containerId", "location", "containerStatus", "shipId",
        F.when(there, F.col("version.status")).alias("shipStatus"), F.when(there, F.col("version.berthId")).alias("berthId"),
    )


def cargo_trace_job(spark: SparkSession, folder: str) -> DataFrame:
    return cargo_trace(*(read_table(spark, folder, name) for name in ("product_messages", "container_events", "ship_events")))


CARGO_TRACE_SQL = _DECODED_PRODUCTS_SQL + """,
p AS (SELECT * FROM products WHERE event_time IS NOT NULL),
b AS (SELECT p.msg_id, arg_max(struct_pack(location := c.location, status := c.status, shipId := c.shipId), (c."timestamp", c.msg_id)) AS box
      FROM p JOIN container_events c ON c.containerId = p.containerId AND c."timestamp" <= p.event_time GROUP BY p.msg_id),
s AS (SELECT p.msg_id, arg_max(struct_pack(status := s.status, berthId := s.berthId), (s."timestamp", s.msg_id)) AS ship
      FROM p JOIN b USING (msg_id) JOIN ship_events s ON s.shipId = b.box.shipId AND s."timestamp" <= p.event_time GROUP BY p.msg_id)
SELECT p.msg_id, p.productId, p.status AS productStatus, p.event_time, p.containerId, b.box.location AS location,
       b.box.status AS containerStatus, b.box.shipId AS shipId, s.ship.status AS shipStatus, s.ship.berthId AS berthId
FROM p LEFT JOIN b USING (msg_id) LEFT JOIN s USING (msg_id)
"""
