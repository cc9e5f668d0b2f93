"""Container handling jobs: throughput, spikes, yard congestion, sessions, deadlines,
in-port occupancy, current status, ship enrichment, product matching and yard dwell.

Input: ``container_events`` (one row per handling event, keyed by containerId).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import Scan, asof_join, bucket_for, global_sessions, interval_join, keyed_scan, last_where, windowed_agg
from tidewater.plans.common import as_of_or_latest, hours_between, with_scalar
from tidewater.plans.products import _DECODED_PRODUCTS_SQL
from tidewater.sources import decode_products, distinct_messages, is_delete_row, read_table

ORDER = ["timestamp", "msg_id"]


# --------------------------------------------------------------------------- throughput and spikes


def container_throughput(events: DataFrame, size: str = "1 minute") -> DataFrame:
    """Handling events per eventType in tumbling windows."""
    return windowed_agg(distinct_messages(events), "timestamp", size, ["eventType"], [F.count(F.lit(1)).alias("total_events")])


def container_throughput_job(spark: SparkSession, folder: str) -> DataFrame:
    return container_throughput(read_table(spark, folder, "container_events"))


CONTAINER_THROUGHPUT_SQL = """
SELECT eventType,
       to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS window_start,
       to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60 + 60) AS window_end,
       count(*) AS total_events
FROM (SELECT DISTINCT * FROM container_events)
GROUP BY ALL
"""


def container_spikes(events: DataFrame, size: str = "60 seconds", slide: str = "10 seconds", threshold: int = 500) -> DataFrame:
    """Sliding-window event counts per eventType with a spike flag."""
    counts = windowed_agg(
        distinct_messages(events), "timestamp", size, ["eventType"], [F.count(F.lit(1)).alias("total_events")], slide=slide
    )
    return counts.withColumn("is_spike", F.col("total_events") > F.lit(threshold))


def container_spikes_job(spark: SparkSession, folder: str) -> DataFrame:
    return container_spikes(read_table(spark, folder, "container_events"))


CONTAINER_SPIKES_SQL = """
WITH d AS (SELECT DISTINCT * FROM container_events),
w AS (
  SELECT eventType, (floor(epoch_us("timestamp") / 10000000) - k) * 10 AS ws
  FROM d, range(0, 6) t(k)
)
SELECT eventType, to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end,
       count(*) AS total_events, count(*) > 500 AS is_spike
FROM w GROUP BY eventType, ws
"""


def yard_congestion(events: DataFrame, size: str = "10 minutes", slide: str = "1 minute", threshold: int = 10) -> DataFrame:
    """Yard locations with more than ``threshold`` events in a sliding window."""
    rows = distinct_messages(events.filter(F.col("location").isNotNull()))
    counts = windowed_agg(rows, "timestamp", size, ["location"], [F.count(F.lit(1)).alias("event_count")], slide=slide)
    return counts.filter(F.col("event_count") > F.lit(threshold))


def yard_congestion_job(spark: SparkSession, folder: str) -> DataFrame:
    return yard_congestion(read_table(spark, folder, "container_events"))


YARD_CONGESTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM container_events WHERE location IS NOT NULL),
w AS (SELECT location, (floor(epoch_us("timestamp") / 60000000) - k) * 60 AS ws FROM d, range(0, 10) t(k))
SELECT location, to_timestamp(ws) AS window_start, to_timestamp(ws + 600) AS window_end, count(*) AS event_count
FROM w GROUP BY location, ws HAVING count(*) > 10
"""


# --------------------------------------------------------------------------- sessions


def container_weight_sessions(events: DataFrame, gap: str = "2 minutes") -> DataFrame:
    """Weight statistics per ship and location inside global activity sessions."""
    s = global_sessions(distinct_messages(events), "timestamp", gap)
    return s.groupBy("session_start", "session_end", "shipId", "location").agg(
        F.avg("weightKg").alias("avg_weight_kg"),
        F.max("weightKg").alias("max_weight_kg"),
        F.min("weightKg").alias("min_weight_kg"),
    )


def container_weight_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return container_weight_sessions(read_table(spark, folder, "container_events"))


CONTAINER_WEIGHT_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM container_events),
t AS (SELECT DISTINCT "timestamp" AS ts FROM d),
g AS (SELECT ts, CASE WHEN lag(ts) OVER (ORDER BY ts) IS NULL
                        OR epoch_us(ts) - epoch_us(lag(ts) OVER (ORDER BY ts)) > 120000000 THEN 1 ELSE 0 END AS nw FROM t),
s AS (SELECT ts, sum(nw) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
b AS (SELECT sid, min(ts) AS session_start, max(ts) + INTERVAL 2 MINUTE AS session_end FROM s GROUP BY sid)
SELECT b.session_start, b.session_end, d.shipId, d.location,
       avg(d.weightKg) AS avg_weight_kg, max(d.weightKg) AS max_weight_kg, min(d.weightKg) AS min_weight_kg
FROM d JOIN s ON d."timestamp" = s.ts JOIN b USING (sid)
GROUP BY ALL
"""


# --------------------------------------------------------------------------- deadlines


def container_delay_alerts(events: DataFrame, within: str = "24 hours", as_of=None, bucket: str = "1 hour") -> DataFrame:
    """LOADs with no DELIVERED of the same container within ``within``.

    A LOAD sets the deadline (replacing a pending one); a DELIVERED at or before
    the deadline clears it. A LOAD alerts when the next LOAD/DELIVERED of its
    container comes after the deadline (or never) and the deadline is before
    ``as_of`` (default: the latest event time).
    """
    moments = as_of_or_latest(events, "timestamp", as_of)
    rows = events.filter(F.col("eventType").isin("LOAD", "DELIVERED")).select("msg_id", "containerId", "eventType", "timestamp")
    nxt = keyed_scan(
        rows,
        ["containerId"],
        "timestamp",
        ORDER,
        [Scan("__next", "min", F.struct("timestamp", "msg_id"), following=True, inclusive=False)],
        bucket=bucket,
        distinct_on=["msg_id"],
    )
    loads = nxt.filter(F.col("eventType") == "LOAD").withColumn("deadline", F.col("timestamp") + F.expr(f"INTERVAL {within}"))
    alerts = with_scalar(loads, moments).filter(
        (F.col("__next").isNull() | (F.col("__next.timestamp") > F.col("deadline"))) & (F.col("deadline") < F.col("__as_of"))
    )
    return alerts.select(
        F.col("msg_id").alias("load_msg_id"), "containerId", F.col("timestamp").alias("load_time"), "deadline"
    )


def container_delay_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return container_delay_alerts(read_table(spark, folder, "container_events"))


CONTAINER_DELAY_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM container_events),
m AS (SELECT max("timestamp") AS as_of FROM d),
r AS (SELECT msg_id, containerId, eventType, "timestamp",
             lead("timestamp") OVER (PARTITION BY containerId ORDER BY "timestamp", msg_id) AS nts
      FROM d WHERE eventType IN ('LOAD', 'DELIVERED'))
SELECT msg_id AS load_msg_id, containerId, "timestamp" AS load_time, "timestamp" + INTERVAL 24 HOUR AS deadline
FROM r, m
WHERE eventType = 'LOAD' AND (nts IS NULL OR nts > "timestamp" + INTERVAL 24 HOUR)
  AND "timestamp" + INTERVAL 24 HOUR < m.as_of
"""


# --------------------------------------------------------------------------- occupancy and status


def in_port_count(events: DataFrame, bucket: str = "1 hour", global_bucket: str | int | None = None) -> DataFrame:
    """After each event (global order: timestamp, msg_id), containers whose latest status is IN_PORT.

    Each event changes its container's in-port state by -1, 0 or +1 relative to
    the container's previous event (a keyed scan); the count is the global
    running sum of those changes (a bucketed global scan).
    """
    delta = port_changes(events.select("msg_id", "containerId", "timestamp", is_in_port().alias("in_port")), bucket)
    total = keyed_scan(
        delta, [], "timestamp", ORDER, [Scan("in_port_count", "sum", F.col("change"))], bucket=global_bucket or bucket_for(events, "timestamp")
    )
    return total.select("msg_id", "containerId", "timestamp", F.col("in_port_count").cast("bigint"))


def is_in_port() -> Column:
    """Whether a container event leaves its container in port."""
    return F.coalesce(F.col("status") == "IN_PORT", F.lit(False))


def port_changes(rows: DataFrame, bucket: str = "1 hour", distinct_on: tuple[str, ...] | None = ("msg_id",)) -> DataFrame:
    """Adds ``change``: by how much a row's ``in_port`` changes the number of containers in port.

    Drops copies, which are equal in ``distinct_on``.
    """
    prev = keyed_scan(
        rows,
        ["containerId"],
        "timestamp",
        ORDER,
        [Scan("__prev", "max", F.struct("timestamp", "msg_id", "in_port"), inclusive=False)],
        bucket=bucket,
        distinct_on=distinct_on,
    )
    before = F.coalesce(F.col("__prev.in_port"), F.lit(False))
    return prev.withColumn("change", F.col("in_port").cast("bigint") - before.cast("bigint")).drop("__prev")


def in_port_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return in_port_count(read_table(spark, folder, "container_events"))


IN_PORT_COUNT_SQL = """
WITH d AS (SELECT DISTINCT * FROM container_events),
s AS (SELECT msg_id, containerId, "timestamp", coalesce(status = 'IN_PORT', false)::INT AS cur,
             coalesce(lag(coalesce(status = 'IN_PORT', false)::INT) OVER (PARTITION BY containerId ORDER BY "timestamp", msg_id), 0) AS prv
      FROM d)
SELECT msg_id, containerId, "timestamp",
       sum(cur - prv) OVER (ORDER BY "timestamp", msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS in_port_count
FROM s
"""


def in_port_overstay(events: DataFrame, limit: str = "24 hours", as_of=None) -> DataFrame:
    """Containers whose latest event (at or before ``as_of``) is IN_PORT and older than ``limit``.

    One row per container, not per event; a repeated IN_PORT restarts the age.
    """
    # The latest row is a max, which repeated deliveries do not change: no de-duplication needed.
    d = events
    moments = as_of_or_latest(d, "timestamp", as_of)
    latest = (
        with_scalar(d.select("containerId", "timestamp", "msg_id", "status"), moments)
        .filter(F.col("timestamp") <= F.col("__as_of"))
        .groupBy("containerId")
        .agg(F.max(F.struct("timestamp", "msg_id", "status")).alias("__last"), F.first("__as_of").alias("__as_of"))
    )
    out = latest.filter(
        (F.col("__last.status") == "IN_PORT") & (F.col("__last.timestamp") + F.expr(f"INTERVAL {limit}") < F.col("__as_of"))
    )
    return out.select(
        "containerId",
        F.col("__last.timestamp").alias("in_port_since"),
        hours_between(F.col("__last.timestamp"), F.col("__as_of")).alias("hours_in_port"),
    )


def in_port_overstay_job(spark: SparkSession, folder: str) -> DataFrame:
    return in_port_overstay(read_table(spark, folder, "container_events"))


IN_PORT_OVERSTAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM container_events),
m AS (SELECT max("timestamp") AS as_of FROM d),
l AS (SELECT containerId, arg_max(struct_pack(status), ("timestamp", msg_id)).status AS status, max("timestamp") AS since
      FROM d GROUP BY containerId)
SELECT containerId, since AS in_port_since, (epoch_us(m.as_of) - epoch_us(since)) / 3600000000.0 AS hours_in_port
FROM l, m WHERE status = 'IN_PORT' AND epoch_us(m.as_of) - epoch_us(since) > 86400000000
"""

CONTAINER_COLUMNS = ["msg_id", "shipId", "size", "weightKg", "sealNumber", "eventType", "location", "status", "timestamp"]


def container_current_status(events: DataFrame) -> DataFrame:
    """The newest event of each container (greatest timestamp, then msg_id).

    A ``max`` over a struct led by the order columns: partial aggregation keeps
    one candidate per container per map task, so a hot container is cheap.
    """
    latest = events.groupBy("containerId").agg(F.max(F.struct("timestamp", "msg_id", *CONTAINER_COLUMNS[1:-1])).alias("__l"))
    return latest.select("containerId", *[F.col(f"__l.{c}").alias(c) for c in CONTAINER_COLUMNS])


def container_current_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return container_current_status(read_table(spark, folder, "container_events"))


CONTAINER_CURRENT_STATUS_SQL = """
SELECT containerId, l.msg_id, l.shipId, l.size, l.weightKg, l.sealNumber, l.eventType, l.location, l.status, l."timestamp"
FROM (SELECT containerId, arg_max(struct_pack(msg_id, shipId, size, weightKg, sealNumber, eventType, location, status, "timestamp"),
                                  ("timestamp", msg_id)) AS l
      FROM container_events GROUP BY containerId)
"""


# --------------------------------------------------------------------------- enrichment and matching


def container_ship_enrichment(containers: DataFrame, ships: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Each container event with the ship version in force at its time (as-of join).

    Ship events are an upsert stream keyed by shipId; a delete row is a version
    meaning "no ship". ``utilization_ratio`` = weightKg / (capacityTEU × 1000).
    """
    versions = ships.select("shipId", "timestamp", "msg_id", "capacityTEU", "status", is_delete_row(ships).alias("is_deleted"))
    j = asof_join(
        containers, versions, "shipId", "timestamp", "msg_id", ["capacityTEU", "status", "is_deleted"], bucket=bucket, distinct_on="msg_id"
    )
    live = F.col("version").isNotNull() & ~F.col("version.is_deleted")
    cap = F.when(live, F.col("version.capacityTEU").cast("double"))
    return j.select(
        "msg_id",
        "containerId",
        "shipId",
        "size",
        "weightKg",
        cap.alias("capacityTEU"),
        F.when(cap != 0, F.col("weightKg") / (cap * F.lit(1000.0))).alias("utilization_ratio"),
        F.when(live, F.col("version.status")).alias("shipStatus"),
        "location",
        F.col("status").alias("containerStatus"),
        "timestamp",
    )


def container_ship_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    return container_ship_enrichment(read_table(spark, folder, "container_events"), read_table(spark, folder, "ship_events"))


CONTAINER_SHIP_ENRICHMENT_SQL = """
WITH f AS (SELECT DISTINCT * FROM container_events),
s AS (SELECT DISTINCT * FROM ship_events),
v AS (SELECT shipId, "timestamp" AS vts, msg_id AS vid, capacityTEU, status AS vstatus,
             (imoNumber IS NULL AND name IS NULL AND flag IS NULL AND capacityTEU IS NULL AND totalContainers IS NULL
              AND eventType IS NULL AND berthId IS NULL AND arrivalTime IS NULL AND departureTime IS NULL AND status IS NULL) AS del
      FROM s),
m AS (SELECT f.msg_id, arg_max(struct_pack(capacityTEU := v.capacityTEU, vstatus := v.vstatus, del := v.del), (v.vts, v.vid)) AS ver
      FROM f JOIN v ON f.shipId = v.shipId AND v.vts <= f."timestamp" GROUP BY f.msg_id)
SELECT f.msg_id, f.containerId, f.shipId, f.size, f.weightKg,
       CASE WHEN NOT m.ver.del THEN m.ver.capacityTEU::DOUBLE END AS capacityTEU,
       CASE WHEN NOT m.ver.del AND m.ver.capacityTEU <> 0 THEN f.weightKg / (m.ver.capacityTEU * 1000.0) END AS utilization_ratio,
       CASE WHEN NOT m.ver.del THEN m.ver.vstatus END AS shipStatus,
       f.location, f.status AS containerStatus, f."timestamp"
FROM f LEFT JOIN m USING (msg_id)
"""


def product_container_match(products_raw: DataFrame, containers: DataFrame, band: str = "5 minutes") -> DataFrame:
    """Product and container events of the same container within ``band`` of each other (inclusive)."""
    # Decode first, then drop copies: the shuffle then carries typed fields, not the JSON text.
    p = distinct_messages(decode_products(products_raw).filter(F.col("event_time").isNotNull() & F.col("containerId").isNotNull()))
    p = p.select(
        F.col("msg_id").alias("product_msg_id"),
        "productId",
        "name",
        "category",
        "quantity",
        F.col("status").alias("product_status"),
        F.col("event_time").alias("product_time"),
        F.col("containerId").alias("p_container"),
    )
    c = distinct_messages(containers).select(
        F.col("msg_id").alias("container_msg_id"),
        "containerId",
        "location",
        "sealNumber",
        F.col("status").alias("container_status"),
        F.col("timestamp").alias("container_time"),
    )
    j = interval_join(p, c, "p_container", "containerId", "product_time", "container_time", band, band)
    return j.select(
        "product_msg_id",
        "container_msg_id",
        "productId",
        "name",
        "category",
        "quantity",
        "product_status",
        "product_time",
        "containerId",
        "location",
        "sealNumber",
        "container_status",
        "container_time",
    )


def product_container_match_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_container_match(read_table(spark, folder, "product_messages"), read_table(spark, folder, "container_events"))


PRODUCT_CONTAINER_MATCH_SQL = _DECODED_PRODUCTS_SQL + """
SELECT p.msg_id AS product_msg_id, c.msg_id AS container_msg_id, p.productId, p.name, p.category, p.quantity,
       p.status AS product_status, p.event_time AS product_time, c.containerId, c.location, c.sealNumber,
       c.status AS container_status, c."timestamp" AS container_time
FROM products p JOIN (SELECT DISTINCT * FROM container_events) c
  ON p.containerId = c.containerId AND abs(epoch_us(c."timestamp") - epoch_us(p.event_time)) <= 300000000
WHERE p.event_time IS NOT NULL
"""


# --------------------------------------------------------------------------- yard dwell (start -> later delivery)


def _yard_pairs(events: DataFrame, start_type: str, late_after: str | None, bucket: str) -> DataFrame:
    """Per start row: number of later DELIVERED rows of its container and the sum of their epoch micros.

    All (start, later delivery) pairs are summarised without emitting them:
    a suffix scan over the container's timeline counts and sums the delivered
    rows after each start. With ``late_after``, a probe placed at
    ``start + late_after`` counts the pairs slower than that.
    """
    d = events
    delivered = d.filter(F.col("status") == "DELIVERED").select(
        "containerId", "msg_id", F.col("timestamp").alias("__t"), F.lit(0).alias("__kind"), F.lit("d").alias("__role"),
        F.lit(None).cast("string").alias("yard"), F.lit(None).cast("timestamp").alias("__start"),
    )
    starts = d.filter((F.col("eventType") == start_type) & F.col("location").isNotNull())
    start_rows = starts.select(
        "containerId", "msg_id", F.col("timestamp").alias("__t"), F.lit(1).alias("__kind"), F.lit("s").alias("__role"),
        F.col("location").alias("yard"), F.col("timestamp").alias("__start"),
    )
    parts = [delivered, start_rows]
    if late_after:
        parts.append(
            starts.select(
                "containerId", "msg_id", (F.col("timestamp") + F.expr(f"INTERVAL {late_after}")).alias("__t"), F.lit(1).alias("__kind"),
                F.lit("p").alias("__role"), F.col("location").alias("yard"), F.col("timestamp").alias("__start"),
            )
        )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    is_d = F.col("__kind") == 0
    scanned = keyed_scan(
        u,
        ["containerId"],
        "__t",
        ["__t", "__kind"],
        [
            Scan("__n", "sum", F.when(is_d, F.lit(1)).cast("bigint"), following=True, inclusive=False),
            Scan("__sum_us", "sum", F.when(is_d, F.unix_micros("__t").cast("decimal(38,0)")), following=True, inclusive=False),
        ],
        bucket=bucket,
        distinct_on=["__role", "msg_id"],
    )
    return scanned.filter(F.col("__kind") == 1)


def _yard_windows(pairs: DataFrame, size: str) -> DataFrame:
    return pairs.withColumn("__w", F.window("__start", size))


def yard_dwell(events: DataFrame, start_type: str = "UNLOAD", label: str = "yard_dwell", size: str = "1 minute", bucket: str = "1 hour") -> DataFrame:
    """Mean seconds from a start row to every later DELIVERED row of the container,
    per start yard and tumbling window of the start time."""
    pairs = _yard_windows(_yard_pairs(events, start_type, None, bucket), size)
    # Sums of epoch microseconds outgrow 64 bits after some thousand deliveries.
    secs_us = F.col("__sum_us") - F.col("__n").cast("decimal(18,0)") * F.unix_micros("__start").cast("decimal(19,0)")
    g = pairs.groupBy("yard", "__w").agg(F.sum("__n").alias("__pairs"), F.sum(secs_us).alias("__us"))
    return g.filter(F.col("__pairs") > 0).select(
        F.lit(label).alias("label"),
        "yard",
        F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        (F.col("__us").cast("double") / F.col("__pairs") / F.lit(1_000_000.0)).alias("metric_value"),
    )


def yard_turnaround(events: DataFrame, size: str = "1 minute", bucket: str = "1 hour") -> DataFrame:
    """Mean seconds from a LOAD to every later delivery of the container, per load yard and window."""
    return yard_dwell(events, start_type="LOAD", label="yard_turnaround", size=size, bucket=bucket)


def yard_delay_percent(events: DataFrame, late_after: str = "86400 seconds", size: str = "1 minute", bucket: str = "1 hour") -> DataFrame:
    """Percent of UNLOAD-to-later-delivery pairs slower than ``late_after``, per unload yard and window."""
    pairs = _yard_windows(_yard_pairs(events, "UNLOAD", late_after, bucket), size)
    g = pairs.groupBy("yard", "__w").agg(
        F.sum(F.when(F.col("__role") == "s", F.col("__n"))).alias("__pairs"),
        F.sum(F.when(F.col("__role") == "p", F.col("__n"))).alias("__late"),
    )
    return g.filter(F.col("__pairs") > 0).select(
        F.lit("yard_delay_percent").alias("label"),
        "yard",
        F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        (F.lit(100.0) * F.coalesce(F.col("__late"), F.lit(0)) / F.col("__pairs")).alias("metric_value"),
    )


def yard_dwell_job(spark: SparkSession, folder: str) -> DataFrame:
    return yard_dwell(read_table(spark, folder, "container_events"))


def yard_turnaround_job(spark: SparkSession, folder: str) -> DataFrame:
    return yard_turnaround(read_table(spark, folder, "container_events"))


def yard_delay_percent_job(spark: SparkSession, folder: str) -> DataFrame:
    return yard_delay_percent(read_table(spark, folder, "container_events"))


def _yard_sql(start_type: str, label: str, metric: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT * FROM container_events),
s AS (SELECT containerId, location AS yard, "timestamp" AS st FROM d WHERE eventType = '{start_type}' AND location IS NOT NULL),
e AS (SELECT containerId, "timestamp" AS et FROM d WHERE status = 'DELIVERED'),
p AS (SELECT yard, floor(epoch_us(st) / 60000000) * 60 AS ws, (epoch_us(et) - epoch_us(st)) / 1000000.0 AS secs
      FROM s JOIN e USING (containerId) WHERE et > st)
SELECT '{label}' AS label, yard, to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end, {metric} AS metric_value
FROM p GROUP BY yard, ws
"""


YARD_DWELL_SQL = _yard_sql("UNLOAD", "yard_dwell", "avg(secs)")
YARD_TURNAROUND_SQL = _yard_sql("LOAD", "yard_turnaround", "avg(secs)")
YARD_DELAY_PERCENT_SQL = _yard_sql("UNLOAD", "yard_delay_percent", "100.0 * count(*) FILTER (WHERE secs > 86400) / count(*)")


# --------------------------------------------------------------------------- ship turnaround


def ship_turnaround(events: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per ship: hours from the first pending LOAD to the next UNLOAD.

    Every UNLOAD clears the pending load, so the events between two UNLOADs
    form a segment: segment id = UNLOADs before the row (a skew-safe keyed
    scan). Each segment with a LOAD and a closing UNLOAD gives one pair.
    """
    rows = events.filter(F.col("shipId").isNotNull() & F.col("eventType").isin("LOAD", "UNLOAD"))
    rows = rows.select("msg_id", "shipId", "eventType", "timestamp")
    is_unload = (F.col("eventType") == "UNLOAD").cast("bigint")
    seg = keyed_scan(
        rows, ["shipId"], "timestamp", ORDER, [Scan("__seg", "sum", is_unload, inclusive=False)], bucket=bucket, distinct_on=["msg_id"]
    )
    g = seg.groupBy("shipId", "__seg").agg(
        F.min(last_where(F.col("eventType") == "LOAD", F.col("timestamp"), F.col("msg_id"))).alias("__load"),
        F.max(last_where(F.col("eventType") == "UNLOAD", F.col("timestamp"), F.col("msg_id"))).alias("__unload"),
    )
    g = g.filter(F.col("__load").isNotNull() & F.col("__unload").isNotNull())
    return g.select(
        "shipId",
        F.col("__load.msg_id").alias("load_msg_id"),
        F.col("__unload.msg_id").alias("unload_msg_id"),
        F.col("__load.timestamp").alias("load_time"),
        F.col("__unload.timestamp").alias("unload_time"),
        F.round(hours_between(F.col("__load.timestamp"), F.col("__unload.timestamp")), 2).alias("turnaround_hours"),
    )


def ship_turnaround_job(spark: SparkSession, folder: str) -> DataFrame:
    return ship_turnaround(read_table(spark, folder, "container_events"))


SHIP_TURNAROUND_SQL = """
WITH d AS (SELECT DISTINCT msg_id, shipId, eventType, "timestamp" FROM container_events
           WHERE shipId IS NOT NULL AND eventType IN ('LOAD', 'UNLOAD')),
s AS (SELECT *, coalesce(sum((eventType = 'UNLOAD')::INT) OVER (PARTITION BY shipId ORDER BY "timestamp", msg_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM d),
g AS (SELECT shipId, seg,
             arg_min(msg_id, ("timestamp", msg_id)) FILTER (WHERE eventType = 'LOAD') AS load_msg_id,
             min("timestamp") FILTER (WHERE eventType = 'LOAD') AS load_time,
             max(msg_id) FILTER (WHERE eventType = 'UNLOAD') AS unload_msg_id,
             max("timestamp") FILTER (WHERE eventType = 'UNLOAD') AS unload_time
      FROM s GROUP BY shipId, seg)
SELECT shipId, load_msg_id, unload_msg_id, load_time, unload_time,
       round((epoch_us(unload_time) - epoch_us(load_time)) / 3600000000.0, 2) AS turnaround_hours
FROM g WHERE load_msg_id IS NOT NULL AND unload_msg_id IS NOT NULL
"""
