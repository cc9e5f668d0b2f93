"""Terminal operations jobs: trucks, staff shifts, inspections and the KPI / alert feeds.

Inputs: ``truck_events`` (times as ISO text as sent), ``staff_events``,
``inspection_events`` and ``product_messages`` (for warehouse throughput).
Sequence rules (pending departure, pending shift start, open inspection
cycle) are expressed with skew-safe keyed scans over each key's timeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import iso_instant, utc_date, utc_midnight, utc_text
from tidewater.operators import Scan, keyed_scan, last_where, micros_of, windowed_agg
from tidewater.plans.common import as_of_or_latest, micros_between, with_scalar
from tidewater.plans.products import _DECODED_PRODUCTS_SQL
from tidewater.session import cut_lineage
from tidewater.sources import decode_products, distinct_messages, read_table

ORDER = ["timestamp", "msg_id"]


def _key_or_unk(col: str) -> Column:
    return F.when(F.col(col) == "", F.lit("UNK")).otherwise(F.col(col))


def _whole_seconds_at_least_zero(start, end) -> Column:
    us = micros_between(start, end)
    return F.greatest(F.floor(us / F.lit(1_000_000)), F.lit(0)).cast("bigint")


# --------------------------------------------------------------------------- trucks


def truck_trip_stats(trucks: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """At every truck event: trips so far, mean trip minutes (1 decimal, half even) and the event's status.

    A row is a trip when both time texts parse; negative durations count.
    Sums are kept in exact microseconds, so the mean does not depend on the
    order partial sums are combined in.
    """
    d = trucks.withColumns({"__dep": iso_instant("departureTime"), "__arr": iso_instant("arrivalTime")})
    trip = F.col("__dep").isNotNull() & F.col("__arr").isNotNull()
    s = keyed_scan(
        d,
        ["truckId"],
        "timestamp",
        ORDER,
        [
            Scan("tripCount", "sum", F.when(trip, F.lit(1)).cast("bigint")),
            Scan("__us", "sum", F.when(trip, micros_between("__dep", "__arr"))),
        ],
        bucket=bucket,
        distinct_on=["msg_id"],
    )
    mean = F.when(F.col("tripCount") > 0, F.bround(F.col("__us") / F.col("tripCount") / F.lit(60_000_000.0), 1)).otherwise(F.lit(0.0))
    return s.select(
        "msg_id",
        "truckId",
        F.col("tripCount").cast("bigint"),
        mean.alias("avgTripDurationMinutes"),
        F.col("status").alias("lastEventStatus"),
        F.col("timestamp").alias("eventTime"),
    )


def truck_trip_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return truck_trip_stats(read_table(spark, folder, "truck_events"))


# ISO-8601 instant text with seconds, optional fraction and a zone, parsed by DuckDB.
_ISO_SQL = r"CASE WHEN regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})$') THEN TRY_CAST({c} AS TIMESTAMPTZ) END"

TRUCK_TRIP_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM truck_events),
t AS (SELECT *, {_ISO_SQL.format(c="departureTime")} AS dep, {_ISO_SQL.format(c="arrivalTime")} AS arr FROM d),
s AS (SELECT *,
             count(*) FILTER (WHERE dep IS NOT NULL AND arr IS NOT NULL)
               OVER (PARTITION BY truckId ORDER BY "timestamp", msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n,
             sum(CASE WHEN dep IS NOT NULL AND arr IS NOT NULL THEN epoch_us(arr) - epoch_us(dep) END)
               OVER (PARTITION BY truckId ORDER BY "timestamp", msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS us
      FROM t)
SELECT msg_id, truckId, n AS tripCount, CASE WHEN n > 0 THEN round_even(us / n / 60000000.0, 1) ELSE 0.0 END AS avgTripDurationMinutes,
       status AS lastEventStatus, "timestamp" AS eventTime
FROM s
"""


def truck_timeline(trucks: DataFrame, expiry: str = "6 hours", bucket: str = "1 hour") -> DataFrame:
    """Per-container truck timeline with the state needed to pair departures and arrivals.

    Key: containerId, 'UNK' when empty. A parsed departure becomes the pending
    departure (replacing any other); a parsed arrival on a later (or the same)
    row pairs with it unless an arrival came in between or the row is past the
    departure's ``expiry`` deadline.
    """
    d = trucks.withColumns(
        {"key": _key_or_unk("containerId"), "__dep": iso_instant("departureTime"), "__arr": iso_instant("arrivalTime")}
    )
    has_dep, has_arr = F.col("__dep").isNotNull(), F.col("__arr").isNotNull()
    s = keyed_scan(
        d,
        ["key"],
        "timestamp",
        ORDER,
        [
            Scan("__last_dep", "max", last_where(has_dep, F.col("timestamp"), F.col("msg_id"), F.col("__dep").alias("dep_time"))),
            Scan("__last_arr", "max", last_where(has_arr, F.col("timestamp"), F.col("msg_id")), inclusive=False),
            Scan("__next_evt", "min", last_where(has_dep | has_arr, F.col("timestamp"), F.col("msg_id")), following=True, inclusive=False),
            Scan("__later_max", "max", F.col("timestamp"), following=True, inclusive=False),
        ],
        bucket=bucket,
        distinct_on=["msg_id"],
    )
    exp = F.expr(f"INTERVAL {expiry}")
    dep = F.col("__last_dep")
    same_row = (dep.timestamp == F.col("timestamp")) & (dep.msg_id == F.col("msg_id"))
    not_consumed = F.col("__last_arr").isNull() | (
        F.struct(dep.timestamp.alias("timestamp"), dep.msg_id.alias("msg_id")) > F.col("__last_arr")
    )
    pairs = has_arr & dep.isNotNull() & not_consumed & (same_row | (F.col("timestamp") <= dep.dep_time + exp))
    return s.withColumns({"__pairs": F.coalesce(pairs, F.lit(False)), "__deadline": F.col("__dep") + exp})


def truck_dwell(trucks: DataFrame, expiry: str = "6 hours", bucket: str = "1 hour") -> DataFrame:
    """Per container: whole seconds (at least 0) from the pending truck departure to the arrival that pairs with it."""
    t = truck_timeline(trucks, expiry, bucket).filter(F.col("__pairs"))
    return t.select(
        F.col("key").alias("containerId"),
        F.col("__last_dep.dep_time").alias("departure_time"),
        F.col("__arr").alias("arrival_time"),
        _whole_seconds_at_least_zero(F.col("__last_dep.dep_time"), F.col("__arr")).alias("dwell_seconds"),
        F.col("msg_id").alias("arrival_msg_id"),
    )


def truck_dwell_job(spark: SparkSession, folder: str) -> DataFrame:
    return truck_dwell(read_table(spark, folder, "truck_events"))


def missing_arrival_alerts(trucks: DataFrame, expiry: str = "6 hours", as_of=None, bucket: str = "1 hour") -> DataFrame:
    """Departures that expire without an arrival: one alert per expiry.

    A pending departure expires when a later row of the key is past its
    deadline, or when the deadline is before ``as_of`` (default: the latest
    truck event time). A departure paired on its own row, replaced, or
    paired before the deadline does not alert.
    """
    t = truck_timeline(trucks, expiry, bucket)
    moments = as_of_or_latest(trucks, "timestamp", as_of)
    deps = with_scalar(t.filter(F.col("__dep").isNotNull() & ~F.col("__pairs")), moments)
    nxt = F.col("__next_evt")
    expired = F.when(nxt.isNotNull(), nxt.timestamp > F.col("__deadline")).otherwise(
        (F.col("__deadline") < F.col("__as_of")) | (F.col("__later_max") > F.col("__deadline"))
    )
    return deps.filter(F.coalesce(expired, F.lit(False))).select(
        F.col("msg_id").alias("departure_msg_id"),
        F.col("key").alias("containerId"),
        F.col("__dep").alias("departure_time"),
        F.col("__deadline").alias("deadline"),
    )


def missing_arrival_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_arrival_alerts(read_table(spark, folder, "truck_events"))


_TRUCK_TIMELINE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM truck_events),
t AS (SELECT *, CASE WHEN containerId = '' THEN 'UNK' ELSE containerId END AS k,
             {_ISO_SQL.format(c="departureTime")} AS dep, {_ISO_SQL.format(c="arrivalTime")} AS arr FROM d),
s AS (SELECT *,
        max(CASE WHEN dep IS NOT NULL THEN struct_pack(t := "timestamp", m := msg_id, dep := dep) END)
          OVER (PARTITION BY k ORDER BY "timestamp", msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ld,
        max(CASE WHEN arr IS NOT NULL THEN struct_pack(t := "timestamp", m := msg_id) END)
          OVER (PARTITION BY k ORDER BY "timestamp", msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS la,
        min(CASE WHEN dep IS NOT NULL OR arr IS NOT NULL THEN struct_pack(t := "timestamp", m := msg_id) END)
          OVER (PARTITION BY k ORDER BY "timestamp", msg_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nx,
        max("timestamp") OVER (PARTITION BY k ORDER BY "timestamp", msg_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
      FROM t),
p AS (SELECT *, coalesce(arr IS NOT NULL AND ld IS NOT NULL
                         AND (la IS NULL OR struct_pack(t := ld.t, m := ld.m) > la)
                         AND ((ld.t = "timestamp" AND ld.m = msg_id) OR "timestamp" <= ld.dep + INTERVAL 6 HOUR), false) AS pairs
      FROM s)
"""

TRUCK_DWELL_SQL = _TRUCK_TIMELINE_SQL + """
SELECT k AS containerId, ld.dep AS departure_time, arr AS arrival_time,
       greatest(floor((epoch_us(arr) - epoch_us(ld.dep)) / 1000000), 0)::BIGINT AS dwell_seconds, msg_id AS arrival_msg_id
FROM p WHERE pairs
"""

MISSING_ARRIVAL_ALERTS_SQL = _TRUCK_TIMELINE_SQL + """
, m AS (SELECT max("timestamp") AS as_of FROM d)
SELECT msg_id AS departure_msg_id, k AS containerId, dep AS departure_time, dep + INTERVAL 6 HOUR AS deadline
FROM p, m
WHERE dep IS NOT NULL AND NOT pairs
  AND CASE WHEN nx IS NOT NULL THEN nx.t > dep + INTERVAL 6 HOUR
           ELSE dep + INTERVAL 6 HOUR < m.as_of OR coalesce(later > dep + INTERVAL 6 HOUR, false) END
"""


# --------------------------------------------------------------------------- staff


def staff_shift_durations(staff: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per staff member: whole seconds (at least 0) from the pending START_SHIFT to the END_SHIFT that closes it.

    A START_SHIFT replaces an earlier pending start; an END_SHIFT without a
    pending start and every other event are ignored.
    """
    d = staff.withColumn("__key", _key_or_unk("staffId"))
    is_start, is_end = F.col("eventType") == "START_SHIFT", F.col("eventType") == "END_SHIFT"
    s = keyed_scan(
        d,
        ["__key"],
        "timestamp",
        ORDER,
        [
            Scan("__start", "max", last_where(is_start, F.col("timestamp"), F.col("msg_id"))),
            Scan("__end", "max", last_where(is_end, F.col("timestamp"), F.col("msg_id")), inclusive=False),
        ],
        bucket=bucket,
        distinct_on=["msg_id"],
    )
    closes = is_end & F.col("__start").isNotNull() & (F.col("__end").isNull() | (F.col("__start") > F.col("__end")))
    return s.filter(F.coalesce(closes, F.lit(False))).select(
        F.col("__key").alias("staffId"),
        F.col("__start.timestamp").alias("shift_start"),
        F.col("timestamp").alias("shift_end"),
        _whole_seconds_at_least_zero(F.col("__start.timestamp"), F.col("timestamp")).alias("duration_seconds"),
        F.col("msg_id").alias("end_msg_id"),
    )


def staff_shift_durations_job(spark: SparkSession, folder: str) -> DataFrame:
    return staff_shift_durations(read_table(spark, folder, "staff_events"))


STAFF_SHIFT_DURATIONS_SQL = """
WITH d AS (SELECT DISTINCT *, CASE WHEN staffId = '' THEN 'UNK' ELSE staffId END AS k FROM staff_events),
s AS (SELECT *,
        max(CASE WHEN eventType = 'START_SHIFT' THEN struct_pack(t := "timestamp", m := msg_id) END)
            OVER (PARTITION BY k ORDER BY "timestamp", msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st,
        max(CASE WHEN eventType = 'END_SHIFT' THEN struct_pack(t := "timestamp", m := msg_id) END)
            OVER (PARTITION BY k ORDER BY "timestamp", msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS en
      FROM d)
SELECT k AS staffId, st.t AS shift_start, "timestamp" AS shift_end,
       greatest(floor((epoch_us("timestamp") - epoch_us(st.t)) / 1000000), 0)::BIGINT AS duration_seconds, msg_id AS end_msg_id
FROM s WHERE eventType = 'END_SHIFT' AND st IS NOT NULL AND (en IS NULL OR st > en)
"""


# --------------------------------------------------------------------------- inspections

_FLAGGED = ("FLAGGED", "HELD")


def inspection_failure_rate(inspections: DataFrame) -> DataFrame:
    """Per UTC day: inspections, those FLAGGED or HELD, and their ratio."""
    d = distinct_messages(inspections)
    g = d.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("result").isin(*_FLAGGED)).alias("flagged")
    )
    return g.withColumn("rate", F.col("flagged") / F.col("total"))


def inspection_failure_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return inspection_failure_rate(read_table(spark, folder, "inspection_events"))


INSPECTION_FAILURE_RATE_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS total, count(*) FILTER (WHERE result IN ('FLAGGED', 'HELD')) AS flagged,
       count(*) FILTER (WHERE result IN ('FLAGGED', 'HELD')) / count(*) AS rate
FROM (SELECT DISTINCT * FROM inspection_events) GROUP BY 1
"""


def inspection_alerts(inspections: DataFrame) -> DataFrame:
    """Every FLAGGED or HELD inspection as an alert row, notes kept whole."""
    d = distinct_messages(inspections.filter(F.col("result").isin(*_FLAGGED)))
    return d.select("msg_id", "inspectionId", "containerId", "result", "notes", "timestamp")


def inspection_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return inspection_alerts(read_table(spark, folder, "inspection_events"))


INSPECTION_ALERTS_SQL = """
SELECT DISTINCT msg_id, inspectionId, containerId, result, notes, "timestamp" FROM inspection_events WHERE result IN ('FLAGGED', 'HELD')
"""


def latest_inspection(inspections: DataFrame) -> DataFrame:
    """Per container: the result, inspector and time of its newest inspection (timestamp, then msg_id).

    The batch answer is the final state of the value a stream re-emits at
    every event; on a stream the same aggregation runs in update mode.
    """
    g = inspections.groupBy("containerId").agg(F.max(F.struct("timestamp", "msg_id", "result", "inspectorId")).alias("__l"))
    return g.select("containerId", "__l.result", "__l.inspectorId", "__l.timestamp", "__l.msg_id")


def latest_inspection_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_inspection(read_table(spark, folder, "inspection_events"))


LATEST_INSPECTION_SQL = """
SELECT containerId, l.result, l.inspectorId, l."timestamp", l.msg_id
FROM (SELECT containerId, arg_max(struct_pack(result, inspectorId, "timestamp", msg_id), ("timestamp", msg_id)) AS l
      FROM inspection_events GROUP BY containerId)
"""


def clearance_sla(inspections: DataFrame, sla_minutes: float = 10.0, bucket: str = "1 hour", checkpoint: bool = True) -> DataFrame:
    """Per container: minutes from the start of an inspection cycle to its release, with an SLA flag.

    With no open cycle any row opens one (even a RELEASED row); with an open
    cycle a RELEASED row closes it. Inside a run of consecutive RELEASED rows
    the closes alternate, so a RELEASED row closes exactly when its position
    in the group "last non-RELEASED row + following RELEASED rows" is even.
    Three skew-safe scans give row numbers, the group head and the cycle id
    (closes before the row); a cycle opens at its first row. With
    ``checkpoint`` the close flags are materialised in the shared checkpoint
    folder before the last pass, which cuts the lineage of the three passes.
    """
    d = inspections.select("msg_id", "containerId", "result", "timestamp")
    rel = F.coalesce(F.col("result") == "RELEASED", F.lit(False))
    d = keyed_scan(
        d.withColumn("__rel", rel), ["containerId"], "timestamp", ORDER, [Scan("__rn", "sum", F.lit(1).cast("bigint"))],
        bucket=bucket, distinct_on=["msg_id"],
    )
    d = keyed_scan(d, ["containerId"], "timestamp", ORDER, [Scan("__head", "max", F.when(~F.col("__rel"), F.col("__rn")))], bucket=bucket)
    pos = F.col("__rn") - F.coalesce(F.col("__head"), F.lit(0)) + F.when(F.col("__head").isNull(), 0).otherwise(1)
    d = d.withColumn("__close", F.col("__rel") & (pos % 2 == 0)).select("msg_id", "containerId", "timestamp", "__close")
    if checkpoint:
        d = cut_lineage(d)
    d = keyed_scan(
        d, ["containerId"], "timestamp", ORDER, [Scan("__cycle", "sum", F.col("__close").cast("bigint"), inclusive=False)], bucket=bucket
    )
    g = d.groupBy("containerId", "__cycle").agg(
        F.min(F.struct("timestamp", "msg_id")).alias("__open"),
        F.max(last_where(F.col("__close"), F.col("timestamp"), F.col("msg_id"))).alias("__release"),
    )
    g = g.filter(F.col("__release").isNotNull())
    minutes = micros_between(F.col("__open.timestamp"), F.col("__release.timestamp")) / F.lit(60_000_000.0)
    return g.select(
        "containerId",
        F.col("__open.timestamp").alias("opened_at"),
        F.col("__release.timestamp").alias("released_at"),
        F.bround(minutes, 1).alias("minutes"),
        (minutes > F.lit(sla_minutes)).alias("violation"),
        F.col("__release.msg_id").alias("release_msg_id"),
    )


def clearance_sla_job(spark: SparkSession, folder: str) -> DataFrame:
    return clearance_sla(read_table(spark, folder, "inspection_events"))


CLEARANCE_SLA_SQL = """
WITH d AS (SELECT DISTINCT msg_id, containerId, result, "timestamp" FROM inspection_events),
r AS (SELECT *, coalesce(result = 'RELEASED', false) AS rel,
             row_number() OVER (PARTITION BY containerId ORDER BY "timestamp", msg_id) AS rn FROM d),
h AS (SELECT *, max(CASE WHEN NOT rel THEN rn END)
                  OVER (PARTITION BY containerId ORDER BY "timestamp", msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS head FROM r),
c AS (SELECT *, rel AND ((CASE WHEN head IS NULL THEN rn ELSE rn - head + 1 END) % 2 = 0) AS closes FROM h),
y AS (SELECT *, coalesce(sum(closes::INT) OVER (PARTITION BY containerId ORDER BY "timestamp", msg_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cycle FROM c),
g AS (SELECT containerId, cycle, min("timestamp") AS opened_at,
             max("timestamp") FILTER (WHERE closes) AS released_at, max(msg_id) FILTER (WHERE closes) AS release_msg_id
      FROM y GROUP BY containerId, cycle)
SELECT containerId, opened_at, released_at,
       round_even((epoch_us(released_at) - epoch_us(opened_at)) / 60000000.0, 1) AS minutes,
       (epoch_us(released_at) - epoch_us(opened_at)) / 60000000.0 > 10 AS violation, release_msg_id
FROM g WHERE release_msg_id IS NOT NULL
"""


def processing_sla_violations(inspections: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Inspections whose processing took more than ``threshold`` minutes (missing counts as 0), with alert text."""
    d = distinct_messages(inspections.filter(F.coalesce("processingMinutes", F.lit(0.0)) > F.lit(threshold)))
    d = d.withColumn("processingMinutes", F.coalesce("processingMinutes", F.lit(0.0)))
    limit = int(threshold) if float(threshold).is_integer() else threshold
    msg = F.concat(
        F.lit("⚠️ SLA VIOLATION: container="),
        F.col("containerId"),
        F.lit(" took "),
        F.col("processingMinutes").cast("string"),
        F.lit(f" minutes (threshold={limit})"),
    )
    return d.select("msg_id", "containerId", "processingMinutes", msg.alias("message"))


def processing_sla_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return processing_sla_violations(read_table(spark, folder, "inspection_events"))


PROCESSING_SLA_VIOLATIONS_SQL = """
SELECT msg_id, containerId, coalesce(processingMinutes, 0) AS processingMinutes,
       '⚠️ SLA VIOLATION: container=' || containerId || ' took ' || CAST(coalesce(processingMinutes, 0) AS VARCHAR)
       || ' minutes (threshold=30)' AS message
FROM (SELECT DISTINCT * FROM inspection_events) WHERE coalesce(processingMinutes, 0) > 30
"""


# --------------------------------------------------------------------------- warehouse throughput


def warehouse_throughput(products_raw: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Product events per destination warehouse ('UNK' when null or empty) per tumbling event-time window."""
    p = distinct_messages(decode_products(products_raw).filter(F.col("event_time").isNotNull()))
    p = p.withColumn("warehouse", F.when(F.coalesce(F.col("destination"), F.lit("")) == "", "UNK").otherwise(F.col("destination")))
    return windowed_agg(p, "event_time", size, ["warehouse"], [F.count(F.lit(1)).alias("count"), F.max("event_time").alias("last_event_ts")])


def warehouse_throughput_job(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_throughput(read_table(spark, folder, "product_messages"))


WAREHOUSE_THROUGHPUT_SQL = _DECODED_PRODUCTS_SQL + """
SELECT CASE WHEN coalesce(destination, '') = '' THEN 'UNK' ELSE destination END AS warehouse,
       to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 300000000) * 300 + 300) AS window_end, count(*) AS count, max(event_time) AS last_event_ts
FROM products WHERE event_time IS NOT NULL GROUP BY ALL
"""


# --------------------------------------------------------------------------- feeds


def throughput_kpis(throughput: DataFrame) -> DataFrame:
    """Rows of ``warehouse_throughput`` as rows of the KPI feed."""
    return throughput.select(
        F.lit("throughput").alias("metric"), F.col("warehouse").alias("subject"), F.col("window_end").alias("at"),
        F.col("count").cast("double").alias("value"), utc_text("window_start").alias("source_key"),
    )


def dwell_kpis(dwells: DataFrame) -> DataFrame:
    """Rows of ``truck_dwell`` as rows of the KPI feed."""
    return dwells.select(
        F.lit("dwell_time").alias("metric"), F.col("containerId").alias("subject"), F.col("arrival_time").alias("at"),
        F.col("dwell_seconds").cast("double").alias("value"), F.col("arrival_msg_id").cast("string").alias("source_key"),
    )


def failure_kpis(rates: DataFrame) -> DataFrame:
    """Rows of ``inspection_failure_rate`` as rows of the KPI feed."""
    return rates.select(
        F.lit("inspection_failure_rate").alias("metric"), F.date_format("day", "yyyy-MM-dd").alias("subject"),
        utc_midnight("day").alias("at"), F.col("rate").cast("double").alias("value"), F.lit("").alias("source_key"),
    )


def shift_kpis(shifts: DataFrame) -> DataFrame:
    """Rows of ``staff_shift_durations`` as rows of the KPI feed."""
    return shifts.select(
        F.lit("shift_duration").alias("metric"), F.col("staffId").alias("subject"), F.col("shift_end").alias("at"),
        F.col("duration_seconds").cast("double").alias("value"), F.col("end_msg_id").cast("string").alias("source_key"),
    )


def operations_kpi_feed(products_raw: DataFrame, trucks: DataFrame, inspections: DataFrame, staff: DataFrame) -> DataFrame:
    """One KPI feed: warehouse throughput, truck dwell, daily inspection failure rate and shift durations.

    Publish with ``tidewater.streaming.sinks.json_records(df, ["metric", "subject", "source_key"])``.
    ``tidewater.streaming.feeds`` keeps the same feed up to date from streams.
    """
    return (
        throughput_kpis(warehouse_throughput(products_raw))
        .unionByName(dwell_kpis(truck_dwell(trucks)))
        .unionByName(failure_kpis(inspection_failure_rate(inspections)))
        .unionByName(shift_kpis(staff_shift_durations(staff)))
    )


def operations_kpi_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return operations_kpi_feed(
        read_table(spark, folder, "product_messages"),
        read_table(spark, folder, "truck_events"),
        read_table(spark, folder, "inspection_events"),
        read_table(spark, folder, "staff_events"),
    )


def arrival_alerts(missing: DataFrame, expiry: str = "6 hours") -> DataFrame:
    """Rows of ``missing_arrival_alerts`` as rows of the alert feed."""
    hours = micros_of(expiry) // 3_600_000_000
    return missing.select(
        F.lit("missing_arrival").alias("alert"), "containerId", F.col("deadline").alias("at"),
        F.col("departure_msg_id").alias("source_msg_id"), F.lit(f"No arrival seen within {hours}h of departure").alias("details"),
    )


def result_alerts(inspected: DataFrame) -> DataFrame:
    """Rows of ``inspection_alerts`` as rows of the alert feed."""
    return inspected.select(
        F.concat(F.lit("inspection_"), F.lower("result")).alias("alert"), "containerId", F.col("timestamp").alias("at"),
        F.col("msg_id").alias("source_msg_id"), F.lit(None).cast("string").alias("details"),
    )


def operations_alert_feed(trucks: DataFrame, inspections: DataFrame, expiry: str = "6 hours") -> DataFrame:
    """One alert feed: missing truck arrivals and FLAGGED/HELD inspections.

    Publish with ``tidewater.streaming.sinks.json_records(df, ["alert", "source_msg_id"])``.
    ``tidewater.streaming.feeds`` keeps the same feed up to date from streams.
    """
    return arrival_alerts(missing_arrival_alerts(trucks, expiry), expiry).unionByName(result_alerts(inspection_alerts(inspections)))


def operations_alert_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return operations_alert_feed(read_table(spark, folder, "truck_events"), read_table(spark, folder, "inspection_events"))


OPERATIONS_KPI_FEED_SQL = f"""
SELECT 'throughput' AS metric, warehouse AS subject, window_end AS at, count::DOUBLE AS value,
       strftime(timezone('UTC', window_start), '%Y-%m-%dT%H:%M:%SZ') AS source_key FROM ({WAREHOUSE_THROUGHPUT_SQL})
UNION ALL
SELECT 'dwell_time', containerId, arrival_time, dwell_seconds::DOUBLE, arrival_msg_id::VARCHAR FROM ({TRUCK_DWELL_SQL})
UNION ALL
SELECT 'inspection_failure_rate', strftime(day, '%Y-%m-%d'), timezone('UTC', day::TIMESTAMP), rate::DOUBLE, '' FROM ({INSPECTION_FAILURE_RATE_SQL})
UNION ALL
SELECT 'shift_duration', staffId, shift_end, duration_seconds::DOUBLE, end_msg_id::VARCHAR FROM ({STAFF_SHIFT_DURATIONS_SQL})
"""

OPERATIONS_ALERT_FEED_SQL = f"""
SELECT 'missing_arrival' AS alert, containerId, deadline AS at, departure_msg_id AS source_msg_id,
       'No arrival seen within 6h of departure' AS details FROM ({MISSING_ARRIVAL_ALERTS_SQL})
UNION ALL
SELECT 'inspection_' || lower(result), containerId, "timestamp", msg_id, NULL FROM ({INSPECTION_ALERTS_SQL})
"""
