"""What port calls of ships amount to: how full berths are, and how fast ships are worked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import utc_date, utc_midnight
from tidewater.operators import asof_join
from tidewater.plans.common import hours_between
from tidewater.sources import distinct_messages, read_table


def berth_utilisation(ships: DataFrame) -> DataFrame:
    """Per berth and UTC day: stays, hours occupied (overlaps once), hours of all stays, and most stays at once.

    A stay lasts from a port call's arrival to its departure, as the call's last full record has them. It is cut at
    midnight. Then arrivals and departures of a day are swept in order; those of one instant are summed before.
    """
    full = ships.dropna(subset=["arrivalTime", "berthId", "departureTime"])
    calls = full.groupBy("shipId", "arrivalTime").agg(F.max(F.struct("timestamp", "msg_id", "berthId", "departureTime")).alias("last"))
    stays = calls.select("last.berthId", F.col("arrivalTime").alias("begin"), F.col("last.departureTime").alias("end")).filter("end > begin")
    last_day = utc_date(F.timestamp_micros(F.unix_micros("end") - 1))
    parts = stays.withColumn("day", F.explode(F.sequence(utc_date("begin"), last_day))).select(
        "berthId", "day",
        F.unix_micros(F.greatest("begin", utc_midnight("day"))).alias("begin"),
        F.unix_micros(F.least("end", utc_midnight(F.date_add("day", 1)))).alias("end"),
    )
    moves = F.inline(F.array(*(
        F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), began.alias("stay_micros"))
        for at, change, began in (("begin", 1, F.col("end") - F.col("begin")), ("end", -1, F.lit(None).cast("bigint")))
    )))
    instants = parts.select("berthId", "day", moves).groupBy("berthId", "day", "at").agg(
        F.sum("change").alias("change"), F.count("stay_micros").alias("stays"), F.sum("stay_micros").alias("stay_micros")
    )
    in_order = Window.partitionBy("berthId", "day").orderBy("at")
    swept = instants.withColumns({"present": F.sum("change").over(in_order), "lasts": F.lead("at").over(in_order) - F.col("at")})
    hour = F.lit(3_600_000_000.0)
    return swept.groupBy("berthId", "day").agg(
        F.sum("stays").alias("stays"),
        (F.sum(F.when(F.col("present") > 0, F.col("lasts"))) / hour).alias("occupied_hours"),
        (F.sum("stay_micros") / hour).alias("ship_hours"),
        F.max("present").alias("peak_stays"),
    )


def berth_utilisation_job(spark: SparkSession, folder: str) -> DataFrame:
    return berth_utilisation(read_table(spark, folder, "ship_events"))


BERTH_UTILISATION_SQL = """
WITH c AS (SELECT shipId, epoch_us(arrivalTime) AS b, arg_max(struct_pack(berthId, e := epoch_us(departureTime)), ("timestamp", msg_id)) AS l
           FROM ship_events WHERE arrivalTime IS NOT NULL AND berthId IS NOT NULL AND departureTime IS NOT NULL GROUP BY ALL),
s AS (SELECT l.berthId AS berthId, b, l.e AS e FROM c WHERE l.e > b),
p AS (SELECT berthId, d, greatest(b, d * 86400000000) AS b, least(e, (d + 1) * 86400000000) AS e
      FROM (SELECT *, unnest(range(b // 86400000000, (e - 1) // 86400000000 + 1)) AS d FROM s)),
-- A begin that no other stay of the day covers opens a run of occupied time; its length ends at the next gap.
o AS (SELECT berthId, d, b, e, max(e) OVER (PARTITION BY berthId, d ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS till FROM p),
k AS (SELECT a.berthId, a.d, max(n) AS peak_stays
      FROM (SELECT x.berthId, x.d, x.b, count(*) AS n FROM (SELECT DISTINCT berthId, d, b FROM p) x
            JOIN p y ON x.berthId = y.berthId AND x.d = y.d AND y.b <= x.b AND y.e > x.b GROUP BY ALL) a GROUP BY ALL)
SELECT berthId, DATE '1970-01-01' + d::INTEGER AS day, count(*) AS stays,
       sum(greatest(0, e - greatest(b, coalesce(till, b)))) / 3600000000.0 AS occupied_hours,
       sum(e - b) / 3600000000.0 AS ship_hours, any_value(peak_stays) AS peak_stays
FROM o JOIN k USING (berthId, d) GROUP BY berthId, d
"""


def port_call_report(ships: DataFrame, containers: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """For each port call: containers loaded and unloaded, and moves per hour in port.

    A container event belongs to its ship's latest call that had begun by then, unless the ship had left again.
    """
    last = lambda name: F.max(F.when(F.col(name).isNotNull(), F.struct("timestamp", "msg_id", name)))[name]
    calls = ships.filter(F.col("arrivalTime").isNotNull()).groupBy("shipId", "arrivalTime").agg(
        last("departureTime").alias("departed_at"), last("berthId").alias("berthId"), F.min("msg_id").alias("msg_id")
    )
    moves = distinct_messages(containers.filter(F.col("eventType").isin("LOAD", "UNLOAD") & F.col("shipId").isNotNull()))
    moves = moves.select("msg_id", "containerId", "shipId", "eventType", "timestamp")
    begun = calls.select("shipId", F.col("arrivalTime").alias("timestamp"), "msg_id", "departed_at")
    in_call = asof_join(moves, begun, "shipId", "timestamp", "msg_id", ["departed_at"], bucket=bucket)
    in_call = in_call.filter(F.col("version").isNotNull() & F.coalesce(F.col("version.departed_at") > F.col("timestamp"), F.lit(True)))
    worked = in_call.groupBy("shipId", F.col("version.ts").alias("arrivalTime")).agg(
        F.count_if(F.col("eventType") == "LOAD").alias("loads"),
        F.count_if(F.col("eventType") == "UNLOAD").alias("unloads"),
        F.count_distinct("containerId").alias("containers"),
        F.min("timestamp").alias("first_move_at"),
        F.max("timestamp").alias("last_move_at"),
    )
    report = calls.join(worked, ["shipId", "arrivalTime"], "left").fillna(0, ["loads", "unloads", "containers"])
    hours = F.when(F.col("departed_at") > F.col("arrivalTime"), hours_between("arrivalTime", "departed_at"))
    return report.select(
        "shipId", "arrivalTime", "departed_at", "berthId", "loads", "unloads", "containers", "first_move_at", "last_move_at",
        ((F.col("loads") + F.col("unloads")) / hours).alias("moves_per_hour"),
    )


def port_call_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return port_call_report(read_table(spark, folder, "ship_events"), read_table(spark, folder, "container_events"))


PORT_CALL_REPORT_SQL = """
WITH c AS (SELECT shipId, arrivalTime, arg_max(departureTime, ("timestamp", msg_id)) FILTER (WHERE departureTime IS NOT NULL) AS departed_at,
                  arg_max(berthId, ("timestamp", msg_id)) FILTER (WHERE berthId IS NOT NULL) AS berthId
           FROM ship_events WHERE arrivalTime IS NOT NULL GROUP BY ALL),
m AS (SELECT DISTINCT * FROM container_events WHERE eventType IN ('LOAD', 'UNLOAD')),
a AS (SELECT m.msg_id, max(c.arrivalTime) AS arrivalTime FROM m JOIN c ON c.shipId = m.shipId AND c.arrivalTime <= m."timestamp" GROUP BY m.msg_id),
w AS (SELECT m.*, a.arrivalTime FROM m JOIN a USING (msg_id) JOIN c ON c.shipId = m.shipId AND c.arrivalTime = a.arrivalTime
      WHERE c.departed_at IS NULL OR c.departed_at > m."timestamp"),
g AS (SELECT shipId, arrivalTime, count(*) FILTER (WHERE eventType = 'LOAD') AS loads, count(*) FILTER (WHERE eventType = 'UNLOAD') AS unloads,
             count(DISTINCT containerId) AS containers, min("timestamp") AS first_move_at, max("timestamp") AS last_move_at FROM w GROUP BY ALL)
SELECT c.*, coalesce(loads, 0) AS loads, coalesce(unloads, 0) AS unloads, coalesce(containers, 0) AS containers, first_move_at, last_move_at,
       CASE WHEN departed_at > c.arrivalTime
            THEN (coalesce(loads, 0) + coalesce(unloads, 0)) / ((epoch_us(departed_at) - epoch_us(c.arrivalTime)) / 3600000000.0) END AS moves_per_hour
FROM c LEFT JOIN g USING (shipId, arrivalTime)
"""
