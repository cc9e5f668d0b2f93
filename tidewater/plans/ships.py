"""Ship and berth jobs over the ``ship_events`` upsert stream (keyed by shipId).

A delete message carries only shipId, timestamp and the broker fields; every
other column is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import utc_date, utc_year, whole_units_between
from tidewater.operators import Scan, keyed_scan, windowed_agg
from tidewater.plans.common import with_scalar
from tidewater.sources import distinct_messages, is_delete_row, read_table

SHIP_ATTRS = ["imoNumber", "name", "flag", "capacityTEU", "totalContainers", "eventType", "berthId", "arrivalTime", "departureTime", "status"]

_DEL_SQL = (
    "(imoNumber IS NULL AND name IS NULL AND flag IS NULL AND capacityTEU IS NULL AND totalContainers IS NULL "
    "AND eventType IS NULL AND berthId IS NULL AND arrivalTime IS NULL AND departureTime IS NULL AND status IS NULL)"
)


def _ships(ships: DataFrame, keep_deletes: bool = False) -> DataFrame:
    # Copies are equal rows, so filtering before de-duplication gives the same rows and
    # lets the predicate reach the scan.
    return distinct_messages(ships if keep_deletes else ships.filter(~is_delete_row(ships)))


def _w_sql(col: str, secs: int) -> tuple[str, str]:
    start = f'floor(epoch_us({col}) / {secs * 1_000_000}) * {secs}'
    return f"to_timestamp({start})", f"to_timestamp({start} + {secs})"


# --------------------------------------------------------------------------- versions and state


def ship_versions(ships: DataFrame, bucket: str = "1 day") -> DataFrame:
    """The upsert stream as a versioned table: validity interval, delete flag and attributes per message."""
    d = ships.withColumn("is_deleted", is_delete_row(ships))
    nxt = keyed_scan(
        d,
        ["shipId"],
        "timestamp",
        ["timestamp", "msg_id"],
        [Scan("__next", "min", F.struct("timestamp", "msg_id"), following=True, inclusive=False)],
        bucket=bucket,
        distinct_on=["msg_id"],
    )
    return nxt.select(
        "msg_id",
        "shipId",
        F.col("timestamp").alias("valid_from"),
        F.col("__next.timestamp").alias("valid_to"),
        "is_deleted",
        "imoNumber",
        "name",
        "flag",
        "capacityTEU",
        "totalContainers",
        "status",
    )


def ship_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    return ship_versions(read_table(spark, folder, "ship_events"))


SHIP_VERSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ship_events)
SELECT msg_id, shipId, "timestamp" AS valid_from,
       lead("timestamp") OVER (PARTITION BY shipId ORDER BY "timestamp", msg_id) AS valid_to,
       {_DEL_SQL} AS is_deleted, imoNumber, name, flag, capacityTEU, totalContainers, status
FROM d
"""


def ship_current_state(ships: DataFrame) -> DataFrame:
    """Compacted upsert stream: per ship the last message by arrival (broker_ts, msg_id), unless a delete."""
    d = ships.withColumn("__del", is_delete_row(ships))
    last = d.groupBy("shipId").agg(F.max(F.struct("broker_ts", "msg_id", "__del", *SHIP_ATTRS, "timestamp")).alias("__l"))
    return last.filter(~F.col("__l.__del")).select(
        "shipId", F.col("__l.msg_id").alias("msg_id"), *[F.col(f"__l.{c}").alias(c) for c in SHIP_ATTRS + ["timestamp"]]
    )


def ship_current_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return ship_current_state(read_table(spark, folder, "ship_events"))


SHIP_CURRENT_STATE_SQL = f"""
WITH l AS (SELECT shipId, arg_max(struct_pack(msg_id, del := {_DEL_SQL}, imoNumber, name, flag, capacityTEU, totalContainers,
                                        eventType, berthId, arrivalTime, departureTime, status, "timestamp"), (broker_ts, msg_id)) AS l
           FROM ship_events GROUP BY shipId)
SELECT shipId, l.msg_id, l.imoNumber, l.name, l.flag, l.capacityTEU, l.totalContainers, l.eventType, l.berthId,
       l.arrivalTime, l.departureTime, l.status, l."timestamp"
FROM l WHERE NOT l.del
"""


def ship_event_ingest(ships: DataFrame) -> DataFrame:
    """Every distinct message unchanged, delete rows included.

    Works the same on a stream, whatever the order in which messages come: the
    ids seen so far are kept as state, without a watermark that would drop late
    ones. Appended to a file sink with a checkpoint, a restart neither loses nor
    repeats a message.
    """
    return ships.dropDuplicates(["msg_id"])


def ship_event_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return ship_event_ingest(read_table(spark, folder, "ship_events"))


SHIP_EVENT_INGEST_SQL = "SELECT DISTINCT * FROM ship_events"


# --------------------------------------------------------------------------- port-wide windows


def port_metrics(ships: DataFrame, size: str = "2 minutes") -> DataFrame:
    """Per window: distinct ships, containers reported, mean whole-hour stay and DELAY events."""
    d = _ships(ships)
    hours = F.when(
        F.col("arrivalTime").isNotNull() & F.col("departureTime").isNotNull(),
        whole_units_between("hour", "arrivalTime", "departureTime"),
    )
    distinct_ships = F.size(F.collect_set("shipId")) if d.isStreaming else F.count_distinct("shipId")
    return windowed_agg(
        d,
        "timestamp",
        size,
        [],
        [
            distinct_ships.cast("bigint").alias("total_ships"),
            F.sum("totalContainers").cast("bigint").alias("total_containers"),
            F.avg(hours).alias("avg_delay_hours"),
            F.count_if(F.col("eventType") == "DELAY").alias("delay_count"),
        ],
    )


def port_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return port_metrics(read_table(spark, folder, "ship_events"))


_S2, _E2 = _w_sql('"timestamp"', 120)
PORT_METRICS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ship_events WHERE NOT {_DEL_SQL})
SELECT {_S2} AS window_start, {_E2} AS window_end, count(DISTINCT shipId) AS total_ships,
       sum(totalContainers)::BIGINT AS total_containers,
       avg(CASE WHEN arrivalTime IS NOT NULL AND departureTime IS NOT NULL
                THEN trunc((epoch_us(departureTime) - epoch_us(arrivalTime)) / 3600000000.0) END) AS avg_delay_hours,
       count(*) FILTER (WHERE eventType = 'DELAY') AS delay_count
FROM d GROUP BY ALL
"""


def ship_yearly_containers(ships: DataFrame) -> DataFrame:
    """Running (final) total of containers reported per ship and UTC event year."""
    d = _ships(ships)
    return d.groupBy("shipId", utc_year("timestamp").alias("event_year")).agg(
        F.sum("totalContainers").cast("bigint").alias("total_containers")
    )


def ship_yearly_containers_job(spark: SparkSession, folder: str) -> DataFrame:
    return ship_yearly_containers(read_table(spark, folder, "ship_events"))


SHIP_YEARLY_CONTAINERS_SQL = f"""
SELECT shipId, year("timestamp")::INT AS event_year, sum(totalContainers)::BIGINT AS total_containers
FROM (SELECT DISTINCT * FROM ship_events WHERE NOT {_DEL_SQL}) GROUP BY ALL
"""


def ship_containers_per_minute(ships: DataFrame, size: str = "60 seconds") -> DataFrame:
    """Containers reported per ship in tumbling windows."""
    return windowed_agg(_ships(ships), "timestamp", size, ["shipId"], [F.sum("totalContainers").cast("bigint").alias("total_containers")])


def ship_containers_per_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    return ship_containers_per_minute(read_table(spark, folder, "ship_events"))


_S60, _E60 = _w_sql('"timestamp"', 60)
SHIP_CONTAINERS_PER_MINUTE_SQL = f"""
SELECT shipId, {_S60} AS window_start, {_E60} AS window_end, sum(totalContainers)::BIGINT AS total_containers
FROM (SELECT DISTINCT * FROM ship_events WHERE NOT {_DEL_SQL}) GROUP BY ALL
"""


def ship_year_containers_30s(ships: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Containers reported per ship and UTC event year in tumbling windows."""
    d = _ships(ships).withColumn("event_year", utc_year("timestamp"))
    return windowed_agg(d, "timestamp", size, ["shipId", "event_year"], [F.sum("totalContainers").cast("bigint").alias("total_containers")])


def ship_year_containers_30s_job(spark: SparkSession, folder: str) -> DataFrame:
    return ship_year_containers_30s(read_table(spark, folder, "ship_events"))


_S30, _E30 = _w_sql('"timestamp"', 30)
SHIP_YEAR_CONTAINERS_30S_SQL = f"""
SELECT shipId, year("timestamp")::INT AS event_year, {_S30} AS window_start, {_E30} AS window_end,
       sum(totalContainers)::BIGINT AS total_containers
FROM (SELECT DISTINCT * FROM ship_events WHERE NOT {_DEL_SQL}) GROUP BY ALL
"""


# --------------------------------------------------------------------------- berths


def _turnaround_minutes() -> Column:
    return F.when(
        F.col("arrivalTime").isNotNull() & F.col("departureTime").isNotNull(),
        whole_units_between("minute", "arrivalTime", "departureTime"),
    )


def _berth_rows(ships: DataFrame) -> DataFrame:
    return distinct_messages(ships.filter(F.col("eventType").isin("ARRIVAL", "DEPARTURE")))


def _berth_measures() -> list[Column]:
    return [
        F.count_if(F.col("eventType") == "ARRIVAL").alias("total_arrivals"),
        F.count_if(F.col("eventType") == "DEPARTURE").alias("total_departures"),
        F.avg(_turnaround_minutes()).alias("avg_turnaround_minutes"),
    ]


def berth_activity(ships: DataFrame, size: str = "2 minutes") -> DataFrame:
    """Arrivals, departures and mean whole-minute turnaround per berth in tumbling windows."""
    return windowed_agg(_berth_rows(ships), "timestamp", size, ["berthId"], _berth_measures())


def berth_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return berth_activity(read_table(spark, folder, "ship_events"))


_TURN_SQL = (
    "avg(CASE WHEN arrivalTime IS NOT NULL AND departureTime IS NOT NULL "
    "THEN trunc((epoch_us(departureTime) - epoch_us(arrivalTime)) / 60000000.0) END)"
)
BERTH_ACTIVITY_SQL = f"""
SELECT berthId, {_S2} AS window_start, {_E2} AS window_end,
       count(*) FILTER (WHERE eventType = 'ARRIVAL') AS total_arrivals,
       count(*) FILTER (WHERE eventType = 'DEPARTURE') AS total_departures,
       {_TURN_SQL} AS avg_turnaround_minutes
FROM (SELECT DISTINCT * FROM ship_events WHERE eventType IN ('ARRIVAL', 'DEPARTURE')) GROUP BY ALL
"""


def berth_yearly_stats(ships: DataFrame) -> DataFrame:
    """Final state of the updating grouping per berth, eventType and UTC arrival year."""
    d = _berth_rows(ships)
    return d.groupBy("berthId", "eventType", utc_year("arrivalTime").alias("arrival_year")).agg(*_berth_measures())


def berth_yearly_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return berth_yearly_stats(read_table(spark, folder, "ship_events"))


BERTH_YEARLY_STATS_SQL = f"""
SELECT berthId, eventType, year(arrivalTime)::INT AS arrival_year,
       count(*) FILTER (WHERE eventType = 'ARRIVAL') AS total_arrivals,
       count(*) FILTER (WHERE eventType = 'DEPARTURE') AS total_departures,
       {_TURN_SQL} AS avg_turnaround_minutes
FROM (SELECT DISTINCT * FROM ship_events WHERE eventType IN ('ARRIVAL', 'DEPARTURE')) GROUP BY ALL
"""


# --------------------------------------------------------------------------- capacity


def _utilization() -> Column:
    cap = F.col("capacityTEU")
    return F.when(cap != 0, F.round(F.lit(100.0) * F.col("totalContainers") / cap, 2))


def _load_label(containers: Column, high: int = 250, low: int = 100) -> Column:
    return F.when(containers > high, "Overloaded").when(containers < low, "Underloaded").otherwise("Normal")


def ship_capacity_status(ships: DataFrame) -> DataFrame:
    """Utilisation percent and load label for each ARRIVAL."""
    d = distinct_messages(ships.filter(F.col("eventType") == "ARRIVAL"))
    return d.select(
        "msg_id",
        "shipId",
        "name",
        "timestamp",
        "totalContainers",
        "capacityTEU",
        _utilization().alias("utilization_percent"),
        _load_label(F.col("totalContainers")).alias("capacity_status"),
    )


def ship_capacity_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return ship_capacity_status(read_table(spark, folder, "ship_events"))


SHIP_CAPACITY_STATUS_SQL = """
SELECT msg_id, shipId, name, "timestamp", totalContainers, capacityTEU,
       CASE WHEN capacityTEU <> 0 THEN round(100.0 * totalContainers / capacityTEU, 2) END AS utilization_percent,
       CASE WHEN totalContainers > 250 THEN 'Overloaded' WHEN totalContainers < 100 THEN 'Underloaded' ELSE 'Normal' END AS capacity_status
FROM (SELECT DISTINCT * FROM ship_events WHERE eventType = 'ARRIVAL')
"""


def ship_capacity_windowed(ships: DataFrame, size: str = "5 minutes", integer_avg: bool = False) -> DataFrame:
    """Per ship, name and window: arrivals, mean containers, mean utilisation percent and a load label.

    ``integer_avg`` reproduces an integer AVG (sum div count) for the containers mean.
    """
    d = distinct_messages(ships.filter(F.col("eventType") == "ARRIVAL"))
    mean = (F.sum("totalContainers").cast("bigint") / F.count("totalContainers")).cast("bigint").cast("double") if integer_avg else F.avg("totalContainers")
    g = windowed_agg(
        d,
        "timestamp",
        size,
        ["shipId", "name"],
        [F.count(F.lit(1)).alias("total_arrivals"), mean.alias("avg_containers"), F.avg(_utilization()).alias("avg_utilization_percent")],
    )
    return g.withColumn("capacity_status", _load_label(F.col("avg_containers")))


def ship_capacity_windowed_job(spark: SparkSession, folder: str) -> DataFrame:
    return ship_capacity_windowed(read_table(spark, folder, "ship_events"))


_S5, _E5 = _w_sql('"timestamp"', 300)
SHIP_CAPACITY_WINDOWED_SQL = f"""
SELECT shipId, name, {_S5} AS window_start, {_E5} AS window_end, count(*) AS total_arrivals,
       avg(totalContainers) AS avg_containers,
       avg(CASE WHEN capacityTEU <> 0 THEN round(100.0 * totalContainers / capacityTEU, 2) END) AS avg_utilization_percent,
       CASE WHEN avg(totalContainers) > 250 THEN 'Overloaded' WHEN avg(totalContainers) < 100 THEN 'Underloaded' ELSE 'Normal' END AS capacity_status
FROM (SELECT DISTINCT * FROM ship_events WHERE eventType = 'ARRIVAL') GROUP BY ALL
"""


def ship_delays(ships: DataFrame) -> DataFrame:
    """DEPARTED rows whose whole-minute dwell exceeds the mean dwell of all departed rows.

    The mean is one global aggregate (a single row, broadcast to the rows). On a
    stream the mean moves, so the output is recomputed per micro-batch over the
    stored rows and replaces the previous answer.
    """
    d = distinct_messages(
        ships.filter((F.col("status") == "DEPARTED") & F.col("arrivalTime").isNotNull() & F.col("departureTime").isNotNull())
    )
    d = d.withColumn("actual_dwell_minutes", whole_units_between("minute", "arrivalTime", "departureTime"))
    mean = d.agg(F.avg("actual_dwell_minutes").alias("expected_dwell_minutes"))
    out = with_scalar(d, mean).filter(F.col("actual_dwell_minutes") > F.col("expected_dwell_minutes"))
    return out.select(
        "msg_id",
        "shipId",
        "name",
        "berthId",
        "flag",
        "actual_dwell_minutes",
        "expected_dwell_minutes",
        (F.col("actual_dwell_minutes") - F.col("expected_dwell_minutes")).alias("delay_minutes"),
    )


def ship_delays_job(spark: SparkSession, folder: str) -> DataFrame:
    return ship_delays(read_table(spark, folder, "ship_events"))


SHIP_DELAYS_SQL = """
WITH d AS (SELECT *, trunc((epoch_us(departureTime) - epoch_us(arrivalTime)) / 60000000.0)::BIGINT AS dwell
           FROM (SELECT DISTINCT * FROM ship_events)
           WHERE status = 'DEPARTED' AND arrivalTime IS NOT NULL AND departureTime IS NOT NULL),
m AS (SELECT avg(dwell) AS e FROM d)
SELECT msg_id, shipId, name, berthId, flag, dwell AS actual_dwell_minutes, m.e AS expected_dwell_minutes, dwell - m.e AS delay_minutes
FROM d, m WHERE dwell > m.e
"""


# --------------------------------------------------------------------------- daily port summary


def port_daily_summary(ships: DataFrame, containers: DataFrame, inspections: DataFrame) -> DataFrame:
    """Per UTC day, counts across ship, container and inspection events.

    Each source is aggregated per day on its own (partial aggregation, tiny
    output), then the three daily tables are unioned and summed; there is no
    join of event rows.
    """
    zero = F.lit(0).cast("bigint")
    s = (
        distinct_messages(ships)
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(
            F.count_if(F.col("eventType") == "ARRIVAL").alias("ship_arrivals"),
            F.count_if(F.col("eventType") == "DEPARTURE").alias("ship_departures"),
        )
    )
    c = (
        distinct_messages(containers)
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(
            F.count_if(F.col("eventType") == "LOAD").alias("containers_loaded"),
            F.count_if(F.col("eventType") == "UNLOAD").alias("containers_unloaded"),
            F.count_if(F.col("eventType") == "DELIVERED").alias("containers_delivered"),
            F.count_distinct("containerId").alias("distinct_containers"),
        )
    )
    i = (
        distinct_messages(inspections)
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("inspections"), F.count_if(F.col("result").isin("FLAGGED", "HELD")).alias("inspections_flagged"))
    )
    cols = [
        "ship_arrivals",
        "ship_departures",
        "containers_loaded",
        "containers_unloaded",
        "containers_delivered",
        "distinct_containers",
        "inspections",
        "inspections_flagged",
    ]

    def pad(df):
        return df.select("day", *[F.col(c).cast("bigint").alias(c) if c in df.columns else zero.alias(c) for c in cols])

    u = pad(s).unionByName(pad(c)).unionByName(pad(i))
    return u.groupBy("day").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def port_daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return port_daily_summary(
        read_table(spark, folder, "ship_events"), read_table(spark, folder, "container_events"), read_table(spark, folder, "inspection_events")
    )


PORT_DAILY_SUMMARY_SQL = """
WITH s AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) FILTER (WHERE eventType = 'ARRIVAL') AS a,
                  count(*) FILTER (WHERE eventType = 'DEPARTURE') AS dp FROM (SELECT DISTINCT * FROM ship_events) GROUP BY 1),
c AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) FILTER (WHERE eventType = 'LOAD') AS l,
             count(*) FILTER (WHERE eventType = 'UNLOAD') AS u, count(*) FILTER (WHERE eventType = 'DELIVERED') AS dl,
             count(DISTINCT containerId) AS dc FROM (SELECT DISTINCT * FROM container_events) GROUP BY 1),
i AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE result IN ('FLAGGED', 'HELD')) AS f
      FROM (SELECT DISTINCT * FROM inspection_events) GROUP BY 1),
days AS (SELECT day FROM s UNION SELECT day FROM c UNION SELECT day FROM i)
SELECT days.day, coalesce(a, 0) AS ship_arrivals, coalesce(dp, 0) AS ship_departures, coalesce(l, 0) AS containers_loaded,
       coalesce(u, 0) AS containers_unloaded, coalesce(dl, 0) AS containers_delivered, coalesce(dc, 0) AS distinct_containers,
       coalesce(n, 0) AS inspections, coalesce(f, 0) AS inspections_flagged
FROM days LEFT JOIN s USING (day) LEFT JOIN c USING (day) LEFT JOIN i USING (day)
"""
