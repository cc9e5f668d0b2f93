"""Flight status jobs over ``flight_positions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import windowed_agg
from tidewater.sources import distinct_messages, read_table


def flight_feed(flights: DataFrame, watermark: str = "5 seconds") -> DataFrame:
    """Typed flight reports with an ``event_time`` column, one per distinct message.

    On a stream the event-time watermark is set and copies are removed with
    bounded state (``dropDuplicatesWithinWatermark``).
    """
    d = flights.withColumn("event_time", F.col("timestamp"))
    if d.isStreaming:
        d = d.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["msg_id"])
    else:
        d = distinct_messages(d)
    return d.select("msg_id", "flight", "airline", "altitude", "speed", "status", "event_time")


def flight_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return flight_feed(read_table(spark, folder, "flight_positions"))


FLIGHT_FEED_SQL = 'SELECT DISTINCT msg_id, flight, airline, altitude, speed, status, "timestamp" AS event_time FROM flight_positions'


def flights_per_airline(flights: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Flight reports per airline in tumbling event-time windows (reports without a flight id count too)."""
    return windowed_agg(distinct_messages(flights), "timestamp", size, ["airline"], [F.count(F.lit(1)).alias("flight_count")])


def flights_per_airline_job(spark: SparkSession, folder: str) -> DataFrame:
    return flights_per_airline(read_table(spark, folder, "flight_positions"))


FLIGHTS_PER_AIRLINE_SQL = """
SELECT airline, to_timestamp(floor(epoch_us("timestamp") / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us("timestamp") / 5000000) * 5 + 5) AS window_end, count(*) AS flight_count
FROM (SELECT DISTINCT * FROM flight_positions) GROUP BY ALL
"""
