"""Stream jobs over landed tables: each replays its tables as streams and gives the answer at their end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.common import as_of_or_latest, with_scalar
from tidewater.sources.tables import read_table
from tidewater.streaming.deadlines import deadline_alerts_stream
from tidewater.streaming.live import (
    count_in_port,
    in_port_counts,
    sum_weight_sessions,
    sum_yard_dwell,
    weight_sessions,
    yard_dwell_means,
)
from tidewater.streaming.matches import product_container_match_stream, seen_at, timed_products
from tidewater.streaming.ordered import truck_trip_stats_stream
from tidewater.streaming.replay import ONCE, Replay, file_time, lateness_ms


def container_delay_alerts_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loads not delivered within 24 hours, each raised when event time passes its deadline."""
    replay = Replay(spark, folder)
    alerts = replay.rows(deadline_alerts_stream(*replay.stream("container_events")))
    # Event time moves in milliseconds, and so may have passed a deadline within the last of them.
    latest = as_of_or_latest(read_table(spark, folder, "container_events"), "timestamp", None)
    return with_scalar(alerts, latest).where(F.col("deadline") < F.col("__as_of")).drop("__as_of")


def truck_trip_stats_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running trip statistics at every truck event, from state kept per truck."""
    replay = Replay(spark, folder)
    return replay.rows(truck_trip_stats_stream(*replay.stream("truck_events")))


def product_container_match_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of product and container events within five minutes, found by a join of two streams."""
    replay = Replay(spark, folder)
    products, containers = (read_table(spark, folder, name) for name in ("product_messages", "container_events"))
    delays = (
        lateness_ms(timed_products(products.select("*", file_time()), "file_time")),
        lateness_ms(containers.select(file_time(), seen_at(F.col("timestamp")).alias("seen_at"))),
    )
    streams = (replay.table(name) for name in ("product_messages", "container_events"))
    return replay.rows(product_container_match_stream(*streams, tuple(f"{delay} milliseconds" for delay in delays)))


def container_weight_sessions_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weights per ship and location within port-wide sessions that late rows extend or merge."""
    replay = Replay(spark, folder)
    events = replay.table("container_events")
    replay.run(lambda: sum_weight_sessions(events, replay.results, replay.checkpoint, ONCE), stateful=False)
    return weight_sessions(spark, replay.results)


def in_port_count_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The number of containers in port after every container event, counted live."""
    replay = Replay(spark, folder)
    events, delay = replay.stream("container_events")
    replay.run(lambda: count_in_port(events, delay, replay.results, replay.checkpoint, ONCE))
    return in_port_counts(spark, replay.results)


def yard_dwell_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean seconds from unloading to delivery per yard and minute, updated as deliveries come in."""
    replay = Replay(spark, folder)
    events = replay.table("container_events")
    replay.run(lambda: sum_yard_dwell(events, replay.results, replay.checkpoint, ONCE), stateful=False)
    return yard_dwell_means(spark, replay.results)
