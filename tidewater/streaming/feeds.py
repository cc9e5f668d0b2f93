"""The operations feeds, kept up to date from streams.

Each kind of row comes from a query of its own, so that one quiet topic does not hold back the event time of the
others. Every query writes to an upsert log; ``read_feed`` puts the logs together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions import iso_instant
from tidewater.operators.durations import micros_of
from tidewater.plans import operations
from tidewater.streaming.deadlines import missing_arrivals_stream
from tidewater.streaming.ordered import in_order
from tidewater.streaming.sinks import read_upserted, upsert_batches

KPI_KEYS = ["metric", "subject", "source_key"]
ALERT_KEYS = ["alert", "source_msg_id"]


def truck_dwell_stream(trucks: DataFrame, watermark: str, expiry: str = "6 hours") -> DataFrame:
    """``plans.operations.truck_dwell`` on a stream of truck events."""
    within = micros_of(expiry)

    def step(departed: int | None, row: dict) -> tuple[int | None, dict | None]:
        """Remembers the departure that waits for an arrival."""
        own, arrived = row["departed"], row["arrived"]
        departed = departed if own is None else own
        if arrived is None:
            return departed, None
        # An arrival ends the wait, even one that comes too late to count.
        if departed is None or own is None and row["timestamp"] > departed + within:
            return None, None
        return None, row | {"departed": departed, "seconds": max(0, (arrived - departed) // 1_000_000)}

    times = {"departed": F.unix_micros(iso_instant("departureTime")), "arrived": F.unix_micros(iso_instant("arrivalTime"))}
    rows = trucks.select("msg_id", operations._key_or_unk("containerId").alias("containerId"), "timestamp", F.lit(0).alias("rank"), *(c.alias(n) for n, c in times.items()))
    found = in_order(rows, "containerId", watermark, step, "containerId string, departed long, arrived long, seconds long, msg_id long")
    return found.select(
        "containerId", F.timestamp_micros("departed").alias("departure_time"), F.timestamp_micros("arrived").alias("arrival_time"),
        F.col("seconds").alias("dwell_seconds"), F.col("msg_id").alias("arrival_msg_id"),
    )


def staff_shift_durations_stream(staff: DataFrame, watermark: str) -> DataFrame:
    """``plans.operations.staff_shift_durations`` on a stream of staff events."""

    def step(started: int | None, row: dict) -> tuple[int | None, dict | None]:
        """Remembers the start of the open shift."""
        if row["eventType"] == "START_SHIFT":
            return row["timestamp"], None
        if row["eventType"] != "END_SHIFT" or started is None:
            return started, None
        return None, row | {"started": started, "seconds": (row["timestamp"] - started) // 1_000_000}

    rows = staff.select("msg_id", operations._key_or_unk("staffId").alias("staffId"), "eventType", "timestamp", F.lit(0).alias("rank"))
    found = in_order(rows, "staffId", watermark, step, "staffId string, started long, timestamp long, seconds long, msg_id long")
    return found.select(
        "staffId", F.timestamp_micros("started").alias("shift_start"), F.timestamp_micros("timestamp").alias("shift_end"),
        F.col("seconds").alias("duration_seconds"), F.col("msg_id").alias("end_msg_id"),
    )


def _start(parts: dict[str, tuple[DataFrame, str]], keys: list[str], path: str, checkpoint: str, trigger: dict | None) -> list[StreamingQuery]:
    return [upsert_batches(rows, f"{path}/{name}", keys, f"{checkpoint}/{name}", mode, trigger) for name, (rows, mode) in parts.items()]


def start_kpi_feed(products_raw: DataFrame, trucks: DataFrame, inspections: DataFrame, staff: DataFrame, path: str, checkpoint: str,
                   watermark: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """``plans.operations.operations_kpi_feed`` from streams: starts one query for each metric.

    ``watermark`` is how late a message may come. Throughput and failure rates are given anew when they change.
    """
    parts = {
        "throughput": (operations.throughput_kpis(operations.warehouse_throughput(products_raw.withWatermark("broker_ts", watermark))), "update"),
        "dwell": (operations.dwell_kpis(truck_dwell_stream(trucks, watermark)), "append"),
        "failures": (operations.failure_kpis(operations.inspection_failure_rate(inspections.withWatermark("broker_ts", watermark))), "update"),
        "shifts": (operations.shift_kpis(staff_shift_durations_stream(staff, watermark)), "append"),
    }
    return _start(parts, KPI_KEYS, path, checkpoint, trigger)


def start_alert_feed(trucks: DataFrame, inspections: DataFrame, path: str, checkpoint: str, watermark: str,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """``plans.operations.operations_alert_feed`` from streams: one query for arrivals, one for inspections."""
    parts = {
        "arrivals": (operations.arrival_alerts(missing_arrivals_stream(trucks, watermark)), "append"),
        "inspections": (operations.result_alerts(operations.inspection_alerts(inspections.withWatermark("broker_ts", watermark))), "append"),
    }
    return _start(parts, ALERT_KEYS, path, checkpoint, trigger)


def read_feed(spark: SparkSession, path: str, parts: list[str], keys: list[str]) -> DataFrame:
    """A feed as it now stands, from the logs of its ``parts``."""
    return reduce(DataFrame.unionByName, (read_upserted(spark, f"{path}/{part}", keys) for part in parts))
