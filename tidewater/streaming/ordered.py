"""Per-key steps over a stream's rows in event-time order.

Rows wait in the key's state until the watermark has passed them. Then each is handed, in order and once however
often it was delivered, to a step function with what the step remembered of the key. So the answers are those of
the batch jobs, whatever the micro-batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.functions import iso_instant
from tidewater.plans.retail import item_category
from tidewater.sources.tables import is_delete_row

# rank orders rows of one instant; row is the row as JSON.
_BUFFER = StructType(
    [StructField("ts_us", LongType()), StructField("rank", LongType()), StructField("msg_id", LongType()), StructField("row", StringType())]
)
_MEMORY = StructType([StructField("ts_us", LongType()), StructField("rank", LongType()), StructField("msg_id", LongType()), StructField("memory", StringType())])

Step = Callable[[object, dict], tuple[object, dict | None]]


class OrderedProcessor(StatefulProcessor):
    """Applies ``step(memory, row) -> (memory, result or None)`` to each key's rows in order."""

    def __init__(self, step: Step, columns: list[str]):
        self.step, self.columns = step, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", _BUFFER)
        self.memory = handle.getValueState("memory", _MEMORY)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = [
            (int(ts), int(rank), int(msg_id), row)
            for part in rows
            for ts, rank, msg_id, row in zip(part["ts_us"], part["rank"], part["msg_id"], part["row"])
        ]
        if new:
            self.buffer.appendList(new)
            self.handle.registerTimer(min(new)[0] // 1000 + 1)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        # Timers go off once the watermark is past them. So rows up to the same millisecond go on for all keys alike, and
        # a later batch holds later rows only.
        passed = (timerValues.getCurrentWatermarkInMs() - 1) * 1000
        waiting = sorted(self.buffer.get()) if self.buffer.exists() else []
        later = [row for row in waiting if row[0] >= passed]
        last, memory = (-1, -1, -1), None
        if self.memory.exists():
            *last, memory = self.memory.get()
        results = []
        for *place, row in waiting[: len(waiting) - len(later)]:
            if tuple(place) > tuple(last):
                memory, result = self.step(json.loads(memory) if memory else None, json.loads(row))
                last, memory = place, json.dumps(memory)
                if result is not None:
                    results.append([result[name] for name in self.columns])
        if memory:
            self.memory.update((*last, memory))
        self.buffer.clear()
        if later:
            self.buffer.put(later)
            self.handle.registerTimer(later[0][0] // 1000 + 1)
        return iter([pd.DataFrame(results, columns=self.columns, dtype=object)] if results else [])

    def close(self) -> None:
        pass


def in_order(rows: DataFrame, key: str, watermark: str, step: Step, results: str) -> DataFrame:
    """``step`` over the rows (timestamp, msg_id, rank, ...) of each ``key``; ``results`` is the schema of what it gives.

    The step sees a row as a dictionary with ``timestamp`` in microseconds. What it remembers must fit JSON.
    """
    schema = rows.sparkSession.createDataFrame([], results).schema
    micros = F.unix_micros("timestamp")
    row = F.to_json(F.struct(*[c for c in rows.columns if c not in ("timestamp", "rank")], micros.alias("timestamp")), {"ignoreNullFields": "false"})
    return (
        rows.select(F.col(key).alias("key"), "timestamp", micros.alias("ts_us"), F.col("rank").cast("long").alias("rank"), "msg_id", row.alias("row"))
        .withWatermark("timestamp", watermark)
        .groupBy("key")
        .transformWithStateInPandas(
            statefulProcessor=OrderedProcessor(step, schema.names), outputStructType=schema, outputMode="Append", timeMode="EventTime"
        )
    )


def _trip_step(memory, row: dict) -> tuple[object, dict]:
    count, micros = memory or (0, 0)
    if row["departed"] is not None and row["arrived"] is not None:
        count, micros = count + 1, micros + row["arrived"] - row["departed"]
    mean = Decimal(repr(micros / count / 60_000_000.0)).quantize(Decimal("0.1"), ROUND_HALF_EVEN) if count else 0
    return (count, micros), row | {"tripCount": count, "avgTripDurationMinutes": float(mean)}


def truck_trip_stats_stream(trucks: DataFrame, watermark: str) -> DataFrame:
    """``plans.operations.truck_trip_stats`` on a stream of truck events: one row for every event."""
    times = {"departed": F.unix_micros(iso_instant("departureTime")), "arrived": F.unix_micros(iso_instant("arrivalTime"))}
    rows = trucks.select("msg_id", "truckId", "status", "timestamp", F.lit(0).alias("rank"), *(c.alias(n) for n, c in times.items()))
    schema = "msg_id long, truckId string, tripCount long, avgTripDurationMinutes double, status string, timestamp long"
    found = in_order(rows, "truckId", watermark, _trip_step, schema)
    return found.withColumn("timestamp", F.timestamp_micros("timestamp")).withColumnsRenamed({"status": "lastEventStatus", "timestamp": "eventTime"})


def _category_step(memory, row: dict) -> tuple[object, dict]:
    recent = [*(memory or []), row["category"]][-3:]
    reason = f"Based on your interest in {row['category']}"
    return recent, row | {"recent_categories": recent, "recommended_category": row["category"], "reason": reason}


def recommendations_stream(activity: DataFrame, watermark: str) -> DataFrame:
    """``plans.retail.recommendations`` on a stream of user activity; send it on with ``fan_out``."""
    rows = activity.select("msg_id", "user_id", "timestamp", F.lit(0).alias("rank"), item_category(F.col("item_id")).alias("category"))
    schema = "msg_id long, user_id long, recent_categories array<string>, recommended_category string, reason string"
    return in_order(rows, "user_id", watermark, _category_step, schema)


def _version_step(memory, row: dict) -> tuple[object, dict | None]:
    if row["version"] is not None:
        return row["version"], None
    ship = memory or {}
    capacity, weight = ship.get("capacityTEU"), row["weightKg"]
    ratio = weight / (capacity * 1000) if capacity and weight is not None else None
    return memory, row | {"capacityTEU": capacity and float(capacity), "utilization_ratio": ratio, "shipStatus": ship.get("status")}


def container_ship_enrichment_stream(containers: DataFrame, ships: DataFrame, watermark: str) -> DataFrame:
    """``plans.containers.container_ship_enrichment`` on two streams.

    A container event is held until the watermark has passed it, and so until the ship's versions up to its time
    are known. The watermark follows the slower of the two streams.
    """
    facts = ["containerId", "shipId", "size", "weightKg", "location", "status"]
    deleted = is_delete_row(ships)
    version = F.struct(F.when(~deleted, F.col("capacityTEU")).alias("capacityTEU"), F.when(~deleted, F.col("status")).alias("status"))
    versions = ships.filter(F.col("shipId").isNotNull()).select(
        "msg_id", "timestamp", F.lit(0).alias("rank"), version.alias("version"), F.col("shipId"),
        *(F.lit(None).cast(containers.schema[name].dataType).alias(name) for name in facts if name != "shipId"),
    )
    events = containers.select("msg_id", "timestamp", F.lit(1).alias("rank"), F.lit(None).cast(versions.schema["version"].dataType).alias("version"), *facts)
    schema = (
        "msg_id long, containerId string, shipId string, size string, weightKg double, capacityTEU double, "
        "utilization_ratio double, shipStatus string, location string, status string, timestamp long"
    )
    found = in_order(events.unionByName(versions), "shipId", watermark, _version_step, schema)
    return found.withColumn("timestamp", F.timestamp_micros("timestamp")).withColumnRenamed("status", "containerStatus")
