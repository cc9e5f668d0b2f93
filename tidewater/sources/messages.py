"""Decoding of raw JSON topic messages into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import json_field_double, json_field_int, json_field_string, json_object
from tidewater.functions.time import iso_instant_strict_z

# Product event fields in message order.
PRODUCT_FIELDS = [
    "productId",
    "containerId",
    "shipId",
    "name",
    "category",
    "quantity",
    "weightKg",
    "status",
    "timestamp",
]


def with_parsed(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the JSON object in ``text`` as a VARIANT (null when not a valid object), parsed once per row.

    The parse sits in a one-element ``explode``. Filters on fields derived from
    it cannot be pushed below that node, so the optimizer never copies the
    parse into each predicate and every message is parsed exactly once.

    An object that repeats a key is valid JSON, and its last value counts. Spark accepts that only with a session
    setting, which is turned on here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(out, F.explode(F.array(json_object(F.col(text)))))


def decode_products(raw: DataFrame, keep=("msg_id", "broker_ts")) -> DataFrame:
    """Typed product events from ``(msg_id, value, broker_ts)`` messages.

    ``is_corrupt`` marks values that are not a JSON object; their fields are null.
    ``event_time`` is set when ``timestamp`` is exactly ``yyyy-MM-ddTHH:mm:ssZ``
    and names a real instant. ``v`` keeps the parsed value for rules that need
    the JSON type of a field.
    """
    df = with_parsed(raw.select(*keep, "value"), "value", "v")
    ts_text = json_field_string(F.col("v"), "timestamp")
    return df.select(
        *keep,
        "value",
        "v",
        json_field_string(F.col("v"), "productId").alias("productId"),
        json_field_string(F.col("v"), "containerId").alias("containerId"),
        json_field_string(F.col("v"), "shipId").alias("shipId"),
        json_field_string(F.col("v"), "name").alias("name"),
        json_field_string(F.col("v"), "category").alias("category"),
        json_field_int(F.col("v"), "quantity").alias("quantity"),
        json_field_double(F.col("v"), "weightKg").alias("weightKg"),
        json_field_string(F.col("v"), "status").alias("status"),
        ts_text.alias("timestamp"),
        iso_instant_strict_z(ts_text).alias("event_time"),
        json_field_string(F.col("v"), "destination").alias("destination"),
        F.col("v").isNull().alias("is_corrupt"),
    )


def decode_inventory(raw: DataFrame) -> DataFrame:
    """Typed inventory events from ``(msg_id, topic, value)`` messages; non-objects are dropped."""
    df = with_parsed(raw.select("msg_id", "topic", "broker_ts", "value"), "value", "v").filter(F.col("v").isNotNull())
    return df.select(
        "msg_id",
        "topic",
        json_field_string(F.col("v"), "event_type").alias("event_type"),
        json_field_string(F.col("v"), "warehouse_id").alias("warehouse_id"),
        json_field_string(F.col("v"), "product_id").alias("product_id"),
        json_field_int(F.col("v"), "quantity").alias("quantity"),
        iso_instant_strict_z(json_field_string(F.col("v"), "event_time")).alias("event_time"),
        "broker_ts",
    )
