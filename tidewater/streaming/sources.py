"""Streaming sources: broker topics and typed decoding of their JSON values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions import json_value


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest", options: dict | None = None) -> DataFrame:
    """A topic as a stream of ``(key, value, topic, broker_ts, msg_id)`` strings, from the earliest or latest offset.

    ``msg_id`` is built from topic, partition and offset, so it is unique per message
    and equal for a redelivered one, and grows with the offset. Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    return _shape(reader, starting, options)


def read_topics(spark: SparkSession, servers: str, topics=None, pattern: str | None = None, starting: str = "earliest", options: dict | None = None) -> DataFrame:
    """Several topics as one stream, by list or by regular expression; ``topic`` tells them apart."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", ",".join(topics))
    return _shape(reader, starting, options)


def _shape(reader, starting: str, options: dict | None) -> DataFrame:
    reader = reader.option("startingOffsets", starting)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        F.col("timestamp").alias("broker_ts"),
        message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("msg_id"),
    )


def message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """One 63-bit id from 15 bits of the topic's hash, 12 bits of partition and 36 bits of offset."""
    return F.pmod(F.xxhash64(topic), F.lit(1 << 15)) * F.lit(1 << 48) + partition.cast("bigint") * F.lit(1 << 36) + offset


def decode_events(raw: DataFrame, schema: StructType, strict: bool = False, corrupt_column: str = "_corrupt") -> DataFrame:
    """JSON ``value`` to typed columns with a declared schema; missing fields are null.

    Permissive by default: a value that is not valid JSON gives null fields
    and keeps its text in ``corrupt_column``. ``strict`` fails the query on
    the first bad record instead.
    """
    mode = "FAILFAST" if strict else "PERMISSIVE"
    valid = json_value("value").isNotNull()
    parsed = F.from_json("value", schema, {"mode": mode})
    out = raw.withColumn("__p", parsed).select("*", "__p.*").drop("__p")
    return out.withColumn(corrupt_column, F.when(~valid, F.col("value")))
