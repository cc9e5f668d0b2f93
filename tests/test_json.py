"""What counts as valid JSON, and values at the edges of their types."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions import json_value
from tidewater.plans import containers

NOW = dt.datetime(2025, 6, 1, 12)
VALID = ['{"a": 1}', ' [1, 2] \n', '"x"', "0", "null", "true", '{"a": 1, "a": 2}', "{}", '{"a": {"a": [{}]}}', "-1.5e3"]
INVALID = ["", " ", '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1', "NaN", '{"a": NaN}', "1, 2", "{'a': 1}", "{} ]", '1,"x"', "01", "[1,]"]


def test_only_whole_values_are_json(spark):
    rows = spark.createDataFrame([(text,) for text in [*VALID, *INVALID, None]], "value string")
    found = rows.select(json_value("value").isNotNull()).collect()
    assert [row[0] for row in found] == [True] * len(VALID) + [False] * (len(INVALID) + 1)


def messages(spark, values, topic="salestransactions"):
    rows = [(i, topic, None, value, NOW) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id long, topic string, msg_key string, value string, broker_ts timestamp")


def test_dwell_of_a_container_with_very_many_deliveries(spark):
    """One unload and 10,000 deliveries one second apart: the sum of their times exceeds 64 bits."""
    start = spark.range(1).select(F.lit(-1).cast("long").alias("msg_id"), F.lit("UNLOAD").alias("eventType"), F.lit(NOW).alias("timestamp"))
    ends = spark.range(10_000).select("id", F.lit("DELIVERED"), F.lit(NOW) + F.make_dt_interval(secs=F.col("id") + 1))
    events = start.union(ends).select("*", F.lit("C").alias("containerId"), F.lit("YARD").alias("location"), F.col("eventType").alias("status"))
    assert [row["metric_value"] for row in containers.yard_dwell(events).collect()] == [5000.5]
