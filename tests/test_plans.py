"""Physical plans of every batch job: no Python evaluation, and Parquet scans read only the columns they need."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tidewater.operators import Scan, keyed_scan
from tidewater.plans import  text


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_copies_are_not_shuffled_apart_for_running_maxima(spark, data_root):
    """The per-bucket totals of a ``max`` come from the rows as delivered; a ``sum`` must drop copies first."""
    rows = spark.read.parquet(f"{data_root}/sf0.001/staff_events.parquet")
    exchanges = {}
    for func in ("max", "sum"):
        scanned = keyed_scan(rows, ["staffId"], "timestamp", ["timestamp", "msg_id"], [Scan("y", func, F.col("msg_id"))], distinct_on=["msg_id"])
        tree = formatted_plan(scanned).split("\n\n")[0]
        exchanges[func] = len(re.findall(r"- Exchange", tree))
    assert exchanges["max"] < exchanges["sum"]
