"""Structured Streaming: topic sources, sinks (JSON topics, upserts, JDBC, hourly files, fan-out),
restartable query start-up, and stateful processors (``deadlines.missing_arrivals_stream``,
``fraud.fraud_score_stream``) that keep bounded per-key state with event-time timers."""

from tidewater.streaming.sources import decode_events, read_topic, read_topics
from tidewater.streaming.sinks import (
    fan_out,
    hourly_json_files,
    json_records,
    late_rows_dropped,
    publish,
    read_output,
    read_upserted,
    replace_output,
    start,
    upsert_batches,
    upsert_jdbc,
    write_console,
    write_jdbc,
    write_topic,
)

__all__ = [
    "decode_events",
    "read_topic",
    "read_topics",
    "fan_out",
    "hourly_json_files",
    "json_records",
    "late_rows_dropped",
    "publish",
    "read_output",
    "read_upserted",
    "replace_output",
    "start",
    "upsert_batches",
    "upsert_jdbc",
    "write_console",
    "write_jdbc",
    "write_topic",
]
