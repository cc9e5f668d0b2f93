"""Session helpers: a SparkSession tuned for the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # An object that repeats a key is valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Keyed stream state (deadlines, buffers) lives in RocksDB: it spills to local disk and
    # supports the several state variables per key that stateful processors use.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "tidewater", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and skew-join handling on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder that driver and executors share, as ``spark.checkpoint.dir`` names it.

    A local session without that setting gets a folder of its own. On a cluster the setting is required: a
    folder of one machine would lose files that other machines need.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[[^]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tidewater-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Per-query streaming checkpoint location under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "streams", name)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from it.

    Used between passes of multi-pass jobs: after a lost executor, Spark
    restarts from the checkpointed files instead of replaying every earlier pass.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
