"""Product and container events of one container at about the same time, found while both arrive as streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.messages import decode_products

MATCH_COLUMNS = [
    "product_msg_id", "container_msg_id", "productId", "name", "category", "quantity", "product_status", "product_time",
    "containerId", "location", "sealNumber", "container_status", "container_time",
]


def seen_at(event_time: Column) -> Column:
    """Event time for watermarks: no later than the broker took the row, so that a wrong clock makes no other row late."""
    return F.least(event_time, F.col("broker_ts"))


def timed_products(raw: DataFrame, *keep: str) -> DataFrame:
    """Decoded product messages that have a container and an event time, with ``seen_at``."""
    rows = decode_products(raw, ("msg_id", "broker_ts", *keep))
    rows = rows.where(F.col("event_time").isNotNull() & F.col("containerId").isNotNull())
    return rows.withColumn("seen_at", seen_at(F.col("event_time")))


def product_container_match_stream(products: DataFrame, containers: DataFrame, watermarks: tuple[str, str], band: str = "5 minutes") -> DataFrame:
    """``plans.containers.product_container_match`` on two streams: pairs of events at most ``band`` apart.

    ``watermarks`` are how late rows of each stream may come. A row is kept until event time is past all that could
    match it. Rows from ahead of their arrival, by a wrong clock, may find a match at any later time; they are joined
    apart from the others and kept for good, so that only these few are.
    """
    p = timed_products(products).select(
        F.col("msg_id").alias("product_msg_id"), "productId", "name", "category", "quantity", F.col("status").alias("product_status"),
        F.col("event_time").alias("product_time"), F.col("containerId").alias("product_container"), F.col("seen_at").alias("product_seen"),
    )
    c = containers.select(
        F.col("msg_id").alias("container_msg_id"), "containerId", "location", "sealNumber", F.col("status").alias("container_status"),
        F.col("timestamp").alias("container_time"), seen_at(F.col("timestamp")).alias("container_seen"),
    )
    p, c = p.withWatermark("product_seen", watermarks[0]), c.withWatermark("container_seen", watermarks[1])
    near = F.expr(f"container_time BETWEEN product_time - INTERVAL {band} AND product_time + INTERVAL {band}")
    # What follows for event time where the other side's clock was right. Spark drops kept rows by these.
    container_ends = F.expr(f"product_seen <= container_seen + INTERVAL {band}")
    product_ends = F.expr(f"container_seen <= product_seen + INTERVAL {band}")
    p_ahead, c_ahead = F.col("product_time") > F.col("product_seen"), F.col("container_time") > F.col("container_seen")
    same = F.col("product_container") == F.col("containerId")
    pairs = [
        p.where(~p_ahead).join(c.where(~c_ahead), same & near & container_ends & product_ends),
        p.where(p_ahead).join(c.where(~c_ahead), same & near & container_ends),
        p.where(~p_ahead).join(c.where(c_ahead), same & near & product_ends),
        p.where(p_ahead).join(c.where(c_ahead), same & near),
    ]
    found = [pair.select(*MATCH_COLUMNS, "product_seen") for pair in pairs]
    # Copies of a message match too; of their equal pairs one goes on.
    matches = found[0].union(found[1]).union(found[2]).union(found[3])
    return matches.dropDuplicates(["product_msg_id", "container_msg_id", "product_seen"]).select(*MATCH_COLUMNS)
