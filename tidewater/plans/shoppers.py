"""What shop-site users do with items: recommendations from shared use, and the way from a view to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import Scan, keyed_scan
from tidewater.sources import read_table


def collaborative_recommendations(activity: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` items new to each user, chosen by what users with shared items have used.

    Two items are similar by the cosine of their users. An item scores the sum of its similarity to the user's items,
    rounded to 6 decimals; equal scores go to the smaller item_id. Item pairs are counted before they are shuffled, and
    the joins are by user, so that Spark splits users with very many items.
    """
    used = activity.filter(F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    users = used.groupBy("item_id").agg(F.count(F.lit(1)).alias("users"))
    pairs = used.join(used.withColumnRenamed("item_id", "other_id"), "user_id").filter(F.col("item_id") != F.col("other_id"))
    shared = pairs.groupBy("item_id", "other_id").agg(F.count(F.lit(1)).alias("shared"))
    similar = shared.join(users, "item_id").join(users.toDF("other_id", "other_users"), "other_id").select(
        "item_id", "other_id", (F.col("shared") / F.sqrt(F.col("users") * F.col("other_users"))).alias("similarity")
    )
    scores = used.join(similar, "item_id").groupBy("user_id", F.col("other_id").alias("item_id")).agg(F.round(F.sum("similarity"), 6).alias("score"))
    new = scores.join(used, ["user_id", "item_id"], "left_anti").filter(F.col("score") > 0)
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return new.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most).select("user_id", "rank", "item_id", "score")


def collaborative_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    return collaborative_recommendations(read_table(spark, folder, "user_activity"))


COLLABORATIVE_RECOMMENDATIONS_SQL = """
WITH u AS (SELECT DISTINCT user_id, item_id FROM user_activity WHERE item_id IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM u GROUP BY item_id),
p AS (SELECT a.item_id AS i, b.item_id AS j, count(*) AS shared FROM u a JOIN u b USING (user_id) WHERE a.item_id <> b.item_id GROUP BY ALL),
s AS (SELECT i, j, shared / sqrt(x.n * y.n) AS similarity FROM p JOIN n x ON x.item_id = i JOIN n y ON y.item_id = j),
c AS (SELECT u.user_id, s.j AS item_id, round(sum(similarity), 6) AS score FROM u JOIN s ON s.i = u.item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank
      FROM c ANTI JOIN u USING (user_id, item_id) WHERE score > 0)
SELECT user_id, rank, item_id, score FROM r WHERE rank <= 5
"""


def purchase_funnel(activity: DataFrame) -> DataFrame:
    """Per item: users who viewed it, then put it in the cart, then bought it, and the median hours that took.

    Each stage is a user's earliest event at or after the stage before. Buyers' times are put in order per item in
    buckets, so that the median is a lookup by place, however popular the item.
    """
    rows = activity.filter(F.col("item_id").isNotNull()).select("user_id", "item_id", "event_type", "timestamp")
    user_item = ["user_id", "item_id"]

    def reached(stage: str, kind: str, before: DataFrame | None = None, since: str = "") -> DataFrame:
        events = rows.filter(F.col("event_type") == kind)
        if before is None:
            return events.groupBy(*user_item).agg(F.min("timestamp").alias(stage))
        events = events.groupBy(*user_item, "timestamp").agg(F.lit(1)).join(before, user_item).filter(F.col("timestamp") >= F.col(since))
        return events.groupBy(*user_item).agg(F.min("timestamp").alias(stage), *(F.min(c).alias(c) for c in before.columns if c not in user_item))

    viewed = reached("viewed", "view")
    carted = reached("carted", "add_to_cart", viewed, "viewed")
    bought = reached("bought", "purchase", carted, "carted")
    counts = [stage.groupBy("item_id").agg(F.count(F.lit(1)).alias(name)) for stage, name in ((viewed, "viewers"), (carted, "carters"), (bought, "buyers"))]
    funnel = rows.select("item_id").distinct()
    for stage in counts:
        funnel = funnel.join(stage, "item_id", "left")
    funnel = funnel.fillna(0)
    taken = bought.select("item_id", "user_id", F.timestamp_micros(F.unix_micros("bought") - F.unix_micros("viewed")).alias("taken"))
    placed = keyed_scan(taken, ["item_id"], "taken", ["taken", "user_id"], [Scan("place", "sum", F.lit(1).cast("bigint"))], bucket="10 minutes")
    middle = placed.join(counts[2], "item_id").filter(F.col("place").between(F.floor((F.col("buyers") + 1) / 2), F.floor(F.col("buyers") / 2) + 1))
    median = middle.groupBy("item_id").agg((F.avg(F.unix_micros("taken")) / 3_600_000_000.0).alias("median_hours_to_buy"))
    return funnel.join(median, "item_id", "left").select(
        "item_id", "viewers", "carters", "buyers", F.try_divide("carters", "viewers").alias("cart_rate"),
        F.try_divide("buyers", "carters").alias("buy_rate"), "median_hours_to_buy",
    )


def purchase_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_funnel(read_table(spark, folder, "user_activity"))


PURCHASE_FUNNEL_SQL = """
WITH a AS (SELECT * FROM user_activity WHERE item_id IS NOT NULL),
v AS (SELECT user_id, item_id, min("timestamp") AS viewed FROM a WHERE event_type = 'view' GROUP BY ALL),
c AS (SELECT user_id, item_id, viewed, min("timestamp") AS carted FROM a JOIN v USING (user_id, item_id)
      WHERE event_type = 'add_to_cart' AND "timestamp" >= viewed GROUP BY ALL),
b AS (SELECT user_id, item_id, viewed, min("timestamp") AS bought FROM a JOIN c USING (user_id, item_id)
      WHERE event_type = 'purchase' AND "timestamp" >= carted GROUP BY ALL),
f AS (SELECT item_id, (SELECT count(*) FROM v WHERE v.item_id = i.item_id) AS viewers, (SELECT count(*) FROM c WHERE c.item_id = i.item_id) AS carters,
             (SELECT count(*) FROM b WHERE b.item_id = i.item_id) AS buyers FROM (SELECT DISTINCT item_id FROM a) i),
m AS (SELECT item_id, median(epoch_us(bought) - epoch_us(viewed)) / 3600000000.0 AS median_hours_to_buy FROM b GROUP BY item_id)
SELECT item_id, viewers, carters, buyers, carters / nullif(viewers, 0) AS cart_rate, buyers / nullif(carters, 0) AS buy_rate, median_hours_to_buy
FROM f LEFT JOIN m USING (item_id)
"""
