"""Payment fraud jobs over ``payments`` (card transactions) and ``card_risk`` (risk profile per card)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import haversine_km
from tidewater.operators import distinct_in_partitions, micros_of, windowed_agg, with_lookback
from tidewater.operators.lookback import BUCKET, HOME
from tidewater.sources import distinct_messages, read_table

# Known payment locations (state codes) and their coordinates in degrees (lat, lon).
LOCATION_COORDS = {
    "NY": (40.7128, -74.0060),
    "CA": (34.0522, -118.2437),
    "TX": (29.7604, -95.3698),
    "FL": (25.7617, -80.1918),
    "IL": (41.8781, -87.6298),
}

# Coordinates as a DuckDB VALUES list, for the DuckDB SQL below.
_COORDS_SQL = ", ".join(f"('{k}', {lat}, {lon})" for k, (lat, lon) in LOCATION_COORDS.items())


def _coords(loc: Column) -> Column:
    m = F.create_map(
        *[x for k, (lat, lon) in LOCATION_COORDS.items() for x in (F.lit(k), F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon")))]
    )
    return F.try_element_at(m, loc)


# --------------------------------------------------------------------------- per-card rules


def card_features(
    payments: DataFrame,
    velocity_span: str = "10 seconds",
    travel_within: str = "120 seconds",
    travel_km: float = 500.0,
    bucket: str = "1 hour",
) -> DataFrame:
    """Per distinct payment, the per-card rule inputs.

    ``tx_count``: the card's rows from ``timestamp - velocity_span`` up to this
    row in (timestamp, msg_id) order. ``travel_hit``: the previous row of the
    card has a known location and this row a different known one, at most
    ``travel_within`` later and more than ``travel_km`` away.

    Both rules look back a bounded time, so each card is split into time
    buckets with a context halo (``with_lookback``); a card with a third of all
    traffic is spread over many tasks. The count is ``row_number`` minus the
    rows older than the span (an unbounded-preceding range frame), which is
    linear however bursty the card is.
    """
    span = micros_of(velocity_span)
    within = micros_of(travel_within)
    cols = ["msg_id", "transaction_id", "card_id", "amount", "location", "timestamp"]
    x = with_lookback(payments.select(*cols), "timestamp", max(span, within), bucket)
    x = distinct_in_partitions(x, ["card_id", BUCKET]).withColumn("__us", F.unix_micros("timestamp"))
    part = Window.partitionBy("card_id", BUCKET)
    w_rows = part.orderBy("timestamp", "msg_id")
    w_old = part.orderBy("__us").rangeBetween(Window.unboundedPreceding, -(span + 1))
    x = x.withColumns(
        {
            "tx_count": (F.row_number().over(w_rows) - F.coalesce(F.count(F.lit(1)).over(w_old), F.lit(0))).cast("bigint"),
            "__prev": F.lag(F.struct("location", "__us")).over(w_rows),
        }
    ).filter(F.col(HOME))
    here, there = _coords(F.col("location")), _coords(F.col("__prev.location"))
    dist = haversine_km(there.lat, there.lon, here.lat, here.lon)
    travel = (
        here.isNotNull()
        & there.isNotNull()
        & (F.col("location") != F.col("__prev.location"))
        & (F.col("__us") - F.col("__prev.__us") <= F.lit(within))
        & (dist > F.lit(travel_km))
    )
    return x.select(
        *cols,
        "tx_count",
        F.coalesce(travel, F.lit(False)).alias("travel_hit"),
        F.col("__prev.location").alias("from_location"),
        F.when(travel, F.round(dist, 2)).alias("distance_km"),
    )


def fraud_score(
    payments: DataFrame,
    amount_over: float = 200.0,
    velocity_count: int = 3,
    velocity_span: str = "10 seconds",
    travel_within: str = "120 seconds",
    bucket: str = "1 hour",
) -> DataFrame:
    """Score each card payment: +40 large amount, +30 velocity, +50 impossible travel.

    status FRAUD at a score of 40 or more, else LEGIT; severity HIGH at 70 or more.
    Use ``route(df, "status", ["FRAUD", "LEGIT"])`` to send the two labels to separate outputs.
    """
    f = card_features(payments, velocity_span, travel_within, bucket=bucket)
    score = (
        F.when(F.col("amount") > amount_over, 40).otherwise(0)
        + F.when(F.col("tx_count") >= velocity_count, 30).otherwise(0)
        + F.when(F.col("travel_hit"), 50).otherwise(0)
    ).cast("int")
    return f.select(
        "msg_id",
        "transaction_id",
        "card_id",
        "amount",
        "location",
        "timestamp",
        "tx_count",
        score.alias("score"),
    ).withColumns(
        {
            "status": F.when(F.col("score") >= 40, "FRAUD").otherwise("LEGIT"),
            "severity": F.when(F.col("score") >= 70, "HIGH").otherwise("NONE"),
        }
    )


def fraud_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_score(read_table(spark, folder, "payments"))


_CARD_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM payments),
c(loc, lat, lon) AS (VALUES {_COORDS_SQL}),
f AS (
  SELECT d.*,
         count(*) OVER (PARTITION BY card_id ORDER BY epoch_us("timestamp") RANGE BETWEEN 10000000 PRECEDING AND CURRENT ROW)
         - count(*) OVER (PARTITION BY card_id, "timestamp" ORDER BY msg_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS tx_count,
         lag(location) OVER w AS prev_loc, lag("timestamp") OVER w AS prev_ts
  FROM d WINDOW w AS (PARTITION BY card_id ORDER BY "timestamp", msg_id)),
g AS (
  SELECT f.*, 2 * 6371 * atan2(sqrt(a), sqrt(1 - a)) AS dist
  FROM (SELECT f.*, pow(sin(radians(c2.lat - c1.lat) / 2), 2)
                    + cos(radians(c1.lat)) * cos(radians(c2.lat)) * pow(sin(radians(c2.lon - c1.lon) / 2), 2) AS a,
               c1.loc AS k1, c2.loc AS k2
        FROM f LEFT JOIN c c1 ON f.prev_loc = c1.loc LEFT JOIN c c2 ON f.location = c2.loc) f),
h AS (SELECT g.*, coalesce(k1 IS NOT NULL AND k2 IS NOT NULL AND prev_loc <> location
                           AND epoch_us("timestamp") - epoch_us(prev_ts) <= 120000000 AND dist > 500, false) AS travel FROM g)
"""

FRAUD_SCORE_SQL = (
    _CARD_FEATURES_SQL
    + """
SELECT msg_id, transaction_id, card_id, amount, location, "timestamp", tx_count, score,
       CASE WHEN score >= 40 THEN 'FRAUD' ELSE 'LEGIT' END AS status, CASE WHEN score >= 70 THEN 'HIGH' ELSE 'NONE' END AS severity
FROM (SELECT h.*, ((CASE WHEN amount > 200 THEN 40 ELSE 0 END) + (CASE WHEN tx_count >= 3 THEN 30 ELSE 0 END)
                   + (CASE WHEN travel THEN 50 ELSE 0 END))::INT AS score FROM h)
"""
)


def fraud_rule_alerts(
    payments: DataFrame,
    amount_over: float = 200.0,
    velocity_count: int = 3,
    velocity_span: str = "10 seconds",
    travel_within: str = "120 seconds",
    bucket: str = "1 hour",
) -> DataFrame:
    """One row per rule a card payment triggers: HIGH_AMOUNT, VELOCITY, IMPOSSIBLE_TRAVEL.

    Each rule fills its own detail columns (amount; tx_count and window_sec;
    from/to location and distance); the others are null.
    """
    f = card_features(payments, velocity_span, travel_within, bucket=bucket)
    window_sec = micros_of(velocity_span) // 1_000_000
    null_s, null_d, null_l, null_i = (F.lit(None).cast(t) for t in ("string", "double", "bigint", "int"))
    hits = F.array(
        F.when(
            F.col("amount") > amount_over,
            F.struct(F.lit("HIGH_AMOUNT").alias("rule"), F.lit("HIGH").alias("severity"), F.col("amount").alias("amount"),
                     null_l.alias("tx_count"), null_i.alias("window_sec"), null_s.alias("from_location"),
                     null_s.alias("to_location"), null_d.alias("distance_km")),
        ),
        F.when(
            F.col("tx_count") >= velocity_count,
            F.struct(F.lit("VELOCITY").alias("rule"), F.lit("MEDIUM").alias("severity"), null_d.alias("amount"),
                     F.col("tx_count").alias("tx_count"), F.lit(window_sec).cast("int").alias("window_sec"),
                     null_s.alias("from_location"), null_s.alias("to_location"), null_d.alias("distance_km")),
        ),
        F.when(
            F.col("travel_hit"),
            F.struct(F.lit("IMPOSSIBLE_TRAVEL").alias("rule"), F.lit("HIGH").alias("severity"), null_d.alias("amount"),
                     null_l.alias("tx_count"), null_i.alias("window_sec"), F.col("from_location").alias("from_location"),
                     F.col("location").alias("to_location"), F.col("distance_km").alias("distance_km")),
        ),
    )
    e = f.select("msg_id", "card_id", "timestamp", F.explode(F.array_compact(hits)).alias("h"))
    return e.select(
        "msg_id", "h.rule", "h.severity", "card_id", "timestamp", "h.amount", "h.tx_count", "h.window_sec",
        "h.from_location", "h.to_location", "h.distance_km",
    )


def fraud_rule_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_rule_alerts(read_table(spark, folder, "payments"))


FRAUD_RULE_ALERTS_SQL = (
    _CARD_FEATURES_SQL
    + """
SELECT msg_id, 'HIGH_AMOUNT' AS rule, 'HIGH' AS severity, card_id, "timestamp", amount, NULL::BIGINT AS tx_count,
       NULL::INT AS window_sec, NULL AS from_location, NULL AS to_location, NULL::DOUBLE AS distance_km FROM h WHERE amount > 200
UNION ALL
SELECT msg_id, 'VELOCITY', 'MEDIUM', card_id, "timestamp", NULL, tx_count, 10, NULL, NULL, NULL FROM h WHERE tx_count >= 3
UNION ALL
SELECT msg_id, 'IMPOSSIBLE_TRAVEL', 'HIGH', card_id, "timestamp", NULL, NULL, NULL, prev_loc, location, round(dist, 2) FROM h WHERE travel
"""
)


def customer_fraud_alerts(
    payments: DataFrame,
    amount_over: float = 1000.0,
    rapid_count: int = 3,
    rapid_seconds: int = 10,
    watched=("TX", "FL"),
    bucket: str = "1 hour",
) -> DataFrame:
    """Per customer, alerts for large payments, rapid use and watched states.

    ``recent_count`` counts distinct whole epoch seconds among the customer's
    rows up to this one within the last ``rapid_seconds`` seconds; events in
    the same second count once.
    """
    cols = ["msg_id", "customer_id", "amount", "location", "timestamp"]
    x = with_lookback(payments.select(*cols), "timestamp", f"{rapid_seconds + 1} seconds", bucket)
    x = distinct_in_partitions(x, ["customer_id", BUCKET]).withColumn("__sec", F.floor(F.unix_micros("timestamp") / 1_000_000))
    part = Window.partitionBy("customer_id", BUCKET)
    w_rows = part.orderBy("timestamp", "msg_id")
    first_of_sec = F.when(F.lag("__sec").over(w_rows).eqNullSafe(F.col("__sec")), 0).otherwise(1)
    x = x.withColumn("__first", first_of_sec)
    seen = F.sum("__first").over(w_rows.rowsBetween(Window.unboundedPreceding, 0))
    older = F.sum("__first").over(part.orderBy("__sec").rangeBetween(Window.unboundedPreceding, -(rapid_seconds + 1)))
    x = x.withColumn("recent_count", (seen - F.coalesce(older, F.lit(0))).cast("bigint")).filter(F.col(HOME))
    hits = F.array(
        F.when(F.col("amount") > amount_over, F.lit("HIGH_AMOUNT")),
        F.when(F.col("recent_count") >= rapid_count, F.lit("RAPID_USAGE")),
        F.when(F.col("location").isin(*watched), F.lit("SUSPICIOUS_LOCATION")),
    )
    return x.select(
        "msg_id", "customer_id", F.explode(F.array_compact(hits)).alias("alert"), "amount", "location", "recent_count", "timestamp"
    )


def customer_fraud_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_fraud_alerts(read_table(spark, folder, "payments"))


CUSTOMER_FRAUD_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT *, floor(epoch_us("timestamp") / 1000000)::BIGINT AS sec FROM payments),
s AS (SELECT DISTINCT customer_id, sec FROM d),
r AS (SELECT customer_id, sec, count(*) OVER (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 10 PRECEDING AND CURRENT ROW) AS recent_count FROM s),
x AS (SELECT d.*, r.recent_count FROM d JOIN r ON d.customer_id IS NOT DISTINCT FROM r.customer_id AND d.sec = r.sec)
SELECT msg_id, customer_id, 'HIGH_AMOUNT' AS alert, amount, location, recent_count, "timestamp" FROM x WHERE amount > 1000
UNION ALL SELECT msg_id, customer_id, 'RAPID_USAGE', amount, location, recent_count, "timestamp" FROM x WHERE recent_count >= 3
UNION ALL SELECT msg_id, customer_id, 'SUSPICIOUS_LOCATION', amount, location, recent_count, "timestamp" FROM x WHERE location IN ('TX', 'FL')
"""


# --------------------------------------------------------------------------- account windows


def high_value_bursts(payments: DataFrame, amount_over: float = 5000.0, min_count: int = 3, size: str = "1 minute") -> DataFrame:
    """Accounts with at least ``min_count`` payments above ``amount_over`` in a tumbling window."""
    d = distinct_messages(payments.filter(F.col("amount") > amount_over))
    g = windowed_agg(d, "timestamp", size, ["account_id"], [F.count(F.lit(1)).alias("cnt")])
    return g.filter(F.col("cnt") >= min_count).select("account_id", "window_start", "cnt")


def high_value_bursts_job(spark: SparkSession, folder: str) -> DataFrame:
    return high_value_bursts(read_table(spark, folder, "payments"))


HIGH_VALUE_BURSTS_SQL = """
SELECT account_id, to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS window_start, count(*) AS cnt
FROM (SELECT DISTINCT * FROM payments WHERE amount > 5000) GROUP BY ALL HAVING count(*) >= 3
"""


def multi_city_activity(payments: DataFrame, size: str = "4 minutes") -> DataFrame:
    """Accounts paying in more than one distinct city within a tumbling window."""
    d = distinct_messages(payments)
    # Streams have no distinct count; an account's cities within one window are a small set.
    cities = F.size(F.collect_set("city")).cast("bigint") if d.isStreaming else F.count_distinct("city")
    g = windowed_agg(d, "timestamp", size, ["account_id"], [cities.alias("cnt")])
    return g.filter(F.col("cnt") > 1).select("account_id", "window_start", "cnt")


def multi_city_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return multi_city_activity(read_table(spark, folder, "payments"))


MULTI_CITY_ACTIVITY_SQL = """
SELECT account_id, to_timestamp(floor(epoch_us("timestamp") / 240000000) * 240) AS window_start, count(DISTINCT city) AS cnt
FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL HAVING count(DISTINCT city) > 1
"""


def account_fraud_alerts(payments: DataFrame) -> DataFrame:
    """Bursts and multi-city activity as one alert feed keyed by (account_id, rule, window_start).

    On a stream with a watermark, run it in append mode: each window's alert comes once, when it has closed.
    Write it with ``tidewater.streaming.upsert_batches`` or, to a compacted topic, with ``write_topic``, with
    the three columns as keys.
    """
    b = high_value_bursts(payments).withColumn("rule", F.lit("HIGH_VALUE_BURST"))
    m = multi_city_activity(payments).withColumn("rule", F.lit("MULTI_CITY"))
    return b.unionByName(m).select("account_id", "rule", "window_start", "cnt")


def account_fraud_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return account_fraud_alerts(read_table(spark, folder, "payments"))


ACCOUNT_FRAUD_ALERTS_SQL = f"""
SELECT account_id, 'HIGH_VALUE_BURST' AS rule, window_start, cnt FROM ({HIGH_VALUE_BURSTS_SQL})
UNION ALL SELECT account_id, 'MULTI_CITY', window_start, cnt FROM ({MULTI_CITY_ACTIVITY_SQL})
"""


# --------------------------------------------------------------------------- risk profiles


def card_risk_enrichment(payments: DataFrame, card_risk: DataFrame) -> DataFrame:
    """Each distinct payment with its card's risk profile, 'unknown' when there is none.

    A plain join: Spark broadcasts the profiles when their size in bytes allows it.
    """
    d = distinct_messages(payments).select("msg_id", "transaction_id", "card_id", "amount", "merchant_id", "timestamp")
    j = d.join(card_risk.select("card_id", "risk"), "card_id", "left")
    return j.select("msg_id", "transaction_id", "card_id", "amount", "merchant_id", "timestamp", F.coalesce("risk", F.lit("unknown")).alias("risk"))


def card_risk_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    return card_risk_enrichment(read_table(spark, folder, "payments"), read_table(spark, folder, "card_risk"))


CARD_RISK_ENRICHMENT_SQL = """
SELECT p.msg_id, p.transaction_id, p.card_id, p.amount, p.merchant_id, p."timestamp", coalesce(r.risk, 'unknown') AS risk
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN card_risk r ON p.card_id = r.card_id
"""


def fraud_ratio(payments: DataFrame, card_risk: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Share of payments on high-risk cards per tumbling window (no key)."""
    e = card_risk_enrichment(payments, card_risk)
    g = windowed_agg(
        e, "timestamp", size, [], [F.count(F.lit(1)).alias("total_txns"), F.count_if(F.col("risk") == "high").alias("high_risk_txns")]
    )
    return g.withColumn("fraud_ratio", F.col("high_risk_txns") / F.col("total_txns"))


def fraud_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_ratio(read_table(spark, folder, "payments"), read_table(spark, folder, "card_risk"))


FRAUD_RATIO_SQL = f"""
SELECT to_timestamp(floor(epoch_us("timestamp") / 30000000) * 30) AS window_start,
       to_timestamp(floor(epoch_us("timestamp") / 30000000) * 30 + 30) AS window_end,
       count(*) AS total_txns, count(*) FILTER (WHERE risk = 'high') AS high_risk_txns,
       count(*) FILTER (WHERE risk = 'high') / count(*) AS fraud_ratio
FROM ({CARD_RISK_ENRICHMENT_SQL}) GROUP BY ALL
"""


def _label(amount_over: float) -> Column:
    return F.when(F.col("amount") > amount_over, "FRAUD").otherwise("GENUINE")


def fraud_label_counts(payments: DataFrame, amount_over: float = 1000.0, size: str = "30 seconds", wall_clock: bool = False) -> DataFrame:
    """FRAUD/GENUINE counts per tumbling window of processing time.

    Processing time is the arrival time ``broker_ts``, which makes the answer
    repeatable. With ``wall_clock`` on a stream, windows follow the clock of
    the micro-batch (``current_timestamp``) instead; emit them in update mode.
    """
    d = distinct_messages(payments).withColumn("label", _label(amount_over))
    if wall_clock:
        d = d.withColumn("__now", F.current_timestamp())
        return windowed_agg(d, "__now", size, ["label"], [F.count(F.lit(1)).alias("count")])
    return windowed_agg(d, "broker_ts", size, ["label"], [F.count(F.lit(1)).alias("count")])


def fraud_label_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_label_counts(read_table(spark, folder, "payments"))


FRAUD_LABEL_COUNTS_SQL = """
SELECT CASE WHEN amount > 1000 THEN 'FRAUD' ELSE 'GENUINE' END AS label,
       to_timestamp(floor(epoch_us(broker_ts) / 30000000) * 30) AS window_start,
       to_timestamp(floor(epoch_us(broker_ts) / 30000000) * 30 + 30) AS window_end, count(*) AS count
FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL
"""


def fraud_vs_genuine(payments: DataFrame, amount_over: float = 1000.0, size: str = "30 seconds") -> DataFrame:
    """Per event-time window, FRAUD and GENUINE counts side by side."""
    d = distinct_messages(payments).withColumn("label", _label(amount_over))
    return windowed_agg(
        d,
        "timestamp",
        size,
        [],
        [F.count_if(F.col("label") == "FRAUD").alias("fraud_count"), F.count_if(F.col("label") == "GENUINE").alias("genuine_count")],
    )


def fraud_vs_genuine_job(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_vs_genuine(read_table(spark, folder, "payments"))


FRAUD_VS_GENUINE_SQL = """
SELECT to_timestamp(floor(epoch_us("timestamp") / 30000000) * 30) AS window_start,
       to_timestamp(floor(epoch_us("timestamp") / 30000000) * 30 + 30) AS window_end,
       count(*) FILTER (WHERE amount > 1000) AS fraud_count, count(*) FILTER (WHERE NOT coalesce(amount > 1000, false)) AS genuine_count
FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL
"""


# --------------------------------------------------------------------------- stolen card data


def compromised_merchants(payments: DataFrame) -> DataFrame:
    """Per merchant, the share of its cards that later had a fraudulent payment elsewhere.

    A high share points to a merchant where card data was stolen. Per card only its latest fraud and its latest one
    at any other merchant are kept: one of the two decides for every merchant, so payments are never paired.
    """
    known = payments.filter(F.col("merchant_id").isNotNull())
    frauds = fraud_score(payments).filter(F.col("status") == "FRAUD").select("msg_id")
    by_merchant = known.join(frauds, "msg_id", "left_semi").groupBy("card_id", "merchant_id").agg(F.max("timestamp").alias("at"))
    latest = by_merchant.groupBy("card_id").agg(F.max(F.struct("at", "merchant_id")).alias("latest"))
    others = by_merchant.join(latest, "card_id").filter(F.col("merchant_id") != F.col("latest.merchant_id"))
    before = others.groupBy("card_id").agg(F.max("at").alias("latest_elsewhere"))
    first_use = known.groupBy("card_id", "merchant_id").agg(F.min("timestamp").alias("first_use"))
    cards = first_use.join(latest, "card_id", "left").join(before, "card_id", "left")
    last_fraud = F.when(F.col("latest.merchant_id") != F.col("merchant_id"), F.col("latest.at")).otherwise(F.col("latest_elsewhere"))
    counted = cards.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(last_fraud > F.col("first_use")).alias("cards_hit_later")
    )
    return counted.withColumn("hit_share", F.col("cards_hit_later") / F.col("cards"))


def compromised_merchants_job(spark: SparkSession, folder: str) -> DataFrame:
    return compromised_merchants(read_table(spark, folder, "payments"))


COMPROMISED_MERCHANTS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments WHERE merchant_id IS NOT NULL),
s AS (SELECT msg_id FROM ({FRAUD_SCORE_SQL}) WHERE status = 'FRAUD'),
fraud AS (SELECT card_id, merchant_id, "timestamp" AS at FROM p WHERE msg_id IN (SELECT msg_id FROM s)),
u AS (SELECT card_id, merchant_id, min("timestamp") AS first_use FROM p GROUP BY ALL),
h AS (SELECT u.*, EXISTS (SELECT 1 FROM fraud f WHERE f.card_id = u.card_id AND f.merchant_id <> u.merchant_id AND f.at > u.first_use) AS hit FROM u)
SELECT merchant_id, count(*) AS cards, count(*) FILTER (WHERE hit) AS cards_hit_later,
       count(*) FILTER (WHERE hit) / count(*) AS hit_share
FROM h GROUP BY merchant_id
"""
