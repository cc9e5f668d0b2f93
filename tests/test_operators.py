"""Building blocks and boundary rules on small hand-built rows (made up for the tests)."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators import Scan, asof_join, bucket_for, global_sessions, interval_join, keyed_last_n, keyed_scan
from tidewater.plans import containers, operations, payments, text

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def wall(seconds):
    """The instant as the naive UTC value Spark returns to Python in a UTC process."""
    return at(seconds).replace(tzinfo=None)


def test_keyed_scan_equals_plain_windows_with_a_hot_key_and_null_keys(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rnd.randint(0, 20)}")
        rows.append((i, key, at(rnd.randint(0, 5 * 86400)), rnd.randint(-5, 5)))
    df = spark.createDataFrame(rows, "msg_id long, key string, ts timestamp, x int")
    got = keyed_scan(
        df, ["key"], "ts", ["ts", "msg_id"],
        [Scan("s_in", "sum", F.col("x")), Scan("s_ex", "sum", F.col("x"), inclusive=False),
         Scan("m_fol", "max", F.struct("ts", "msg_id"), following=True, inclusive=False),
         Scan("mn_fol_in", "min", F.col("x"), following=True)],
        bucket="1 hour",
    )
    w = Window.partitionBy("key").orderBy("ts", "msg_id")
    want = df.select(
        "msg_id",
        F.coalesce(F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("s_in"),
        F.coalesce(F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("s_ex"),
        F.max(F.struct("ts", "msg_id")).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("m_fol"),
        F.min("x").over(w.rowsBetween(0, Window.unboundedFollowing)).alias("mn_fol_in"),
    )
    cols = ["msg_id", "s_in", "s_ex", "m_fol", "mn_fol_in"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_busy_minutes_get_narrower_buckets(spark):
    rows = spark.range(600).selectExpr("timestamp_millis(id * 100) AS ts", "id").union(spark.sql("SELECT TIMESTAMP '2025-06-01', 600L"))
    assert bucket_for(rows, "ts") == 60_000_000
    assert bucket_for(rows.limit(0), "ts") == 60_000_000
    width = bucket_for(rows, "ts", rows=100)
    assert width == 10_000_000
    counted = keyed_scan(rows, [], "ts", ["ts", "id"], [Scan("n", "sum", F.lit(1))], bucket=width)
    assert counted.where("n != id + 1").count() == 0


def test_keyed_last_n_across_buckets(spark):
    rows = [(i, "u", at(i * 5000), f"c{i}") for i in range(40)] + [(100, None, at(3), "x")]
    df = spark.createDataFrame(rows, "msg_id long, user string, ts timestamp, c string")
    got = {r.msg_id: list(r.recent) for r in keyed_last_n(df, ["user"], "ts", ["ts", "msg_id"], F.col("c"), 3, "recent", bucket="1 hour").collect()}
    for i in range(40):
        assert got[i] == [f"c{j}" for j in range(max(0, i - 2), i + 1)]
    assert got[100] == ["x"]


def test_global_sessions_span_ships_and_join_at_exact_gap(spark):
    rows = [(1, "A", at(0)), (2, "B", at(100)), (3, "A", at(200)), (4, "A", at(320)), (5, "B", at(441))]
    df = spark.createDataFrame(rows, "msg_id long, ship string, ts timestamp")
    got = {r.msg_id: (r.session_start, r.session_end) for r in global_sessions(df, "ts", "2 minutes").collect()}
    assert got[1] == got[2] == got[3] == got[4] == (wall(0), wall(440))
    assert got[5] == (wall(441), wall(561))


def test_interval_join_band_is_inclusive(spark):
    left = spark.createDataFrame([(1, "C", at(1000))], "pid long, c string, pt timestamp")
    right = spark.createDataFrame([(10, "C", at(700)), (11, "C", at(1300)), (12, "C", at(1301)), (13, "C", at(699)), (14, "D", at(1000))],
                                  "cid long, c2 string, ct timestamp")
    got = sorted(r.cid for r in interval_join(left, right, "c", "c2", "pt", "ct", "5 minutes", "5 minutes").collect())
    assert got == [10, 11]


def test_interval_join_collects_no_side_on_the_driver(spark):
    rows = spark.range(10).select(F.col("id").cast("string").alias("c"), F.timestamp_seconds("id").alias("t"))
    joined = interval_join(rows, rows.toDF("c2", "t2"), "c", "c2", "t", "t2", "5 minutes", "5 minutes")
    assert joined.count() == 10
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_asof_join_before_at_and_after_delete(spark):
    facts = spark.createDataFrame([(1, "S", at(5)), (2, "S", at(10)), (3, "S", at(30)), (4, None, at(30))], "msg_id long, ship string, ts timestamp")
    versions = spark.createDataFrame([(10, "S", at(10), 100, False), (11, "S", at(20), None, True)],
                                     "msg_id long, ship string, ts timestamp, cap int, deleted boolean")
    got = {r.msg_id: r.version for r in asof_join(facts, versions, "ship", "ts", "msg_id", ["cap", "deleted"]).collect()}
    assert got[1] is None and got[4] is None
    assert got[2].cap == 100
    assert got[3].deleted is True and got[3].cap is None


def payments_frame(spark, rows):
    schema = ("transaction_id string, msg_id long, customer_id string, card_id string, account_id string, merchant_id string, "
              "amount double, location string, city string, timestamp timestamp, broker_ts timestamp")
    return spark.createDataFrame(
        [(f"T{m}", m, cust, card, acc, "M1", amt, loc, city, t, t) for m, cust, card, acc, amt, loc, city, t in rows], schema
    )


def test_fraud_score_boundaries(spark):
    rows = [
        (1, "c1", "A", "a1", 200.0, "NY", "x", at(0)),
        (2, "c2", "B", "a2", 200.01, "NY", "x", at(0)),
        (3, "c3", "C", "a3", 1.0, "NY", "x", at(0)), (4, "c3", "C", "a3", 1.0, "NY", "x", at(5)), (5, "c3", "C", "a3", 1.0, "NY", "x", at(10)),
        (6, "c4", "D", "a4", 1.0, "NY", "x", at(0)), (7, "c4", "D", "a4", 300.0, "CA", "x", at(120)),
        (8, "c5", "E", "a5", 1.0, "NY", "x", at(0)), (9, "c5", "E", "a5", 300.0, "CA", "x", at(121)),
        (10, "c6", "F", "a6", 1.0, "ZZ", "x", at(0)), (11, "c6", "F", "a6", 300.0, "CA", "x", at(60)),
        (6, "c4", "D", "a4", 1.0, "NY", "x", at(0)),
    ]
    got = {r.msg_id: (r.score, r.status, r.severity) for r in payments.fraud_score(payments_frame(spark, rows)).collect()}
    assert got[1] == (0, "LEGIT", "NONE") and got[2] == (40, "FRAUD", "NONE")
    assert got[5] == (30, "LEGIT", "NONE")
    assert got[7] == (90, "FRAUD", "HIGH")
    assert got[9] == (40, "FRAUD", "NONE") and got[11] == (40, "FRAUD", "NONE")
    assert len(got) == 11


def test_customer_alerts_same_second_counts_once(spark):
    rows = [(1, "c", "A", "a", 1.0, "NY", "x", at(0.1)), (2, "c", "A", "a", 1.0, "NY", "x", at(0.5)), (3, "c", "A", "a", 1.0, "NY", "x", at(0.9))]
    got = payments.customer_fraud_alerts(payments_frame(spark, rows)).collect()
    assert got == []


def test_high_value_bursts_strictly_above(spark):
    rows = [(i, "c", "A", "a1", 5000.0, "NY", "x", at(i)) for i in range(3)] + [(10 + i, "c", "A", "a2", 5001.0, "NY", "x", at(i)) for i in range(3)]
    got = [(r.account_id, r.cnt) for r in payments.high_value_bursts(payments_frame(spark, rows)).collect()]
    assert got == [("a2", 3)]


def container_frame(spark, rows):
    schema = "msg_id long, containerId string, shipId string, eventType string, status string, location string, timestamp timestamp"
    return spark.createDataFrame(rows, schema)


def test_ship_turnaround_keeps_first_pending_load(spark):
    h = 3600
    rows = [(1, "C1", "S", "LOAD", None, None, at(0)), (2, "C1", "S", "LOAD", None, None, at(h)),
            (3, "C1", "S", "UNLOAD", None, None, at(3 * h)), (4, "C1", "S", "UNLOAD", None, None, at(4 * h))]
    got = [(r.load_msg_id, r.unload_msg_id, r.turnaround_hours) for r in containers.ship_turnaround(container_frame(spark, rows)).collect()]
    assert got == [(1, 3, 3.0)]


def test_delay_alert_on_time_delivery_and_missing_one(spark):
    h = 3600
    rows = [(1, "C1", "S", "LOAD", None, None, at(0)), (2, "C1", "S", "DELIVERED", None, None, at(24 * h)),
            (3, "C2", "S", "LOAD", None, None, at(0)), (4, "C3", "S", "MOVE", None, None, at(25 * h))]
    got = [r.load_msg_id for r in containers.container_delay_alerts(container_frame(spark, rows)).collect()]
    assert got == [3]


def test_staff_shift_last_pending_start(spark):
    h = 3600
    rows = [(1, "E", "START_SHIFT", at(0)), (2, "E", "START_SHIFT", at(h)), (3, "E", "BREAK", at(2 * h)),
            (4, "E", "END_SHIFT", at(3 * h)), (5, "E", "END_SHIFT", at(4 * h))]
    df = spark.createDataFrame([(m, s, e, t, t) for m, s, e, t in rows], "msg_id long, staffId string, eventType string, timestamp timestamp, broker_ts timestamp")
    got = [(r.end_msg_id, r.duration_seconds) for r in operations.staff_shift_durations(df).collect()]
    assert got == [(4, 7200)]


def test_clearance_sla_alternating_releases(spark):
    m = 60
    rows = [(1, "C", "HELD", at(0)), (2, "C", "RELEASED", at(10 * m)), (3, "C", "RELEASED", at(12 * m)), (4, "C", "RELEASED", at(30 * m))]
    df = spark.createDataFrame([(i, f"I{i}", c, "X", r, None, None, t, t) for i, c, r, t in rows],
                               "msg_id long, inspectionId string, containerId string, inspectorId string, result string, notes string, "
                               "processingMinutes double, timestamp timestamp, broker_ts timestamp")
    got = sorted((r.release_msg_id, r.minutes, r.violation) for r in operations.clearance_sla(df).collect())
    assert got == [(2, 10.0, False), (4, 18.0, True)]


def test_sentences_keep_their_marks(spark):
    docs = spark.createDataFrame([(1, "A b. C?--d!  e\r\nA b.")], "doc_id long, text string")
    got = {r.sentence: r["count"] for r in text.sentence_counts(docs).collect()}
    assert got == {"A b.": 2, "C?--d!": 1, "e": 1}


def test_hot_key_is_spread_over_many_tasks(spark):
    rnd = random.Random(3)
    n = 6000
    rows = [(i, "HOT" if i % 3 == 0 else f"k{rnd.randint(0, 500)}", at(rnd.randint(0, 10 * 86400)), 1) for i in range(n)]
    df = spark.createDataFrame(rows, "msg_id long, key string, ts timestamp, x int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        scanned = keyed_scan(df, ["key"], "ts", ["ts", "msg_id"], [Scan("c", "sum", F.col("x"))], bucket="1 hour")
        per_task = scanned.filter(F.col("key") == "HOT").groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < n / 3 / 2


def test_a_message_delivered_thousands_of_times_counts_once(spark):
    import contextlib
    import io

    base = [(i, "c", f"K{i % 5}", "a", 10.0 * i, "NY", "x", at(i * 7)) for i in range(4000)]
    copies = [base[17]] * 2000
    df = payments_frame(spark, base + copies)
    got = payments.fraud_score(df)
    want = payments.fraud_score(payments_frame(spark, base))
    assert sorted(got.collect()) == sorted(want.collect())
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain()
    plan = buf.getvalue()
    first_exchange = plan.rfind("Exchange")
    assert "HashAggregate" in plan[first_exchange:] or "SortAggregate" in plan[first_exchange:]
