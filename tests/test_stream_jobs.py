"""Stream jobs over landed tables give the table jobs' answers, in whatever order the files came."""

import datetime as dt
import glob
import math
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.plans import containers, operations
from tidewater.sources import read_table
from tidewater.streaming import jobs, live
from tidewater.streaming.live import count_in_port, sum_weight_sessions
from tidewater.streaming.matches import product_container_match_stream
from tidewater.streaming.replay import BATCHES, ONCE, Replay

CASES = [
    (jobs.container_delay_alerts_stream_job, containers.container_delay_alerts_job),
    (jobs.truck_trip_stats_stream_job, operations.truck_trip_stats_job),
    (jobs.product_container_match_stream_job, containers.product_container_match_job),
    (jobs.container_weight_sessions_stream_job, containers.container_weight_sessions_job),
    (jobs.in_port_count_stream_job, containers.in_port_count_job),
    (jobs.yard_dwell_stream_job, containers.yard_dwell_job),
]


def _same_rows(found, wanted):
    assert found.columns == wanted.columns
    found, wanted = (sorted(map(tuple, df.collect()), key=lambda row: repr(row[:4])) for df in (found, wanted))
    assert len(found) == len(wanted) > 0
    close = lambda a, b: math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b
    assert [pair for pair in zip(found, wanted) if not all(map(close, *pair))] == []


def _land(table, folder, name, order, files=3):
    """Lands a table as one folder, a file at a time, in the given order."""
    parts = table.withColumn("__part", F.ntile(files).over(Window.orderBy(order)))
    for part in range(1, files + 1):
        parts.where(F.col("__part") == part).drop("__part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module", params=["as they came", "latest first"])
def landed(request, spark, odd, tmp_path_factory):
    """The events of a tenth of the containers, with product messages made up to lie near them."""
    folder = str(tmp_path_factory.mktemp("landed"))
    order = F.col("broker_ts") if request.param == "as they came" else F.desc("broker_ts")
    events = read_table(spark, odd, "container_events").where("pmod(hash(containerId), 10) = 0")
    times = F.date_format(F.date_trunc("second", "timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    value = F.to_json(F.struct("containerId", times.alias("timestamp")))
    near = events.select((F.col("msg_id") + 10**6).alias("msg_id"), F.lit("p").alias("msg_key"), value.alias("value"), "broker_ts")
    _land(events, folder, "container_events", order)
    _land(near, folder, "product_messages", order)
    _land(read_table(spark, odd, "truck_events"), folder, "truck_events", order)
    return folder


@pytest.mark.parametrize("stream_job,table_job", CASES, ids=[case[1].__name__ for case in CASES])
def test_replayed_streams_equal_the_tables(spark, landed, stream_job, table_job):
    _same_rows(stream_job(spark, landed), table_job(spark, landed))


def test_rows_with_a_clock_ahead_match_and_make_no_other_row_late(spark, landed, tmp_path):
    # Both rows of the year 2125 are made up for this test.
    events = read_table(spark, landed, "container_events")
    box = events.first()["containerId"]
    ahead = events.limit(1).withColumns({"msg_id": F.lit(1).cast("long"), "containerId": F.lit(box), "timestamp": F.lit(dt.datetime(2125, 1, 1))})
    products = read_table(spark, landed, "product_messages")
    value = F.lit(f'{{"containerId": "{box}", "timestamp": "2125-01-01T00:04:00Z"}}')
    far = products.limit(1).withColumns({"msg_id": F.lit(3).cast("long"), "value": value})
    _land(ahead.union(events), tmp_path, "container_events", F.col("msg_id") != 1)
    _land(far.union(products), tmp_path, "product_messages", F.col("msg_id") != 3)
    found = jobs.product_container_match_stream_job(spark, str(tmp_path))
    assert found.where("container_msg_id = 1 and product_msg_id = 3").count() == 1
    _same_rows(found, containers.product_container_match_job(spark, str(tmp_path)))


def test_matching_keeps_only_rows_that_can_still_match(spark, tmp_path):
    start = dt.datetime(2025, 6, 1)
    times = [start + dt.timedelta(minutes=i) for i in range(600)]
    boxes = spark.createDataFrame(
        [(i, f"C{i % 7}", "A", None, "IN_PORT", t, t) for i, t in enumerate(times)],
        "msg_id long, containerId string, location string, sealNumber string, status string, timestamp timestamp, broker_ts timestamp",
    )
    goods = spark.createDataFrame(
        [(i, f'{{"containerId": "C{i % 7}", "timestamp": "{t:%Y-%m-%dT%H:%M:%SZ}"}}', t) for i, t in enumerate(times)],
        "msg_id long, value string, broker_ts timestamp",
    )
    _land(boxes, tmp_path, "boxes", F.col("msg_id"), files=6)
    _land(goods, tmp_path, "goods", F.col("msg_id"), files=6)
    read = lambda table, name: spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{name}.parquet")
    pairs = product_container_match_stream(read(goods, "goods"), read(boxes, "boxes"), ("10 minutes", "10 minutes"))
    query = pairs.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    kept = sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"])
    assert 0 < kept < 150  # of 1,200 rows and 600 pairs


def test_tables_of_many_files_come_in_few_batches(spark, odd, tmp_path):
    _land(read_table(spark, odd, "container_events").limit(60), tmp_path, "container_events", F.col("msg_id"), files=15)
    replay = Replay(spark, str(tmp_path))
    rows = replay.rows(replay.table("container_events"))
    assert rows.count() == 60
    assert len(glob.glob(f"{replay.checkpoint.removeprefix('file://')}/commits/[0-9]*")) <= BATCHES


def test_a_table_of_one_file_is_replayed_by_its_address(spark, tmp_path):
    spark.range(5).coalesce(1).write.parquet(f"{tmp_path}/parts")
    (file,) = glob.glob(f"{tmp_path}/parts/*.parquet")
    shutil.copy(file, f"{tmp_path}/numbers.parquet")
    replay = Replay(spark, f"file://{tmp_path}")
    assert replay.rows(replay.table("numbers")).count() == 5


def test_port_count_keeps_its_state_outside_python(spark, odd, tmp_path):
    _land(read_table(spark, odd, "container_events").limit(60), tmp_path, "container_events", F.col("msg_id"), files=1)
    events = Replay(spark, str(tmp_path)).table("container_events")
    query = count_in_port(events, "1 minute", f"{tmp_path}/counts", f"{tmp_path}/progress", ONCE)
    query.awaitTermination()
    assert {operator["operatorName"] for operator in query.lastProgress["stateOperators"]} == {"stateStoreSave"}


def _made_up_events(spark, folder, *files):
    """Lands files of (msg_id, minute of the day, event type, status), all of one container, ship and yard; made up for the tests."""
    day = dt.datetime(2025, 6, 1)
    for rows in files:
        rows = [(i, "C", "S", float(i), kind, "Y", status, day + dt.timedelta(minutes=minute)) for i, minute, kind, status in rows]
        names = "msg_id long, containerId string, shipId string, weightKg double, eventType string, location string, status string, timestamp timestamp"
        spark.createDataFrame(rows, names).coalesce(1).write.mode("append").parquet(f"{folder}/container_events.parquet")


def test_dwell_times_broadcast_no_rows(spark, odd, tmp_path, monkeypatch):
    _land(read_table(spark, odd, "container_events").limit(3000), tmp_path, "container_events", F.col("msg_id"))
    plans, write = [], live.add_batch

    def planned(rows, path, batch_id):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, path, batch_id)

    monkeypatch.setattr(live, "add_batch", planned)
    monkeypatch.setattr(live, "LOOKED_UP", 0, raising=False)
    jobs.yard_dwell_stream_job(spark, str(tmp_path))
    assert len(plans) == 6
    assert [plan for plan in plans if "BroadcastExchange" in plan] == []


def test_dwell_times_take_late_rows_and_count_copies_once(spark, tmp_path):
    delivery, unload = (2, 20_000, "GATE_OUT", "DELIVERED"), (1, 0, "UNLOAD", "IN_PORT")
    _made_up_events(spark, tmp_path, [delivery], [unload, delivery], [(3, 0, "UNLOAD", "DELIVERED"), unload], [(4, 1, "GATE_OUT", "DELIVERED")])
    found = jobs.yard_dwell_stream_job(spark, str(tmp_path)).collect()
    assert [(row["yard"], row["metric_value"]) for row in found] == [("Y", 60 * (20_000 + 1) / 2)]


def test_late_rows_merge_sessions_without_state(spark, tmp_path):
    first, last, between, apart = ((i, minute, "GATE_IN", "IN_PORT") for i, minute in ((1, 0), (2, 4), (3, 2), (4, 7)))
    _made_up_events(spark, tmp_path, [first, last], [apart, first], [between, last])
    found = jobs.container_weight_sessions_stream_job(spark, str(tmp_path)).orderBy("session_start").collect()
    day = dt.datetime(2025, 6, 1)
    assert [((row["session_start"] - day).seconds, (row["session_end"] - day).seconds, *row[4:]) for row in found] == [
        (0, 360, 2.0, 3.0, 1.0), (420, 540, 4.0, 4.0, 4.0)
    ]
    query = sum_weight_sessions(Replay(spark, str(tmp_path)).table("container_events"), f"{tmp_path}/weights", f"{tmp_path}/progress", trigger=ONCE)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
