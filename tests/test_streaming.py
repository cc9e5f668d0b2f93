"""Streaming forms: a replayed file stream gives the batch answer; an ingest restart neither loses nor repeats."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.plans import containers, ships
from tidewater.sources import read_table


def _bag(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=repr)


def _split_into_files(spark, src_df, folder, parts=4):
    """Land a table as several files in arrival order, like successive broker segments."""
    ordered = src_df.withColumn("__part", F.ntile(parts).over(Window.orderBy("broker_ts", "msg_id")))
    for i in range(1, parts + 1):
        ordered.filter(F.col("__part") == i).drop("__part").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={i:03d}"))


def test_container_throughput_stream_equals_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="tw-stream-")
    src = os.path.join(work, "in")
    batch_in = read_table(spark, odd, "container_events")
    _split_into_files(spark, batch_in, src)
    stream = spark.readStream.schema(batch_in.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
    # Every row counts however late it is, so the watermark delay covers the whole table's disorder.
    late = batch_in.agg(F.max(F.unix_seconds("broker_ts") - F.unix_seconds("timestamp"))).first()[0] + 120
    agg = containers.container_throughput(stream.withWatermark("timestamp", f"{late} seconds"))
    q = agg.writeStream.format("memory").queryName("throughput_stream").outputMode("update").option(
        "checkpointLocation", os.path.join(work, "ckpt")
    ).start()
    q.processAllAvailable()
    q.stop()
    got = spark.sql("SELECT * FROM throughput_stream")
    final = got.groupBy("eventType", "window_start", "window_end").agg(F.max("total_events").alias("total_events"))
    want = containers.container_throughput(batch_in)
    assert _bag(final) == _bag(want)


def test_ship_ingest_restart_keeps_every_message_once(spark, odd):
    work = tempfile.mkdtemp(prefix="tw-ingest-")
    src, out, ckpt = (os.path.join(work, p) for p in ("in", "out", "ckpt"))
    table = read_table(spark, odd, "ship_events")
    _split_into_files(spark, table, src, parts=4)
    schema = table.schema

    def run(max_files):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(os.path.join(src, "*"))
        q = ships.ship_event_ingest(stream).writeStream.format("parquet").option("checkpointLocation", ckpt).start(out)
        return q

    q = run(1)
    q.processAllAvailable()
    q.stop()
    q = run(2)
    q.processAllAvailable()
    q.stop()
    landed = spark.read.schema(schema).parquet(out)
    assert landed.count() == landed.select("msg_id").distinct().count() == table.select("msg_id").distinct().count()
    want = ships.ship_event_ingest(table)
    assert _bag(landed) == _bag(want)


def test_deadline_alerts_stream_equals_batch(spark, odd):
    import datetime as dt

    from tidewater.streaming.deadlines import deadline_alerts_stream

    work = tempfile.mkdtemp(prefix="tw-deadline-")
    src = os.path.join(work, "in")
    table = read_table(spark, odd, "container_events")
    _split_into_files(spark, table, src, parts=3)
    # A far-future end row for a made-up container pushes event time past every deadline.
    far = spark.createDataFrame(
        [(0, "SENTINEL", None, None, None, None, "DELIVERED", None, None, dt.datetime(2100, 1, 1), dt.datetime(2100, 1, 1))], table.schema
    )
    far.write.parquet(os.path.join(src, "part=999"))
    late = table.agg(F.max(F.unix_seconds("broker_ts") - F.unix_seconds("timestamp"))).first()[0] + 120
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
    q = deadline_alerts_stream(stream, f"{late} seconds").writeStream.format("memory").queryName("deadline_alerts").option(
        "checkpointLocation", os.path.join(work, "ckpt")
    ).start()
    q.processAllAvailable()
    q.stop()
    as_of = table.agg(F.max("timestamp")).first()[0]
    got = spark.sql("SELECT * FROM deadline_alerts").filter(F.col("deadline") < F.lit(as_of))
    want = containers.container_delay_alerts(table)
    assert _bag(got) == _bag(want)


def test_upsert_log_keeps_latest_total_per_key_across_a_restart(spark, odd):
    from tidewater.streaming import read_upserted, upsert_batches

    work = tempfile.mkdtemp(prefix="tw-upsert-")
    src, out, ckpt = (os.path.join(work, p) for p in ("in", "out", "ckpt"))
    table = read_table(spark, odd, "ship_events")
    _split_into_files(spark, table, src, parts=4)

    def run(max_files):
        stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max_files).parquet(os.path.join(src, "*"))
        q = upsert_batches(ships.ship_yearly_containers(stream.withWatermark("broker_ts", "10 minutes")), out, ["shipId", "event_year"], ckpt, trigger={"availableNow": True})
        q.awaitTermination()

    run(1)
    run(1)
    got = read_upserted(spark, out, ["shipId", "event_year"])
    assert _bag(got.select("shipId", "event_year", "total_containers")) == _bag(ships.ship_yearly_containers(table))


def _replay(spark, table, work, parts=3):
    src = os.path.join(work, "in")
    _split_into_files(spark, table, src, parts=parts)
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))


def test_port_metrics_emits_each_closed_window_once(spark, odd):
    import datetime as dt

    work = tempfile.mkdtemp(prefix="tw-port-")
    table = read_table(spark, odd, "ship_events")
    stream = _replay(spark, table, work)
    # A made-up arrival far in the future closes every real window; its own window is never closed.
    # The long delay keeps every real row inside the watermark, however out of order it arrives.
    late = 100 * 366 * 86400
    far = dt.datetime(2900, 1, 1)
    sentinel = spark.createDataFrame(
        [(0, "SENTINEL", "IMO0", "Sentinel", "XX", 1, 1, "ARRIVAL", "BERTH_00", far, None, "ARRIVED", far, far)], table.schema
    )
    sentinel.write.parquet(os.path.join(work, "in", "part=99998"))
    out = ships.port_metrics(stream.withWatermark("timestamp", f"{late} seconds"))
    q = out.writeStream.format("memory").queryName("port_metrics_stream").outputMode("append").option(
        "checkpointLocation", os.path.join(work, "ckpt")
    ).start()
    q.processAllAvailable()
    # The watermark moves at the end of a batch; one more (made-up) row runs a batch that uses it.
    sentinel.write.parquet(os.path.join(work, "in", "part=99999"))
    q.processAllAvailable()
    q.stop()
    got = spark.sql("SELECT * FROM port_metrics_stream")
    assert got.count() == got.select("window_start").distinct().count()
    assert _bag(got) == _bag(ships.port_metrics(table))


def test_fraud_score_stream_equals_batch(spark, odd):
    import datetime as dt

    from tidewater.plans import payments
    from tidewater.streaming.fraud import fraud_score_stream

    work = tempfile.mkdtemp(prefix="tw-fraud-")
    table = read_table(spark, odd, "payments")
    stream = _replay(spark, table, work)
    far = dt.datetime(2200, 1, 1)
    # Made-up payments on a made-up card far in the future move event time past every real payment.
    sentinel = spark.createDataFrame(
        [("TX-S", 0, "C-S", "SENTINEL", "A-S", "M-S", "x", 1.0, "USD", "NY", "x", "0.0.0.0", "auth", far, far)], table.schema
    )
    sentinel.write.parquet(os.path.join(work, "in", "part=99998"))
    q = fraud_score_stream(stream, f"{100 * 366 * 86400} seconds").writeStream.format("memory").queryName("fraud_stream").option(
        "checkpointLocation", os.path.join(work, "ckpt")
    ).start()
    q.processAllAvailable()
    sentinel.write.parquet(os.path.join(work, "in", "part=99999"))
    q.processAllAvailable()
    q.stop()
    got = spark.sql("SELECT * FROM fraud_stream").filter(F.col("card_id") != "SENTINEL")
    want = payments.fraud_score(table)
    assert _bag(got) == _bag(want.select(*got.columns))


def test_json_records_keep_null_fields(spark):
    from tidewater.streaming import json_records

    df = spark.createDataFrame([("k1", None, 3)], "id string, note string, n int")
    row = json_records(df, ["id"]).first()
    assert row.key == '{"id":"k1"}'
    assert row.value == '{"id":"k1","note":null,"n":3}'


def test_flight_feed_streams_the_landed_table(spark, odd):
    from tidewater.plans import flights
    from tidewater.sources import read_stream_table

    work = tempfile.mkdtemp(prefix="tw-flight-")
    out = flights.flight_feed(read_stream_table(spark, odd, "flight_positions"), watermark="36500 days")
    q = out.writeStream.format("memory").queryName("flight_feed_stream").option("checkpointLocation", os.path.join(work, "ckpt")).start()
    q.processAllAvailable()
    q.stop()
    assert _bag(spark.sql("SELECT * FROM flight_feed_stream")) == _bag(flights.flight_feed(read_table(spark, odd, "flight_positions")))


def _stream_of(spark, table, folder, files=1):
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(os.path.join(folder, "*"))


def test_ship_ingest_keeps_messages_that_come_very_late(spark, odd):
    work = tempfile.mkdtemp(prefix="tw-order-")
    table = read_table(spark, odd, "ship_events")
    ordered = table.withColumn("__part", F.ntile(4).over(Window.orderBy(F.desc("broker_ts"))))
    for i in range(1, 5):
        ordered.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{work}/in/part={i}")
    query = ships.ship_event_ingest(_stream_of(spark, table, f"{work}/in")).writeStream.format("parquet")
    query.option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start(f"{work}/out").awaitTermination()
    assert _bag(spark.read.schema(table.schema).parquet(f"{work}/out")) == _bag(table.distinct())


def test_upserted_ships_equal_the_current_state_after_a_restart(spark, odd):
    from tidewater.sources.tables import is_delete_row
    from tidewater.streaming import read_upserted, upsert_batches

    work = tempfile.mkdtemp(prefix="tw-state-")
    table = read_table(spark, odd, "ship_events")
    order = ["broker_ts", "msg_id"]
    # The second half lands first, so that older messages come in later batches.
    halves = table.withColumn("__part", F.ntile(4).over(Window.orderBy(F.desc("msg_id"))))
    for run in ((1, 2), (3, 4)):
        for i in run:
            halves.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{work}/in/part={i}")
        stream = _stream_of(spark, table, f"{work}/in")
        upsert_batches(stream, f"{work}/out", ["shipId"], f"{work}/ckpt", "append", {"availableNow": True}, order).awaitTermination()
    found = read_upserted(spark, f"{work}/out", ["shipId"], order, deleted=is_delete_row(table))
    wanted = ships.ship_current_state(table)
    assert _bag(found.select(*wanted.columns)) == _bag(wanted)


def test_account_alerts_on_a_stream_equal_the_table(spark, odd):
    import datetime as dt

    from tidewater.plans import payments
    from tidewater.streaming import read_upserted, upsert_batches

    work = tempfile.mkdtemp(prefix="tw-alerts-")
    table = read_table(spark, odd, "payments")
    _split_into_files(spark, table, f"{work}/in")
    # A made-up payment far ahead closes all windows.
    late = {"msg_id": -1, "timestamp": dt.datetime(2100, 1, 1), "broker_ts": dt.datetime(2100, 1, 1)}
    spark.createDataFrame([tuple(late.get(name) for name in table.columns)], table.schema).write.parquet(f"{work}/in/part=999")
    keys = ["account_id", "rule", "window_start"]
    stream = _stream_of(spark, table, f"{work}/in").withWatermark("timestamp", "2 days")
    alerts = payments.account_fraud_alerts(stream)
    upsert_batches(alerts, f"{work}/out", keys, f"{work}/ckpt", "append", {"availableNow": True}).awaitTermination()
    wanted = payments.account_fraud_alerts(table)
    assert wanted.count() > 0
    assert _bag(read_upserted(spark, f"{work}/out", keys).select(*wanted.columns)) == _bag(wanted)


def test_message_ids_differ_between_topics_and_grow_with_the_offset(spark):
    from tidewater.streaming.sources import message_id

    places = [(topic, partition, offset) for topic in ("mallFloor1", "mallFloor2") for partition in (0, 7) for offset in (0, 1, 2**35)]
    rows = spark.createDataFrame(places, "topic string, partition int, offset long")
    found = [row[0] for row in rows.select(message_id(F.col("topic"), F.col("partition"), F.col("offset"))).collect()]
    assert len(set(found)) == len(found) and min(found) >= 0
    assert all(found[i] < found[i + 1] < found[i + 2] for i in range(0, len(found), 3))


def test_missing_arrivals_on_a_stream_equal_the_table(spark, odd):
    import datetime as dt

    from tidewater.plans import operations
    from tidewater.streaming.deadlines import missing_arrivals_stream

    work = tempfile.mkdtemp(prefix="tw-arrivals-")
    table = read_table(spark, odd, "truck_events").filter("timestamp is not null and containerId is not null")
    _split_into_files(spark, table, f"{work}/in", parts=3)
    # A made-up event far ahead moves event time past every deadline.
    far = {"msg_id": 0, "containerId": "SENTINEL", "arrivalTime": "2100-01-01T00:00:00Z"}
    far |= {"timestamp": dt.datetime(2100, 1, 1), "broker_ts": dt.datetime(2100, 1, 1)}
    spark.createDataFrame([tuple(far.get(name) for name in table.columns)], table.schema).write.parquet(f"{work}/in/part=999")
    late = table.agg(F.max(F.unix_seconds("broker_ts") - F.unix_seconds("timestamp"))).first()[0] + 120
    query = missing_arrivals_stream(_stream_of(spark, table, f"{work}/in"), f"{late} seconds").writeStream.format("memory")
    query.queryName("missing_arrivals").option("checkpointLocation", f"{work}/ckpt").start().processAllAvailable()
    spark.streams.active[0].stop()
    as_of = table.agg(F.max("timestamp")).first()[0]
    wanted = operations.missing_arrival_alerts(table)
    assert wanted.count() > 0
    assert _bag(spark.table("missing_arrivals").filter(F.col("deadline") < F.lit(as_of))) == _bag(wanted)


def _replayed(spark, work, late, build, **tables):
    """The rows of a stream built from replayed tables, once made-up rows far ahead have closed everything."""
    import datetime as dt

    streams, far = [], {"msg_id": 0, "timestamp": dt.datetime(2100, 1, 1), "broker_ts": dt.datetime(2100, 1, 1)}
    for name, table in tables.items():
        _split_into_files(spark, table, f"{work}/{name}", parts=3)
        spark.createDataFrame([tuple(far.get(c) for c in table.columns)], table.schema).write.parquet(f"{work}/{name}/part=999")
        streams.append(_stream_of(spark, table, f"{work}/{name}"))
    query = build(*streams, late).writeStream.format("memory").queryName("replayed").option("checkpointLocation", f"{work}/ckpt").start()
    query.processAllAvailable()
    query.stop()
    return spark.table("replayed")


def test_delayed_ships_are_replaced_as_the_mean_moves(spark, odd):
    from tidewater.streaming import read_output, replace_output

    work = tempfile.mkdtemp(prefix="tw-replace-")
    table = read_table(spark, odd, "ship_events")
    seen = None
    for i, part in enumerate((table.filter("msg_id % 2 = 0"), table.filter("msg_id % 2 = 1"))):
        part.coalesce(1).write.parquet(f"{work}/in/part={i}")
        seen = part if seen is None else seen.union(part)
        stream = _stream_of(spark, table, f"{work}/in")
        replace_output(stream, ships.ship_delays, f"{work}/out", f"{work}/ckpt", {"availableNow": True}).awaitTermination()
        assert _bag(read_output(spark, f"{work}/out")) == _bag(ships.ship_delays(seen))


def _landed(spark, odd, name, work, closed=False):
    """A table and its stream of three files; ``closed`` adds a made-up row far ahead, which lets all others go on."""
    import datetime as dt

    table = read_table(spark, odd, name)
    _split_into_files(spark, table, f"{work}/{name}", parts=3)
    if closed:
        far = {"msg_id": 0, "timestamp": dt.datetime(2100, 1, 1), "broker_ts": dt.datetime(2100, 1, 1)}
        spark.createDataFrame([tuple(far.get(c) for c in table.columns)], table.schema).write.parquet(f"{work}/{name}/part=999")
    return table, _stream_of(spark, table, f"{work}/{name}")


def test_overstays_from_an_upserted_status(spark, odd):
    from tidewater.streaming import read_upserted, upsert_batches

    work = tempfile.mkdtemp(prefix="tw-overstay-")
    table, stream = _landed(spark, odd, "container_events", work)
    order = ["timestamp", "msg_id"]
    upsert_batches(stream, f"{work}/out", ["containerId"], f"{work}/ckpt", "append", {"availableNow": True}, order).awaitTermination()
    wanted = containers.in_port_overstay(table)
    assert wanted.count() > 0
    assert _bag(containers.in_port_overstay(read_upserted(spark, f"{work}/out", ["containerId"], order))) == _bag(wanted)


def test_operations_feeds_from_streams_equal_the_tables(spark, odd):
    from tidewater.plans import operations
    from tidewater.streaming import feeds

    work = tempfile.mkdtemp(prefix="tw-feeds-")
    products, product_stream = _landed(spark, odd, "product_messages", work)
    inspections, inspection_stream = _landed(spark, odd, "inspection_events", work)
    trucks, truck_stream = _landed(spark, odd, "truck_events", work, closed=True)
    staff, staff_stream = _landed(spark, odd, "staff_events", work, closed=True)
    once = {"availableNow": True}
    streams = (product_stream, truck_stream, inspection_stream, staff_stream)
    started = feeds.start_kpi_feed(*streams, f"{work}/kpis", f"{work}/ckpt-kpis", "3650 days", once)
    started += feeds.start_alert_feed(truck_stream, inspection_stream, f"{work}/alerts", f"{work}/ckpt-alerts", "3650 days", once)
    for query in started:
        query.awaitTermination()
    wanted = operations.operations_kpi_feed(products, trucks, inspections, staff)
    found = feeds.read_feed(spark, f"{work}/kpis", ["throughput", "dwell", "failures", "shifts"], feeds.KPI_KEYS)
    assert {row["metric"] for row in wanted.select("metric").distinct().collect()} == {"throughput", "dwell_time", "inspection_failure_rate", "shift_duration"}
    assert _bag(found.select(*wanted.columns)) == _bag(wanted)
    # The closing row has passed deadlines that the table's latest event has not.
    wanted = operations.operations_alert_feed(trucks, inspections)
    as_of = trucks.agg(F.max("timestamp")).first()[0]
    found = feeds.read_feed(spark, f"{work}/alerts", ["arrivals", "inspections"], feeds.ALERT_KEYS)
    found = found.filter((F.col("alert") != "missing_arrival") | (F.col("at") < F.lit(as_of)))
    assert _bag(found.select(*wanted.columns)) == _bag(wanted)


def test_rows_too_late_for_their_order_are_counted(spark, odd):
    import datetime as dt

    from tidewater.streaming import late_rows_dropped
    from tidewater.streaming.ordered import truck_trip_stats_stream

    work, dropped = tempfile.mkdtemp(prefix="tw-late-"), 0
    schema = read_table(spark, odd, "truck_events").schema
    # Made-up events, one a batch: the third comes an hour after its time, the last lets the others go on.
    for i, minute in enumerate((0, 60, 1, 61, 200)):
        at = dt.datetime(2025, 6, 1) + dt.timedelta(minutes=minute)
        row = {"msg_id": i, "truckId": "T1", "containerId": "C1", "timestamp": at, "broker_ts": at}
        spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).write.parquet(f"{work}/in/part={i}")
        stream = spark.readStream.schema(schema).parquet(f"{work}/in/*")
        writer = truck_trip_stats_stream(stream, "1 minute").writeStream.format("parquet").option("checkpointLocation", f"{work}/ckpt")
        query = writer.trigger(availableNow=True).start(f"{work}/out")
        query.awaitTermination()
        dropped += late_rows_dropped(query)
    assert sorted(row["msg_id"] for row in spark.read.parquet(f"{work}/out").collect()) == [0, 1, 3]
    assert dropped == 1
