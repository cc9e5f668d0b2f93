"""Jobs on a few hand-written rows, with answers worked out by hand: window edges, ties, nulls and copies."""

import datetime as dt

import pytest

from tidewater.plans import containers, flights, operations, payments, ships, text

DAY = dt.datetime(2025, 6, 1)
TABLES = {
    "containers": "msg_id long, containerId string, shipId string, size string, weightKg double, sealNumber string, "
    "eventType string, location string, status string, timestamp timestamp, broker_ts timestamp",
    "ships": "msg_id long, shipId string, imoNumber string, name string, flag string, capacityTEU int, totalContainers int, "
    "eventType string, berthId string, arrivalTime timestamp, departureTime timestamp, status string, timestamp timestamp, "
    "broker_ts timestamp",
    "payments": "msg_id long, transaction_id string, customer_id string, card_id string, account_id string, merchant_id string, "
    "amount double, location string, city string, timestamp timestamp, broker_ts timestamp",
    "inspections": "msg_id long, inspectionId string, containerId string, inspectorId string, result string, notes string, "
    "processingMinutes double, timestamp timestamp, broker_ts timestamp",
    "products": "msg_id long, value string, broker_ts timestamp",
    "mall": "msg_id long, floor_number int, shop_number int, transaction_amount double, transaction_date timestamp_ntz",
    "flights": "msg_id long, flight string, airline string, altitude int, speed int, status string, timestamp timestamp, "
    "broker_ts timestamp",
}


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


@pytest.fixture
def table(spark):
    """A table from dictionaries; ``t`` is a row's time in seconds. Every row is delivered twice."""

    def build(name, *rows):
        columns = [column.split()[0] for column in TABLES[name].split(", ")]
        filled = []
        for number, row in enumerate(rows):
            when = {"timestamp": at(row["t"]), "broker_ts": at(row["t"])} if "t" in row else {}
            filled.append(tuple({"msg_id": number, **when, **row}.get(column) for column in columns))
        return spark.createDataFrame(filled * 2, TABLES[name])

    return build


def found(frame, *columns):
    """Rows as tuples, times as seconds of the day."""
    seconds = lambda x: (x - DAY).total_seconds() if isinstance(x, dt.datetime) else x
    return sorted((tuple(map(seconds, row)) for row in frame.select(*columns).collect()), key=repr)


def test_spikes_need_more_than_500_rows(table):
    rows = [{"eventType": "LOAD", "t": 60 + i % 10} for i in range(501)] + [{"eventType": None, "t": 70} for _ in range(500)]
    windows = found(containers.container_spikes(table("containers", *rows)), "eventType", "window_start", "total_events", "is_spike")
    assert windows == sorted(
        [("LOAD", 10.0 + 10 * i, 501, True) for i in range(6)] + [(None, 20.0 + 10 * i, 500, False) for i in range(6)], key=repr
    )


def test_congestion_needs_more_than_ten_rows(table):
    rows = [{"location": "A", "t": 600 + i} for i in range(11)] + [{"location": "a ", "t": 600 + i} for i in range(10)]
    rows += [{"t": 600} for _ in range(20)]
    assert found(containers.yard_congestion(table("containers", *rows)), "location", "window_start", "event_count") == sorted(
        [("A", 60.0 * i, 11) for i in range(1, 11)], key=repr
    )


def test_a_gap_of_two_minutes_joins_a_session(table):
    rows = [{"shipId": "S", "weightKg": 5.0, "t": 0}, {"shipId": "S", "weightKg": -1.0, "t": 120}, {"shipId": "S", "t": 240.001}]
    sessions = found(
        containers.container_weight_sessions(table("containers", *rows)), "session_start", "session_end", "avg_weight_kg", "min_weight_kg"
    )
    assert sessions == [(0.0, 240.0, 2.0, -1.0), (240.001, 360.001, None, None)]


def test_containers_in_port(table):
    steps = [("A", "IN_PORT"), ("B", "IN_PORT"), ("A", "IN_PORT"), ("A", "in_port"), ("B", None), ("C", "IN_PORT")]
    rows = [{"containerId": c, "status": s, "t": 10 * (i // 2)} for i, (c, s) in enumerate(steps)]
    assert found(containers.in_port_count(table("containers", *rows)), "msg_id", "in_port_count") == list(
        enumerate([1, 2, 2, 1, 0, 1])
    )


def test_overstay_is_longer_than_a_day(table):
    rows = [
        {"containerId": "long", "status": "IN_PORT", "t": 0},
        {"containerId": "again", "status": "IN_PORT", "t": 0},
        {"containerId": "again", "status": "IN_PORT", "t": 1},
        {"containerId": "gone", "status": "IN_PORT", "t": 0},
        {"containerId": "gone", "status": "ON_SHIP", "t": 0},
        {"containerId": "now", "status": "IN_PORT", "t": 86_401},
    ]
    overstays = found(containers.in_port_overstay(table("containers", *rows)), "containerId", "in_port_since", "hours_in_port")
    assert overstays == [("long", 0.0, pytest.approx(86_401 / 3600))]


def test_yard_metrics_count_every_later_delivery(table):
    rows = [
        {"containerId": "A", "eventType": "UNLOAD", "location": "Y", "t": 0},
        {"containerId": "A", "status": "DELIVERED", "t": 0},
        {"containerId": "A", "status": "DELIVERED", "t": 86_400},
        {"containerId": "A", "status": "DELIVERED", "t": 86_401},
        {"containerId": "A", "eventType": "LOAD", "location": "Z", "t": 86_401},
        {"containerId": "B", "eventType": "UNLOAD", "location": "Y", "t": 59},
        {"containerId": "B", "status": "DELIVERED", "t": 60},
        {"containerId": "C", "eventType": "UNLOAD", "t": 0},
        {"containerId": "C", "status": "DELIVERED", "t": 9},
    ]
    events = table("containers", *rows)
    columns = ["label", "yard", "window_start", "metric_value"]
    assert found(containers.yard_dwell(events), *columns) == [("yard_dwell", "Y", 0.0, pytest.approx((86_400 + 86_401 + 1) / 3))]
    assert found(containers.yard_delay_percent(events), *columns) == [("yard_delay_percent", "Y", 0.0, pytest.approx(100 / 3))]
    assert found(containers.yard_turnaround(events), *columns) == []


def test_latest_container_row_by_time_then_id(table):
    rows = [{"containerId": "A", "status": s, "t": t} for s, t in (("x", 5), ("y", 9), ("z", 9), ("w", 1))]
    assert found(containers.container_current_status(table("containers", *rows)), "containerId", "msg_id", "status") == [("A", 2, "z")]


def test_ship_versions_and_current_state(table):
    rows = [
        {"shipId": "S", "name": "one", "t": 10},
        {"shipId": "S", "t": 20, "broker_ts": at(21)},
        {"shipId": "S", "flag": "PT", "t": 5, "broker_ts": at(30)},
        {"shipId": "D", "name": "two", "t": 1},
        {"shipId": "D", "t": 1, "broker_ts": at(2)},
    ]
    events = table("ships", *rows)
    versions = found(ships.ship_versions(events), "msg_id", "valid_from", "valid_to", "is_deleted", "name", "flag")
    assert versions == [
        (0, 10.0, 20.0, False, "one", None),
        (1, 20.0, None, True, None, None),
        (2, 5.0, 10.0, False, None, "PT"),
        (3, 1.0, 1.0, False, "two", None),
        (4, 1.0, None, True, None, None),
    ]
    assert found(ships.ship_current_state(events), "shipId", "msg_id", "flag") == [("S", 2, "PT")]


def test_delayed_ships_exceed_the_mean(table):
    stay = lambda minutes, **more: {"status": "DEPARTED", "arrivalTime": at(0), "departureTime": at(60 * minutes + 59), "t": 0} | more
    events = table("ships", stay(10), stay(20), stay(30), stay(90, status="departed"), stay(90, arrivalTime=None))
    assert found(ships.ship_delays(events), "msg_id", "actual_dwell_minutes", "expected_dwell_minutes", "delay_minutes") == [
        (2, 30, 20.0, 10.0)
    ]


def test_ship_capacity(table):
    full = [(250, 0), (251, 1000), (99, 300), (100, None), (None, 10)]
    rows = [{"eventType": "ARRIVAL", "totalContainers": n, "capacityTEU": c, "t": 0} for n, c in full]
    events = table("ships", *rows, {"eventType": "arrival", "totalContainers": 1, "capacityTEU": 1, "t": 0})
    assert found(ships.ship_capacity_status(events), "msg_id", "utilization_percent", "capacity_status") == [
        (0, None, "Normal"), (1, 25.1, "Overloaded"), (2, 33.0, "Underloaded"), (3, None, "Normal"), (4, None, "Normal"),
    ]


def test_berth_activity(table):
    stay = {"arrivalTime": at(0), "departureTime": at(119), "berthId": "B"}
    rows = [{"eventType": "ARRIVAL", "t": 119} | stay, {"eventType": "DEPARTURE", "t": 0, "berthId": "B"}, {"eventType": "DELAY", "t": 0}]
    rows += [{"eventType": "ARRIVAL", "t": 120}]
    columns = ["berthId", "window_start", "total_arrivals", "total_departures", "avg_turnaround_minutes"]
    assert found(ships.berth_activity(table("ships", *rows)), *columns) == [("B", 0.0, 1, 1, 1.0), (None, 120.0, 1, 0, None)]


def test_fraud_rules_at_their_limits(table):
    rows = [
        {"card_id": "a", "amount": 200.0, "location": "NY", "t": 0},
        {"card_id": "a", "amount": 200.01, "location": "CA", "t": 120},
        {"card_id": "a", "location": "NY", "t": 240.001},
        {"card_id": "v", "location": "ny", "t": 0},
        {"card_id": "v", "location": "NY", "t": 5},
        {"card_id": "v", "location": "NY", "t": 10},
        {"card_id": "v", "location": "NY", "t": 20},
    ]
    alerts = found(payments.fraud_rule_alerts(table("payments", *rows)), "msg_id", "rule", "severity", "tx_count", "from_location")
    assert [row[:3] for row in alerts] == [(1, "HIGH_AMOUNT", "HIGH"), (1, "IMPOSSIBLE_TRAVEL", "HIGH"), (5, "VELOCITY", "MEDIUM")]
    assert alerts[1][4] == "NY" and alerts[2][3] == 3


def test_payment_windows(table, spark):
    rows = [
        {"account_id": "x", "card_id": "h", "amount": 1000.0, "city": "Rome", "t": 29.999},
        {"account_id": "x", "card_id": "h", "amount": 1000.01, "city": "rome", "t": 0},
        {"account_id": "x", "card_id": "l", "city": None, "t": 30},
        {"account_id": "x", "card_id": None, "city": "Rome", "t": 240},
    ]
    events = table("payments", *rows)
    profiles = spark.createDataFrame([("h", "high"), ("l", "low")], "card_id string, risk string")
    assert found(payments.multi_city_activity(events), "account_id", "window_start", "cnt") == [("x", 0.0, 2)]
    assert found(payments.fraud_vs_genuine(events), "window_start", "fraud_count", "genuine_count") == [
        (0.0, 1, 1), (240.0, 0, 1), (30.0, 0, 1),
    ]
    assert found(payments.fraud_label_counts(events), "label", "window_start", "count") == [
        ("FRAUD", 0.0, 1), ("GENUINE", 0.0, 1), ("GENUINE", 240.0, 1), ("GENUINE", 30.0, 1),
    ]
    assert found(payments.card_risk_enrichment(events, profiles), "msg_id", "risk") == [(0, "high"), (1, "high"), (2, "low"), (3, "unknown")]
    assert found(payments.fraud_ratio(events, profiles), "window_start", "fraud_ratio") == [(0.0, 1.0), (240.0, 0.0), (30.0, 0.0)]


def test_inspections(table):
    rows = [
        {"containerId": "A", "result": "FLAGGED", "notes": "", "processingMinutes": 30.0, "t": 86_399},
        {"containerId": "A", "result": "held", "processingMinutes": 45.0, "t": 86_400},
        {"containerId": "A", "result": None, "t": 86_400},
        {"containerId": "B", "result": "HELD", "processingMinutes": 30.1, "t": 86_401},
    ]
    events = table("inspections", *rows)
    assert found(operations.inspection_failure_rate(events), "day", "total", "flagged", "rate") == [
        (dt.date(2025, 6, 1), 1, 1, 1.0), (dt.date(2025, 6, 2), 3, 1, pytest.approx(1 / 3)),
    ]
    assert found(operations.inspection_alerts(events), "msg_id", "result", "notes") == [(0, "FLAGGED", ""), (3, "HELD", None)]
    assert found(operations.latest_inspection(events), "containerId", "msg_id", "result") == [("A", 2, None), ("B", 3, "HELD")]
    assert found(operations.processing_sla_violations(events), "message") == [
        ("⚠️ SLA VIOLATION: container=A took 45.0 minutes (threshold=30)",), ("⚠️ SLA VIOLATION: container=B took 30.1 minutes (threshold=30)",),
    ]


def test_flights_and_words(table, spark):
    rows = [{"airline": "TAP", "t": 0}, {"airline": "TAP", "flight": "1", "t": 4.999}, {"airline": None, "t": 5}]
    assert found(flights.flights_per_airline(table("flights", *rows)), "airline", "window_start", "flight_count") == [
        ("TAP", 0.0, 2), (None, 5.0, 1),
    ]
    docs = spark.createDataFrame([("a b a,\r\n a",), (None,), (" \n",)], "text string")
    assert found(text.word_counts(docs), "word", "count") == [("a", 2), ("a,", 1), ("b", 1)]
