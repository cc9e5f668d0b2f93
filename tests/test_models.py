"""Jobs without a DuckDB SQL statement, checked against the step-by-step models in ``models.py``
on the small tables with nulls, repeated messages and repeated keys, and on sf0.01."""

import datetime as dt

import pytest

import models
from tidewater.plans import operations
from tidewater.sources import read_table

FOLDERS = ["odd", "sf001"]


def rows(spark, folder, table):
    return [r.asDict() for r in read_table(spark, folder, table).collect()]


def ts(x):
    return models.utc(x)


@pytest.mark.parametrize("which", FOLDERS)
def test_truck_dwell_and_missing_arrivals(spark, which, request):
    folder = request.getfixturevalue(which)
    pairs, alerts = models.trucks_model(rows(spark, folder, "truck_events"))
    got = sorted((r[0], ts(r[1]), ts(r[2]), r[3], r[4]) for r in operations.truck_dwell_job(spark, folder).collect())
    assert got == sorted(pairs)
    got_a = sorted((r[0], r[1], ts(r[2]), ts(r[3])) for r in operations.missing_arrival_alerts_job(spark, folder).collect())
    assert got_a == sorted(alerts)


@pytest.mark.parametrize("which", FOLDERS)
def test_truck_trip_stats(spark, which, request):
    folder = request.getfixturevalue(which)
    want = {r[0]: r for r in models.trip_stats_model(rows(spark, folder, "truck_events"))}
    got = operations.truck_trip_stats_job(spark, folder).collect()
    assert len(got) == len(want)
    for g in got:
        w = want[g.msg_id]
        assert (g.truckId, g.tripCount, g.lastEventStatus, ts(g.eventTime)) == (w[1], w[2], w[4], w[5])
        assert g.avgTripDurationMinutes == w[3]


@pytest.mark.parametrize("which", FOLDERS)
def test_clearance_sla(spark, which, request):
    folder = request.getfixturevalue(which)
    want = sorted(models.clearance_model(rows(spark, folder, "inspection_events")), key=lambda r: r[5])
    got = sorted(operations.clearance_sla_job(spark, folder).collect(), key=lambda r: r.release_msg_id)
    assert [(g.containerId, ts(g.opened_at), ts(g.released_at), g.violation, g.release_msg_id) for g in got] == [
        (w[0], w[1], w[2], w[4], w[5]) for w in want
    ]
    assert all(g.minutes == w[3] for g, w in zip(got, want))


def test_product_container_match_is_the_band_join(spark, odd):
    got = sorted((r.product_msg_id, r.container_msg_id) for r in operations_free_match(spark, odd))
    prods = {}
    for r in models.distinct(rows(spark, odd, "product_messages")):
        p = models.decode_product(r["value"])
        if p and p["event_time"] and p["containerId"] is not None:
            prods[r["msg_id"]] = p
    conts = models.distinct(rows(spark, odd, "container_events"))
    want = sorted(
        (pm, c["msg_id"])
        for pm, p in prods.items()
        for c in conts
        if c["containerId"] == p["containerId"] and abs(ts(c["timestamp"]) - p["event_time"]) <= dt.timedelta(minutes=5)
    )
    assert got == want


def operations_free_match(spark, folder):
    from tidewater.plans import containers

    return containers.product_container_match_job(spark, folder).collect()
