"""Property tests: random event sequences over many keys, checked against the step-by-step models.

Each example builds one table of many short random sequences (made up for the
test) around bucket boundaries, so one Spark run checks hundreds of sequences.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

import models
from tidewater.plans import containers, operations

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
STEPS = st.sampled_from([0, 1, 30, 600, 3599, 3600, 3601, 7200, 21600, 21601, 86400, 86401])


def iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


truck_event = st.tuples(STEPS, st.sampled_from(["dep", "arr", "both", "none", "bad"]), st.integers(-7200, 30000))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(truck_event, min_size=1, max_size=8), min_size=20, max_size=60))
def test_truck_pairs_and_expiries_match_the_model(spark, seqs):
    rows, mid = [], 0
    for k, seq in enumerate(seqs):
        t = T0
        for step, kind, offset in seq:
            t = t + dt.timedelta(seconds=step)
            mid += 1
            when = t + dt.timedelta(seconds=offset)
            dep = iso(when) if kind in ("dep", "both") else ("pending" if kind == "bad" else None)
            arr = iso(when + dt.timedelta(seconds=600)) if kind in ("arr", "both") else None
            rows.append((mid, f"T{k % 3}", "" if k == 0 else f"C{k}", "X", dep, arr, t, t))
            if mid % 7 == 0:
                rows.append(rows[-1])
    df = spark.createDataFrame(
        rows, "msg_id long, truckId string, containerId string, status string, departureTime string, arrivalTime string, "
        "timestamp timestamp, broker_ts timestamp"
    )
    pairs, alerts = models.trucks_model([r.asDict() for r in df.collect()])
    got = sorted((r[0], models.utc(r[1]), models.utc(r[2]), r[3], r[4]) for r in operations.truck_dwell(df, bucket="1 hour").collect())
    assert got == sorted(pairs)
    got_a = sorted((r[0], r[1], models.utc(r[2]), models.utc(r[3])) for r in operations.missing_arrival_alerts(df, bucket="1 hour").collect())
    assert got_a == sorted(alerts)


inspection_event = st.tuples(STEPS, st.sampled_from(["RELEASED", "HELD", "FLAGGED", "PENDING", None, "released"]))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(inspection_event, min_size=1, max_size=9), min_size=20, max_size=60))
def test_clearance_cycles_match_the_model(spark, seqs):
    rows, mid = [], 0
    for k, seq in enumerate(seqs):
        t = T0
        for step, result in seq:
            t = t + dt.timedelta(seconds=step)
            mid += 1
            rows.append((mid, f"I{mid}", f"C{k}", "X", result, None, None, t, t))
    df = spark.createDataFrame(
        rows, "msg_id long, inspectionId string, containerId string, inspectorId string, result string, notes string, "
        "processingMinutes double, timestamp timestamp, broker_ts timestamp"
    )
    want = sorted(models.clearance_model([r.asDict() for r in df.collect()]), key=lambda r: r[5])
    got = sorted(operations.clearance_sla(df, bucket="1 hour", checkpoint=False).collect(), key=lambda r: r.release_msg_id)
    assert [(g.containerId, models.utc(g.opened_at), models.utc(g.released_at), g.violation, g.release_msg_id) for g in got] == [
        (w[0], w[1], w[2], w[4], w[5]) for w in want
    ]


ship_fact = st.tuples(STEPS, st.sampled_from(["fact", "version", "delete"]), st.sampled_from([None, 0, 500, 1000]))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(ship_fact, min_size=1, max_size=8), min_size=10, max_size=40))
def test_asof_enrichment_matches_brute_force(spark, seqs):
    facts, versions, mid = [], [], 0
    for k, seq in enumerate(seqs):
        t = T0
        for step, kind, cap in seq:
            t = t + dt.timedelta(seconds=step)
            mid += 1
            ship = None if (k == 0 and kind == "fact") else f"S{k}"
            if kind == "fact":
                facts.append((mid, f"C{mid}", ship, "20FT", 1000.0, "SEAL", "LOAD", "Y", "IN_PORT", t, t))
            elif kind == "version":
                versions.append((mid, ship, "IMO", "N", "F", cap, 1, "ARRIVAL", "B", t, None, "ARRIVED", t, t))
            else:
                versions.append((mid, ship, None, None, None, None, None, None, None, None, None, None, t, t))
    cschema = ("msg_id long, containerId string, shipId string, size string, weightKg double, sealNumber string, eventType string, "
               "location string, status string, timestamp timestamp, broker_ts timestamp")
    sschema = ("msg_id long, shipId string, imoNumber string, name string, flag string, capacityTEU int, totalContainers int, "
               "eventType string, berthId string, arrivalTime timestamp, departureTime timestamp, status string, timestamp timestamp, "
               "broker_ts timestamp")
    c = spark.createDataFrame(facts or [(0, "C0", None, None, None, None, None, None, None, T0, T0)], cschema)
    s = spark.createDataFrame(versions or [(0, "S0", None, None, None, None, None, None, None, None, None, None, T0, T0)], sschema)
    got = {r.msg_id: (r.capacityTEU, r.shipStatus) for r in containers.container_ship_enrichment(c, s, bucket="1 hour").collect()}
    vs = [v for v in versions]
    for f in facts:
        cands = [v for v in vs if v[1] == f[2] and v[12] <= f[9]]
        best = max(cands, key=lambda v: (v[12], v[0])) if cands and f[2] is not None else None
        if best is None or best[2] is None:
            want = (None, None)
        else:
            want = (float(best[5]) if best[5] is not None else None, best[11])
        assert got[f[0]] == want
