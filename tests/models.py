"""Plain-Python models: one event at a time, in order, as each rule is stated.

They run on the small test tables only (collected to the test process) and
serve to check the distributed jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

UTC = dt.timezone.utc
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
ISO_Z = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


def half_even(x):
    """A number to one decimal, ties by its shortest decimal text going to the even digit."""
    return float(Decimal(repr(x)).quantize(Decimal("0.1"), ROUND_HALF_EVEN))


def utc(t):
    if t is None:
        return None
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        if r["msg_id"] not in seen:
            seen.add(r["msg_id"])
            out.append(r)
    return out


def by_key(rows, key, order=("timestamp", "msg_id")):
    g = defaultdict(list)
    for r in rows:
        g[key(r)].append(r)
    for k in g:
        g[k].sort(key=lambda r: tuple(r[o] for o in order))
    return g


def parse_iso(s):
    if s is None or not ISO.match(s):
        return None
    try:
        return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(UTC)
    except ValueError:
        return None


def parse_iso_z(s):
    if not isinstance(s, str) or not ISO_Z.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
    except ValueError:
        return None


def micros(a, b):
    return (b - a) // dt.timedelta(microseconds=1)


# ---------------------------------------------------------------- trucks


def trucks_model(rows, expiry_hours=6, as_of=None):
    rows = distinct(rows)
    for r in rows:
        r["timestamp"] = utc(r["timestamp"])
    as_of = as_of or max(r["timestamp"] for r in rows)
    exp = dt.timedelta(hours=expiry_hours)
    pairs, alerts = [], []
    for key, evs in by_key(rows, lambda r: "UNK" if r["containerId"] == "" else r["containerId"]).items():
        pending = None
        for r in evs:
            if pending and r["timestamp"] > pending["deadline"]:
                alerts.append((pending["msg_id"], key, pending["dep"], pending["deadline"]))
                pending = None
            dep, arr = parse_iso(r["departureTime"]), parse_iso(r["arrivalTime"])
            if dep is not None:
                pending = {"msg_id": r["msg_id"], "dep": dep, "deadline": dep + exp}
            if arr is not None and pending:
                secs = max(0, math.floor(micros(pending["dep"], arr) / 1e6))
                pairs.append((key, pending["dep"], arr, secs, r["msg_id"]))
                pending = None
        if pending and pending["deadline"] < as_of:
            alerts.append((pending["msg_id"], key, pending["dep"], pending["deadline"]))
    return pairs, alerts


def trip_stats_model(rows):
    rows = distinct(rows)
    out = []
    for truck, evs in by_key(rows, lambda r: r["truckId"]).items():
        n, total = 0, 0
        for r in evs:
            dep, arr = parse_iso(r["departureTime"]), parse_iso(r["arrivalTime"])
            if dep is not None and arr is not None:
                n += 1
                total += micros(dep, arr)
            avg = half_even(total / n / 60e6) if n else 0.0
            out.append((r["msg_id"], truck, n, avg, r["status"], utc(r["timestamp"])))
    return out


# ---------------------------------------------------------------- inspections


def clearance_model(rows):
    rows = distinct(rows)
    out = []
    for cont, evs in by_key(rows, lambda r: r["containerId"]).items():
        opened = None
        for r in evs:
            if opened is None:
                opened = r
            elif r["result"] == "RELEASED":
                m = micros(utc(opened["timestamp"]), utc(r["timestamp"])) / 60e6
                out.append((cont, utc(opened["timestamp"]), utc(r["timestamp"]), half_even(m), m > 10, r["msg_id"]))
                opened = None
    return out


# ---------------------------------------------------------------- products


def _strict_json(s):
    try:
        return json.loads(s, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except Exception:
        return ValueError


def decode_product(value):
    v = _strict_json(value)
    if v is ValueError or not isinstance(v, dict):
        return None

    def text(f):
        x = v.get(f)
        return x if isinstance(x, str) else None

    q = v.get("quantity")
    w = v.get("weightKg")
    out = {f: text(f) for f in ("productId", "containerId", "shipId", "name", "category", "status", "timestamp", "destination")}
    out["quantity"] = q if type(q) is int and -(2**31) <= q < 2**31 else None
    out["weightKg"] = float(w) if type(w) in (int, float) else None
    out["event_time"] = parse_iso_z(out["timestamp"])
    return out


CATALOG = {
    "Food": ["Rice", "Wheat", "Bananas", "Apples", "Oranges"],
    "Automobile": ["Car", "Truck", "Motorbike", "SpareParts"],
    "Electronics": ["TV", "Laptop", "Smartphone", "Tablet", "Router"],
    "Furniture": ["Chair", "Table", "Sofa", "Bed", "Desk"],
    "Clothing": ["Shirt", "Jeans", "Shoes", "Jacket"],
}


def _sent(v, f):
    x = v.get(f)
    if x is None:
        return "None"
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return str(x)
    return json.dumps(x)


def catalog_errors(value):
    v = _strict_json(value)
    if v is ValueError or not isinstance(v, dict):
        return ["Invalid JSON"]
    errs = []
    cat = v.get("category")
    if not isinstance(cat, str) or cat not in CATALOG:
        errs.append(f"Invalid category: {_sent(v, 'category')}")
    elif v.get("name") not in CATALOG[cat]:
        errs.append(f"Invalid product name '{_sent(v, 'name')}' for category '{cat}'")
    q = v.get("quantity")
    if not (type(q) is int and q > 0):
        errs.append(f"Invalid quantity: {_sent(v, 'quantity')}")
    w = v.get("weightKg")
    if not (type(w) in (int, float) and w > 0):
        errs.append(f"Invalid weight: {_sent(v, 'weightKg')}")
    if v.get("status") not in ("IN_CONTAINER", "UNLOADED", "DELIVERED"):
        errs.append(f"Invalid status: {_sent(v, 'status')}")
    return errs


FIELDS = ["productId", "containerId", "shipId", "name", "category", "quantity", "weightKg", "status", "timestamp"]


def quality_errors(p, now):
    p = p or {f: None for f in FIELDS + ["event_time"]}
    errs = [f"missing_field_{f}" for f in FIELDS if p[f] is None or str(p[f]) in ("", "null")]
    if p["category"] not in CATALOG:
        errs.append("invalid_category")
    if p["status"] not in ("IN_CONTAINER", "UNLOADED", "DELIVERED"):
        errs.append("invalid_status")
    if p["quantity"] is None or not 1 <= p["quantity"] <= 10000:
        errs.append("invalid_quantity")
    if p["weightKg"] is None or not 0.5 <= p["weightKg"] <= 100000:
        errs.append("invalid_weight")
    if not (p["shipId"] or "").startswith("SHIP_"):
        errs.append("invalid_shipId")
    if not (p["containerId"] or "").startswith("CONT_"):
        errs.append("invalid_containerId")
    t = p["event_time"]
    if t is None:
        errs.append("invalid_timestamp_format")
    elif t > now + dt.timedelta(minutes=5):
        errs.append("timestamp_in_future")
    elif now - t >= dt.timedelta(days=3651):
        errs.append("timestamp_too_old")
    if p["category"] == "Automobile" and p["weightKg"] is not None and p["weightKg"] < 100:
        errs.append("auto_weight_too_low")
    if p["category"] == "Food" and p["status"] == "DELIVERED" and p["quantity"] is not None and p["quantity"] < 5:
        errs.append("food_delivery_qty_too_low")
    return errs


def late_rows_model(rows, delay_s=5, size_s=60):
    kept, late = [], []
    max_seen = {}
    decoded = []
    for r in rows:
        p = decode_product(r["value"])
        if p and p["event_time"] is not None and p["category"] is not None:
            decoded.append((utc(r["broker_ts"]), r["msg_id"], p))
    decoded.sort(key=lambda x: (x[0], x[1]))
    best = None
    i = 0
    while i < len(decoded):
        j = i
        while j < len(decoded) and decoded[j][:2] == decoded[i][:2]:
            j += 1
        w = best - dt.timedelta(seconds=delay_s) if best else None
        for bt, mid, p in decoded[i:j]:
            start = math.floor(p["event_time"].timestamp() / size_s) * size_s
            end = dt.datetime.fromtimestamp(start + size_s, UTC)
            (late if w is not None and end <= w else kept).append((mid, p, bt, end, w))
        for _, _, p in decoded[i:j]:
            best = p["event_time"] if best is None else max(best, p["event_time"])
        i = j
    return kept, late
