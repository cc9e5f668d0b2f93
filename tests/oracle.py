"""Compare a Spark result with the same question answered by DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
import re

import duckdb
import pandas as pd

TABLES = [
    "container_events", "ship_events", "product_messages", "truck_events", "staff_events", "inspection_events",
    "payments", "card_risk", "mall_transactions", "inventory_messages", "user_activity", "flight_positions", "documents",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm_value(v):
    import datetime as _dt

    import numpy as np

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        return v
    if isinstance(v, (pd.Timestamp, _dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, _dt.date):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in list(v))
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), (float(f"{x:.6g}") if isinstance(x, float) else x) if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
            if not math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
            if not math.isclose(float(x), y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, sql: str, folder: str) -> tuple[bool, str]:
    """Return (equal, message). Columns are matched by name, rows as multisets."""
    cols = spark_df.columns
    got = spark_df.toPandas() if spark_df is not None else None
    want = duck(folder).execute(sql).df()
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return False, f"SQL lacks columns {missing}"
    g = sorted(rows_of(got, cols), key=_sort_key)
    w = sorted(rows_of(want, cols), key=_sort_key)
    if len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)):
        return True, f"{len(g)} rows equal"
    gs, ws = set(g), set(w)
    only_g = [r for r in g if r not in ws][:5]
    only_w = [r for r in w if r not in gs][:5]
    return False, f"spark {len(g)} rows, sql {len(w)} rows\nonly spark: {only_g}\nonly sql: {only_w}"


def sql_constants(module) -> dict[str, str]:
    """``NAME_SQL`` constants of a plan module, keyed by lower-case name."""
    out = {}
    for k, v in vars(module).items():
        m = re.fullmatch(r"([A-Z][A-Z0-9_]*)_SQL", k)
        if m and isinstance(v, str):
            out[m.group(1).lower()] = v
    return out
