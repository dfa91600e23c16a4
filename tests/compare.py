"""Compare a Spark DataFrame with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("packages", "addons", "customers", "bookings", "booking_addon_lines",
          "sheet_rows", "booking_changes")


def duckdb_result(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_equal(a, b, rel=1e-9):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (int, float)) or \
           isinstance(y, float) and isinstance(x, (int, float)):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not rows_equal(x, y, rel):
                return False
        elif x != y:
            return False
    return True


def assert_same(df, root: str, sql: str, rel: float = 1e-9):
    cols, expected = duckdb_result(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
