"""Compare Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("subdivisions", "court_cases", "case_plaintiffs", "case_defendants", "case_attorneys",
          "case_activities", "case_feed", "case_pages", "call_feed", "court_calls", "fetch_log")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        if all(isinstance(k, str) for k in v) and getattr(v, "_struct", False):
            return tuple(norm(x) for x in v.values())
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def _duck_struct(v):
    """DuckDB returns structs as dicts; compare them positionally."""
    if isinstance(v, dict):
        return tuple(_duck_struct(x) for x in v.values())
    if isinstance(v, list):
        return [_duck_struct(x) for x in v]
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    out = []
    for r in df.select(*cols).collect():
        vals = []
        for c in cols:
            x = r[c]
            if isinstance(x, dict):
                vals.append(tuple(sorted((norm(k), norm(y)) for k, y in x.items())))
            else:
                vals.append(norm(x))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    rows = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        vals = []
        for c in columns:
            x = d[c]
            t = types[names.index(c)]
            if t.startswith("MAP"):
                vals.append(tuple(sorted((norm(k), norm(y)) for k, y in x.items())) if x is not None else None)
            else:
                vals.append(norm(_duck_struct(x)))
        rows.append(tuple(vals))
    return sorted(rows, key=repr)


def assert_same(df, con, sql):
    cols = df.columns
    got = spark_rows(df, cols)
    exp = duck_rows(con, sql, cols)
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from DuckDB"
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:2]}"
