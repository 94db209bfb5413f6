"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("landing_objects", "landing_lines", "student_habits", "employees", "task_runs", "number_requests")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _coarse(v):
    """Sort key: floats rounded coarsely so that near-equal values sort together."""
    if isinstance(v, float):
        return (1, f"{v:.4g}")
    if isinstance(v, tuple):
        return (2, tuple(_coarse(x) for x in v))
    return (0, repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, data_dir: str, sql: str):
    """Same columns and the same multiset of rows (floats within 1e-9 relative)."""
    cols, rows = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = Counter(spark_rows(df))
    want = Counter(tuple(_norm(x) for x in r) for r in rows)
    if got == want:
        return
    g = sorted(got.elements(), key=lambda r: tuple(_coarse(x) for x in r))
    w = sorted(want.elements(), key=lambda r: tuple(_coarse(x) for x in r))
    if len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)):
        return
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                         f"unexpected {extra}; missing {missing}")
