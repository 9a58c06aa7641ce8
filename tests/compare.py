"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("raw_events", "experiment_assignments", "sessions", "experiments", "test_windows",
          "contact_charges", "experiment_segments")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, f"{round(v, digits):.{digits}f}")
    if isinstance(v, int):
        return (3, f"{float(v):.{digits}f}")
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, repr([_norm(x, digits) for x in v]))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return (6, str(v))


def normalise(rows, digits: int = 9):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, digits: int = 9, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got]
        w = [tuple(_norm(v, digits) for v in r) for r in want]
    else:
        g, w = normalise(got, digits), normalise(want, digits)
    for a, b in zip(g, w):
        assert a == b, f"first differing row:\n spark     {a}\n reference {b}"
