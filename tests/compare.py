"""Comparing a Spark result with rows from DuckDB, ignoring row order unless asked."""

import datetime as dt
import math
import os

import duckdb

from solarframe.plans import sql as ref_sql

TABLES = ["readings", "sites", "sensors", "job_runs", "logger_readings"]


def duck_rows(data_dir: str, query: str):
    """(column names, rows) of ``query`` over the tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(query)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def reference(data_dir: str, name: str):
    return duck_rows(data_dir, ref_sql.load(name))


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        f = float(v)
        return ("nan",) if math.isnan(f) else ("num", f)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def _key(row):
    return tuple((t[0], round(t[1], 6)) if t[0] == "num" else t for t in row)


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9):
    (a_cols, a_rows), (e_cols, e_rows) = actual, expected
    assert list(a_cols) == list(e_cols), (a_cols, e_cols)
    a = [tuple(_norm(v) for v in r) for r in a_rows]
    e = [tuple(_norm(v) for v in r) for r in e_rows]
    assert len(a) == len(e), (len(a), len(e))
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (va, ve) in enumerate(zip(ra, re_)):
            if va[0] == "num" and ve[0] == "num":
                assert math.isclose(va[1], ve[1], rel_tol=rel, abs_tol=1e-9), (i, a_cols[j], ra, re_)
            else:
                assert va == ve, (i, a_cols[j], ra, re_)
