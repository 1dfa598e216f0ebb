"""Run expected-result SQL in DuckDB over the stored tables and compare with Spark results."""

from __future__ import annotations

import math

import duckdb

TABLES = ("meter_readings", "reading_messages", "anomaly_events", "metric_samples")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def close(a, b, tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df, con, sql, key):
    """Compare a Spark result with expected-result SQL, keyed by ``key`` columns."""
    cols = spark_df.columns
    got = {tuple(_norm(r[k]) for k in key): r for r in spark_df.collect()}
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = {}
    for rec in cur.fetchall():
        d = dict(zip(names, rec))
        want[tuple(_norm(d[k]) for k in key)] = d
    assert set(got) == set(want), (len(got), len(want), list(set(got) ^ set(want))[:5])
    bad = []
    for k, r in got.items():
        w = want[k]
        for c in cols:
            a, b = _norm(r[c]), _norm(w[c])
            if not close(a, b):
                bad.append((k, c, a, b))
    assert not bad, bad[:5]
