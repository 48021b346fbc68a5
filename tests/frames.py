"""Helpers to run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["incident_victims", "incident_revisions", "feed_lines", "ingest_log"]
TABLES += ["precinct_registry", "precinct_population"]


def duckdb_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        return float(v)
    except (TypeError, ValueError):
        return str(v)


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_rows_match(spark_df, table_dir: str, sql: str, rel_tol: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Spark rows equal the reference SQL rows, ignoring order, numbers within tolerance."""
    names, ref = duckdb_rows(table_dir, sql)
    got_rows = spark_df.collect()
    got_names = spark_df.columns
    assert [n.lower() for n in got_names] == [n.lower() for n in names], (got_names, names)
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in ref), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        for a, b, name in zip(g, w, names):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), (name, g, w)
            else:
                assert a == b, (name, g, w)
