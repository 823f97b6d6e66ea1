"""Helpers to compare a Spark result with a DuckDB statement of the same rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["movie_ratings", "rating_requests", "rating_lines", "prediction_lines", "neighbor_lines",
          "eval_partials", "movie_titles", "request_lines"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A comparable, hashable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return ("nan",) if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "inf" if math.isinf(v) else f"{v:.4e}")
        if isinstance(v, tuple):
            return (2, str([k(x) for x in v]))
        return (3, str(v))
    return [k(v) for v in row]


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, name: str = "") -> None:
    cols, expected = duck_rows(data_dir, sql)
    got_df = spark_df
    assert list(got_df.columns) == cols, f"{name}: columns {got_df.columns} != {cols}"
    got = sorted((tuple(norm(v) for v in r) for r in got_df.collect()), key=_sort_key)
    exp = sorted((tuple(norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(exp), f"{name}: {len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert same(g, e), f"{name}: row {g} != expected {e}"
