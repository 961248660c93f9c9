"""Test helpers: data folders, DuckDB reference runs and bag comparison with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("batting", "people", "hoop_totals", "stat_pages", "peer_lists", "forecast_runs", "start_centres",
          "orders", "lineitem", "customer")


def data_dir(name: str) -> str:
    """A test data folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, folder: str, sql: str) -> None:
    """The Spark result equals the DuckDB result as a bag of rows, columns by position."""
    got = spark_df.collect()
    cols, want = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    g, w = bag(got), bag(want)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}")
