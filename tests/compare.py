"""Helpers that compare a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("telemetry_feed", "vehicle_catalog", "dispatch_notes")


def data_dir(sf: str) -> str:
    """Folder of the tables at scale ``sf`` below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, sql: str, folder: str, limit: int = 5) -> str | None:
    """None when the Spark result equals the SQL result, else a short description."""
    names, expected = duckdb_rows(sql, folder)
    if list(spark_df.columns) != names:
        return f"columns {spark_df.columns} != {names}"
    got = multiset(spark_df.collect())
    want = multiset(expected)
    if got == want:
        return None
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return f"{sum(got.values())} rows vs {sum(want.values())}; extra {extra}; missing {missing}"
