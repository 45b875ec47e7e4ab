"""Helpers to compare a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["imp_log_lines", "train_sample_rows", "segment_list", "ctr_snapshots", "model_exports"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalize(rows, places=9):
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_rows, duck_rows, places=9, show=5):
    a, b = normalize(spark_rows, places), normalize(duck_rows, places)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return only_a[:show], only_b[:show], len(only_a), len(only_b)
