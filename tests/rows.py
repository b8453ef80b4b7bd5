"""Helpers that compare query results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["watches", "captures", "courses", "baselines", "commands", "offsets", "params",
          "cards", "scheduled", "card_events", "card_saves"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(root, sql: str) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"
