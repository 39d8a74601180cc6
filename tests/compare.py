"""Helpers to compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

FEED_TABLES = ("order_feed", "order_line_feed", "customer_feed", "return_feed", "events")


def _norm(v):
    if isinstance(v, float):
        if v != v:
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(root: str, sql: str, tables=FEED_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def spark_rows(df):
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """Empty string when equal; otherwise a short description of the difference."""
    s_names, s_rows = spark_result
    d_names, d_rows = duck_result
    if list(s_names) != list(d_names):
        return f"columns differ: {s_names} vs {d_names}"
    a, b = as_multiset(s_rows), as_multiset(d_rows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (
        f"rows {sum(a.values())} vs {sum(b.values())}; "
        f"only in spark {sum((a - b).values())}: {only_s}; only in reference {sum((b - a).values())}: {only_d}"
    )
