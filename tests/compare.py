"""Comparing a Spark result with a DuckDB query over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["social_posts", "crawled_pages", "package_registry", "blog_sites", "newsletter_sources",
          "post_ledger", "blog_ledger", "digest_ledger", "run_log"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(x) for x in row) for row in rel.fetchall())


def diff(df, con, sql: str, limit: int = 3) -> str | None:
    """None when equal; else a short description of the difference."""
    cols, expected = duck_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = spark_rows(df)
    if got == expected:
        return None
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return (f"spark {sum(got.values())} rows, sql {sum(expected.values())}; "
            f"missing {missing}; extra {extra}")
