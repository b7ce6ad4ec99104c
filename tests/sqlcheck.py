"""Order-free comparison of a DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["ratings", "rating_lines", "films", "genres", "users", "web_pages", "text_lines", "rec_requests"]


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    cols, rows = rows_of_sql(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in rows)
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
