"""Compare Spark results with SQL statements run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from marketlens.sources.tables import TABLE_NAMES


def duckdb_rows(folder: str, sql: str, tables=TABLE_NAMES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str):
    """Same column names and the same rows as a multiset."""
    cols, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = as_bag(tuple(r) for r in spark_df.collect())
    want = as_bag(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]} "
        f"({sum(want.values())} expected rows, {sum(got.values())} got)")
