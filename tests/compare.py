"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEED_TABLES = ("own_realty", "use_realty", "cars", "incomes", "field_labels")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 4) if isinstance(x, float)
                                                   else str(x))) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, con, sql: str, columns_checked: bool = True) -> int:
    """The Spark DataFrame and the SQL return the same rows (as a multiset)."""
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    if columns_checked:
        assert list(spark_df.columns) == duck_cols, (spark_df.columns, duck_cols)
    expected = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.select(*duck_cols).collect()),
                 key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
    return len(got)


def rows_of(df) -> list[str]:
    """All rows as sorted text, to compare small tables as multisets."""
    return sorted(map(repr, df.collect()))
