"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

from leadlens.sources.schemas import SCHEMAS


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with each input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, con, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement (empty if equal)."""
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck = _rows(res.fetchall())
    problems = []
    if list(df.columns) != duck_cols:
        problems.append(f"columns differ: spark {df.columns} vs sql {duck_cols}")
        return problems
    spark = _rows(tuple(r) for r in df.collect())
    if spark != duck:
        only_s, only_d = spark - duck, duck - spark
        problems.append(f"{sum(only_s.values())} rows only in spark, e.g. {list(only_s)[:3]}")
        problems.append(f"{sum(only_d.values())} rows only in sql, e.g. {list(only_d)[:3]}")
    return problems
