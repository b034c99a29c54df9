"""Compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in the folder."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, columns: list[str], digits: int = 9) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i], digits) for i, c in enumerate(columns)) for r in rows)


def spark_rows(df, columns):
    return [r.asDict(recursive=True) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    return [dict(zip(names, r)) for r in rel.fetchall()]


def assert_same(spark_df, con, sql: str, columns=None, digits: int = 9, ignore=()):
    columns = [c for c in (columns or spark_df.columns) if c not in ignore]
    got = normalize(spark_rows(spark_df, columns), columns, digits)
    want = normalize(duck_rows(con, sql, columns), columns, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
