"""Compare a Spark DataFrame with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLE_NAMES = ["raw_orders", "product_catalog", "customer_snapshots", "click_events", "catalog_changes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")) if v.as_tuple().exponent >= -2 else v, "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, columns, places=6):
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in df.select(*columns).collect())


def rows_of_sql(con, sql, columns, places=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i], places) for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql, exclude=(), places=6):
    columns = [c for c in df.columns if c not in set(exclude)]
    got = rows_of_spark(df, columns, places)
    want = rows_of_sql(con, sql, columns, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
