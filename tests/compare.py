"""Helpers that compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("f", float(f"{v:.10g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("r", tuple(norm(x) for x in v))
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(df, folder: str, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(folder, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
