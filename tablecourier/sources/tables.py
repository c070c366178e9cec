"""Reads of keyed tables: key sets, secondary-index lookups, SQL and multi-table reads.

Key ranges become per-column comparisons so Parquet min/max statistics can skip
row groups; long key lists become a left-semi join instead of an ``IN`` list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_set_filter(key: str, ranges=(), keys=()):
    """Predicate for a key set: ``lo <= key < hi`` ranges plus single keys.

    Each range is ``(lo, hi)`` with ``lo`` inclusive and ``hi`` exclusive; either end
    may be None for unbounded. A null key is never in a range.
    """
    preds = []
    for lo, hi in ranges:
        p = F.col(key).isNotNull()
        if lo is not None:
            p = p & (F.col(key) >= F.lit(lo))
        if hi is not None:
            p = p & (F.col(key) < F.lit(hi))
        preds.append(p)
    if keys:
        preds.append(F.col(key).isin(list(keys)))
    return reduce(lambda a, b: a | b, preds) if preds else F.lit(True)


def keyed_table_scan(table: DataFrame, key: str, columns: list[str], ranges=(), keys=(),
                     key_frame: DataFrame | None = None) -> DataFrame:
    """Chosen columns of the rows whose key is in the key set (default: all rows).

    ``key_frame`` (one column named like the key) adds a key list of any size.
    """
    if not columns:
        raise ValueError("a read needs at least one column")
    rows = table
    if ranges or keys:
        rows = rows.where(key_set_filter(key, ranges, keys))
        if key_frame is not None:
            rows = rows.unionByName(table.join(key_frame, key, "left_semi")).distinct()
    elif key_frame is not None:
        rows = rows.join(key_frame, key, "left_semi")
    return rows.select(*columns)


def index_scan(table: DataFrame, index_columns: list[str], index_keys: DataFrame, columns: list[str],
               null_filtered: bool = True) -> DataFrame:
    """Rows found through a secondary index for the keys in ``index_keys``.

    ``index_keys`` has one column per index column, in order. A null-filtered index
    holds no row with a null index key, so such rows are never returned.
    """
    rows = table
    if null_filtered:
        rows = rows.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in index_columns]))
    keys = index_keys.toDF(*[f"_ix{i}" for i in range(len(index_columns))]).distinct()
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_ix{i}") for i, c in enumerate(index_columns)])
    return rows.join(keys, cond, "left_semi").select(*columns)


def sql_query_scan(spark: SparkSession, tables: dict[str, DataFrame], statement: str,
                   args: dict | None = None) -> DataFrame:
    """Register ``tables`` as temporary views and run ``statement`` unparsed."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args) if args else spark.sql(statement)


def multi_table_scan(tables: dict[str, DataFrame], tag: str = "table_name") -> DataFrame:
    """All rows of several tables in one result, tagged with their table name.

    Columns match by name; a column a table lacks is null in its rows.
    """
    parts = [df.select(F.lit(name).alias(tag), *df.columns) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
