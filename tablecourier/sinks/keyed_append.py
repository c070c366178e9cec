"""Insert-only keyed sinks with a replay guard.

A batch is reduced to the first row per key (by an order column), rows whose key the
target already holds are rejected, and the rest are appended. Because the target's
keys are re-read before every attempt, a retried or replayed batch inserts nothing
twice. Two targets exist: a Parquet folder and a JDBC table (append with a bounded
number of attempts and a fixed back-off).
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session


class ParquetTable:
    """A keyed table stored as a Parquet folder."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def keys(self, key: list[str]) -> DataFrame:
        if not session.exists(self.spark, f"{self.path}/_SUCCESS") and not session.list_names(
                self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).select(*key)
        return self.spark.read.schema(self.schema).parquet(self.path).select(*key)

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        if not session.list_names(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)


class JdbcTable:
    """A table in a JDBC database; driver, URL and credentials are run-time values."""

    def __init__(self, spark: SparkSession, url: str, table: str, driver: str,
                 user: str | None = None, password: str | None = None, properties=None):
        self.spark, self.url, self.table = spark, url, table
        self.props = {"driver": driver, **(properties or {})}
        if user is not None:
            self.props["user"] = user
        if password is not None:
            self.props["password"] = password

    def keys(self, key: list[str]) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.props).select(*key)

    def append(self, rows: DataFrame) -> None:
        rows.write.jdbc(self.url, self.table, mode="append", properties=self.props)

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.props)


def first_per_key(rows: DataFrame, key: list[str], order: list[str], ident: list[str]
                  ) -> tuple[DataFrame, DataFrame]:
    """(first row per key by ``order``, the later rows of each key).

    ``ident`` columns identify a row. The winner comes from a ``min_by`` aggregation,
    which combines partially before the shuffle, so a very frequent key is cheap.
    """
    others = [c for c in rows.columns if c not in key]
    won = rows.groupBy(*key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_w"))
    won = won.select(*key, *[F.col(f"_w.{c}").alias(c) for c in others]).select(*rows.columns)
    repeats = rows.join(won.select(*ident), ident, "left_anti")
    return won, repeats


def match_target(target, rows: DataFrame, key: list[str], how: str) -> DataFrame:
    """The rows whose key the target holds (``left_semi``) or lacks (``left_anti``) now."""
    have = target.keys(key).distinct()
    return rows.join(have, reduce(lambda a, b: a & b, [rows[k].eqNullSafe(have[k]) for k in key]), how)


def insert_new(target, rows: DataFrame, key: list[str], columns: list[str],
               attempts: int = 5, backoff_seconds: float = 5.0) -> None:
    """Append rows whose key the target lacks.

    Each attempt re-reads the target's keys, so rows a failed attempt did write are not
    written again. Raises the last error after ``attempts`` failures.
    """
    for i in range(attempts):
        try:
            return target.append(match_target(target, rows, key, "left_anti").select(*columns))
        except Exception:
            if i + 1 == attempts:
                raise
            time.sleep(backoff_seconds)
