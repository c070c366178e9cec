"""Load files into tables that can be shared: chosen columns arrive only as tokens, by which the tables still join."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier.functions.tokens import keyed_token

NO_TEXT = "\0"  # stands for null while a file is read, so that quoted empty text stays text


def read_named_csv(spark: SparkSession, files: str | list[str], schema: T.StructType) -> DataFrame:
    """Rows of CSV files whose first line names the columns, in the order and types of ``schema``.

    An empty cell is null and a quoted empty one is empty text. Quoted cells may hold
    delimiters, line breaks and doubled quotes. Other columns in the files are left out. All
    files name their columns in the same order; one that does not, a missing column and a
    value that does not fit its type fail the job. A file is read by one task.
    """
    cells = spark.read.csv(files, header=True, enforceSchema=False, multiLine=True, quote='"', escape='"', nullValue=NO_TEXT, emptyValue="",
                           ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST")
    return cells.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])


def load_deidentified(spark: SparkSession, files: Mapping[str, str | list[str]], schemas: Mapping[str, T.StructType],
                      replace: Mapping[str, Collection[str]], secret: str, output_dir: str) -> dict[str, DataFrame]:
    """Load the CSV files of each table to ``output_dir/<table>`` with the columns in ``replace`` as tokens.

    Equal values get equal tokens in all tables, so keys still join. Null stays null. The
    values themselves are never written. Returns the tables as they were written.
    """
    unknown = {f"{t}.{c}" for t, columns in replace.items() for c in columns if t not in schemas or c not in schemas[t].names}
    if unknown:
        raise ValueError(f"no such columns to replace: {', '.join(sorted(unknown))}")
    loaded = {}
    for table, source in files.items():
        hidden = {c: keyed_token(F.col(c), secret) for c in replace.get(table, ())}
        read_named_csv(spark, source, schemas[table]).withColumns(hidden).write.parquet(f"{output_dir}/{table}")
        loaded[table] = spark.read.parquet(f"{output_dir}/{table}")
    return loaded


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's name token and market segment, null where no customer matches."""
    known = customers.select(F.col("c_custkey").alias("o_custkey"), "c_name", "c_mktsegment")
    return orders.join(known, "o_custkey", "left").select(
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderpriority", "c_name", "c_mktsegment")
