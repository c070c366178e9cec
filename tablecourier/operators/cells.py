"""Wide-column cells: unpivot rows into cells, nest cells per row key, and unnest them
into cell writes of bounded size.

Cell values are bytes: text as UTF-8, integers as 8-byte big-endian two's
complement, doubles as 8-byte big-endian IEEE 754, booleans as one byte (0xFF true,
0x00 false), and null as an empty value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier import session

CELL = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("value", T.BinaryType()),
])



def _empty() -> Column:
    return F.lit(bytearray())


@F.pandas_udf(T.BinaryType())
def _double_bytes(s: pd.Series) -> pd.Series:
    raw = np.asarray(s, dtype=">f8")
    return pd.Series([raw[i:i + 1].tobytes() for i in range(len(raw))])


def value_bytes(c: Column, dtype: T.DataType) -> Column:
    """A column's value as cell bytes (null gives an empty value)."""
    if isinstance(dtype, T.StringType):
        v = F.encode(c, "UTF-8")
    elif isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        v = F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))
    elif isinstance(dtype, T.BooleanType):
        v = F.when(c, F.unhex(F.lit("FF"))).when(~c, F.unhex(F.lit("00")))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = F.when(c.isNotNull(), _double_bytes(c.cast("double")))
    elif isinstance(dtype, T.BinaryType):
        v = c
    else:
        raise ValueError(f"no cell encoding for {dtype}")
    return F.coalesce(v, _empty())


def column_cells(name: str, dtype: T.DataType) -> Column:
    """The cells of one column, each with ``qualifier`` and ``value``.

    A scalar is one cell named as its column. A list has one cell per item, ``name[0]`` and
    so on; a map has two per entry, ``name[0].key`` and ``name[0].value``, in the order of
    its keys. A null list or map is one cell with an empty value, an empty one has none.
    """
    def cell(qualifier: Column, value: Column) -> Column:
        return F.struct(qualifier.alias("qualifier"), value.alias("value"))

    def numbered(i: Column, part: str = "") -> Column:
        return F.concat(F.lit(f"{name}["), i.cast("string"), F.lit(f"]{part}"))

    column, empty = F.col(name), F.array(cell(F.lit(name), _empty()))
    if isinstance(dtype, T.ArrayType):
        cells = F.transform(column, lambda x, i: cell(numbered(i), value_bytes(x, dtype.elementType)))
    elif isinstance(dtype, T.MapType):
        entries = F.array_sort(F.map_entries(column))
        cells = F.flatten(F.transform(entries, lambda e, i: F.array(
            cell(numbered(i, ".key"), value_bytes(e["key"], dtype.keyType)),
            cell(numbered(i, ".value"), value_bytes(e["value"], dtype.valueType)))))
    else:
        return F.array(cell(F.lit(name), value_bytes(column, dtype)))
    return F.coalesce(cells, empty)


def row_cells(rows: DataFrame, key_columns: list[str]) -> DataFrame:
    """``row_key`` (key values joined by '#') and the row's ``cells`` in column order."""
    session.ship_package(rows.sparkSession)
    others = [column_cells(c, rows.schema[c].dataType) for c in rows.columns if c not in key_columns]
    return rows.select(F.concat_ws("#", *[F.col(k).cast("string") for k in key_columns]).alias("row_key"),
                       F.concat(*others).alias("cells"))


def rows_to_cells(rows: DataFrame, key_columns: list[str], family: str = "default",
                  cells_per_mutation: int = 0) -> DataFrame:
    """One row per cell: ``row_key``, ``chunk``, family, qualifier and value.

    With ``cells_per_mutation`` n > 0, the cells of a row are numbered in column order and
    chunk = position div n; else chunk is 0. For lists and maps see ``column_cells``.
    """
    exploded = row_cells(rows, key_columns).select("row_key", F.posexplode("cells").alias("_pos", "_c"))
    chunk = (F.col("_pos") / cells_per_mutation).cast("int") if cells_per_mutation > 0 else F.lit(0)
    return exploded.select("row_key", chunk.alias("chunk"), F.lit(family).alias("family"),
                           F.col("_c.qualifier").alias("qualifier"), F.col("_c.value").alias("value"))


def rows_to_mutations(rows: DataFrame, key_columns: list[str], cells_per_mutation: int) -> DataFrame:
    """One row per write: ``row_key``, ``chunk`` and up to ``cells_per_mutation`` of the row's cells."""
    return unnest_cells(row_cells(rows, key_columns).withColumnRenamed("row_key", "key"), cells_per_mutation).withColumnRenamed(
        "key", "row_key")


def nest_cells(cells: DataFrame) -> DataFrame:
    """One record per row key with all its cells (every version), sorted by family, then
    qualifier bytes, then timestamp descending. Input columns: key (binary), family,
    qualifier (binary), timestamp, value."""
    g = cells.groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
        "family", "qualifier", (-F.col("timestamp")).alias("_nts"), "timestamp", "value"))).alias("_c"))
    return g.select("key", F.transform("_c", lambda x: F.struct(
        x["family"].alias("family"), x["qualifier"].alias("qualifier"), x["timestamp"].alias("timestamp"),
        x["value"].alias("value"))).cast(T.ArrayType(CELL)).alias("cells"))


def unnest_cells(records: DataFrame, max_cells: int | None = None) -> DataFrame:
    """Cell writes from nested records: with ``max_cells`` each record's cells are cut
    into consecutive chunks of at most that many (numbered from 0); else one write each."""
    if not max_cells:
        return records.select("key", F.lit(0).alias("chunk"), "cells")
    n = F.size("cells")
    chunks = F.transform(F.sequence(F.lit(0), F.ceil(n / max_cells).cast("int") - 1),
                         lambda i: F.slice("cells", i * max_cells + 1, max_cells))
    return records.where(n > 0).select("key", F.posexplode(chunks).alias("chunk", "cells")) \
        .select("key", F.col("chunk").cast("int"), "cells")
