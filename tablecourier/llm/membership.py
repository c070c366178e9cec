"""Tell rows that may match a large key set from those that cannot, without a shuffle.

The keys' hashes are marked in a bitmap of fixed size that every task gets. A row whose
bit is clear matches no key. More keys than slots only let more rows through to the exact
join that follows, never change its result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecourier import session

SLOTS = 1 << 26
BITS_PER_BUCKET = 32768


def mark_keys(keys: DataFrame, columns: list[str], slots: int = SLOTS) -> DataFrame:
    """The bitmap of the keys: at most ``slots / 32768`` rows of 4 KiB."""
    slot = F.pmod(F.xxhash64(*columns), F.lit(slots))
    marked = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    return session.materialize(marked, "marked-keys")


def with_possible(rows: DataFrame, marked: DataFrame, columns: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``possible``: false only where no key equals the row's ``columns``."""
    slot = F.pmod(F.xxhash64(*columns), F.lit(slots))
    position = F.bitmap_bit_position("__slot")
    names = rows.columns
    rows = rows.withColumn("__slot", slot).withColumn("__bucket", F.bitmap_bucket_number("__slot"))
    marked = marked.select(F.col("bucket").alias("__bucket"), F.col("bits").alias("__bits"))
    return rows.join(F.broadcast(marked), "__bucket", "left").select(
        *names, _bit(F.col("__bits"), position).alias("possible"))


def _bit(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def mark_numbers(keys: DataFrame, column: str, slots: int) -> np.ndarray:
    """The bitmap as an array for tasks in Python: the bit at ``key mod slots`` of each key, lowest bit first."""
    slot = F.pmod(F.col(column), F.lit(slots)) + 1  # these functions count from one
    marked = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    out = np.zeros(slots // 8, np.uint8)
    for row in marked.toLocalIterator():
        start = (row.bucket - 1) * BITS_PER_BUCKET // 8
        out[start : start + len(row.bits)] = np.frombuffer(bytes(row.bits), np.uint8)
    return out


def drop_matches(docs: DataFrame, gone: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` without the rows that ``gone`` names; only rows that may match are shuffled."""
    marked = with_possible(docs, mark_keys(gone, columns), columns)
    return marked.where("not possible").select(*docs.columns).union(
        marked.where("possible").join(gone, columns, "left_anti").select(*docs.columns))
