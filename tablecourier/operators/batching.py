"""Packing keyed changes into write batches under byte, cell and row caps.

Changes are costed (a row each; cells = 1 for the key plus one per set column plus one
per covering index; a delete costs one cell; bytes = UTF-8 length of the key and text
values plus 8 per other non-null value). Transactions are never split: they are
ordered by their smallest key, range-partitioned on it so every task packs a
contiguous key range, and packed greedily; a batch only exceeds a cap when a single
transaction alone does. Caps of 1 or less turn batching off (one transaction per
batch). Each batch is then handed, with its changes in key order, to a writer.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier import session
from tablecourier.operators.changes import SHELF_CHANGES, ChangeLogSpec


@dataclass(frozen=True)
class BatchCaps:
    bytes: int = 1 << 20
    cells: int = 5000
    rows: int = 500

    @property
    def batching_off(self) -> bool:
        return self.bytes <= 1 or self.cells <= 1 or self.rows <= 1


def change_costs(changes: DataFrame, spec: ChangeLogSpec = SHELF_CHANGES,
                 indexed: tuple[str, ...] = ("con_upc_no_y",), text_columns=None) -> DataFrame:
    """Rows, cells and bytes of each change."""
    text_columns = set(text_columns or [c for c in spec.data_columns
                                        if isinstance(changes.schema[c].dataType, T.StringType)])
    sets = F.coalesce(F.col(spec.set_cols), F.array().cast("array<string>"))
    is_delete = F.col(spec.op) == "delete"
    cells = F.when(is_delete, F.lit(1)).otherwise(
        1 + F.size(sets) + sum(F.when(F.array_contains(sets, c), 1).otherwise(0) for c in indexed))
    value_bytes = F.lit(0)
    for c in spec.data_columns:
        size = F.coalesce(F.octet_length(F.col(c)), F.lit(0)) if c in text_columns else \
            F.when(F.col(c).isNotNull(), F.lit(8)).otherwise(0)
        value_bytes = value_bytes + F.when(~is_delete & F.array_contains(sets, c), size).otherwise(0)
    key_bytes = F.coalesce(F.octet_length(F.col(spec.key)), F.lit(0))
    return changes.select("*", F.lit(1).cast("bigint").alias("_rows"), cells.cast("bigint").alias("_cells"),
                          (key_bytes + value_bytes).cast("bigint").alias("_bytes"))


ASSIGN = T.StructType([T.StructField("txn_id", T.LongType()), T.StructField("batch_id", T.LongType())])
RESULT = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("transactions", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("cells", T.LongType()),
    T.StructField("bytes", T.LongType()), T.StructField("status", T.StringType()),
])

Writer = Callable[[pd.DataFrame], None]


def _no_writer(_changes: pd.DataFrame) -> None:
    return None


def assign_batches(changes: DataFrame, caps: BatchCaps = BatchCaps(), spec: ChangeLogSpec = SHELF_CHANGES,
                   partitions: int | None = None) -> DataFrame:
    """(txn_id, batch_id) for every transaction."""
    session.ship_package(changes.sparkSession)
    costed = change_costs(changes, spec)
    txns = costed.groupBy(spec.txn).agg(
        F.min(F.struct(F.col(spec.key).isNotNull().alias("nn"), F.col(spec.key).alias("k"))).alias("_first"),
        F.sum("_rows").alias("_rows"), F.sum("_cells").alias("_cells"), F.sum("_bytes").alias("_bytes"))
    spark = changes.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = txns.repartitionByRange(n, "_first", spec.txn).sortWithinPartitions("_first", spec.txn)
    off = caps.batching_off
    txn_col = spec.txn

    def pack(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        seq, cur = 0, [0, 0, 0, 0]
        ids, bids = [], []
        for b in batches:
            for t, r, c, by in zip(b[txn_col], b["_rows"], b["_cells"], b["_bytes"]):
                fits = cur[0] > 0 and not off and cur[1] + r <= caps.rows and cur[2] + c <= caps.cells \
                    and cur[3] + by <= caps.bytes
                if cur[0] > 0 and not fits:
                    seq += 1
                    cur = [0, 0, 0, 0]
                cur = [cur[0] + 1, cur[1] + r, cur[2] + c, cur[3] + by]
                ids.append(int(t))
                bids.append(part * 1_000_000_000 + seq)
        yield pd.DataFrame({"txn_id": pd.Series(ids, dtype="int64"), "batch_id": pd.Series(bids, dtype="int64")})

    return ordered.select(txn_col, "_rows", "_cells", "_bytes").mapInPandas(pack, ASSIGN) \
        .withColumnRenamed("txn_id", txn_col)


def batched_write(changes: DataFrame, writer: Writer = _no_writer, caps: BatchCaps = BatchCaps(),
                  spec: ChangeLogSpec = SHELF_CHANGES) -> DataFrame:
    """Pack changes into batches, hand each batch (changes in key order) to ``writer``
    and return one result row per batch."""
    session.ship_package(changes.sparkSession)
    assigned = session.materialize(assign_batches(changes, caps, spec), "batches")
    costed = change_costs(changes, spec).join(assigned, spec.txn)
    cols = [c for c in changes.columns] + ["_rows", "_cells", "_bytes", "batch_id"]
    grouped = costed.select(*cols).repartition("batch_id").sortWithinPartitions(
        "batch_id", F.col(spec.key).asc_nulls_first(), spec.change_id)
    txn_col = spec.txn

    def write(batches):
        pending: list[pd.DataFrame] = []
        current = None

        def flush(parts):
            g = pd.concat(parts, ignore_index=True)
            status = "ok"
            try:
                writer(g.drop(columns=["_rows", "_cells", "_bytes", "batch_id"]))
            except Exception as e:
                status = f"failed: {type(e).__name__}: {e}"
            return (int(g["batch_id"].iloc[0]), int(g[txn_col].nunique()), int(g["_rows"].sum()),
                    int(g["_cells"].sum()), int(g["_bytes"].sum()), status)

        def results(rows):
            return pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=[f.name for f in RESULT.fields]), preserve_index=False)

        out = []
        for b in batches:
            b = b.to_pandas(integer_object_nulls=True)  # integers stay exact beside nulls
            for bid, g in b.groupby("batch_id", sort=False):
                if current is not None and bid != current:
                    out.append(flush(pending))
                    pending = []
                current = bid
                pending.append(g)
            if out:
                yield results(out)
                out = []
        if pending:
            yield results([flush(pending)])

    # written once, so that later reads of the result write nothing again
    return session.materialize(grouped.mapInArrow(write, RESULT), "written")
