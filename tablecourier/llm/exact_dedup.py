"""Find identical texts by progressive refinement: length, prefix hash, then full hash.

The first scan groups rows by byte length and the hash of a short prefix. Only rows in
groups of two or more can have a copy; their keys are marked in a bitmap of fixed size,
which every task gets. The second scan hashes the full text of marked rows only. All
others leave at once, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.llm.membership import mark_keys, with_possible


def find_copies(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Return ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Null text counts as empty. Of equal texts the row with the largest ``doc_id`` stays;
    of rows that also share that ``doc_id``, one. A null ``doc_id`` ranks below all others.
    Columns of ``docs`` that have one of the three names are replaced. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.drop("keep_id", "group_size", "kept").select(F.struct("*").alias("row"))
    rows = rows.select("row", F.octet_length(text).alias("size"),
                       F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"))
    repeated = rows.groupBy("size", "prefix").count().where("count > 1")
    rows = with_possible(rows, mark_keys(repeated, ["size", "prefix"]), ["size", "prefix"])
    single = rows.where("not possible").select(
        "row.*", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))

    hashed = session.materialize(
        rows.where("possible").select("row", "size", "prefix", F.sha2(text, 256).alias("full"),
                                      F.monotonically_increasing_id().alias("place")), "copy-rows")
    groups = session.materialize(
        hashed.groupBy("size", "prefix", "full")
        .agg(F.max(F.struct("row.doc_id", "place")).alias("best"), F.count("*").alias("group_size")), "copy-groups")
    # both sides are plain scans, so adaptive execution can split a group that holds many rows
    compared = hashed.join(groups, ["size", "prefix", "full"]).select(
        "row.*", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("best.place")).alias("kept"))
    return single.unionByName(compared)


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep one row of each text, with the columns of ``docs``."""
    return find_copies(docs).where("kept").select(*docs.columns)


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_copies(docs).select("doc_id", "keep_id", "group_size", "kept",
                                    F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
