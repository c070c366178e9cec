"""Find near copies by SimHash fingerprints that differ in few bits.

Two fingerprints within a radius of each other have a value halfway between them. Each
distinct fingerprint therefore sends out every value within half the radius, and near
fingerprints meet at a common value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.llm.components import connected_components
from tablecourier.llm.words import slices

SEED, BITS, PIECE = 42, 64, 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The bits that more than half of the text's shingle hashes have, A-Z in lower case; zero without words."""
    own = (text or "").encode("utf-8", "surrogatepass").lower().split()
    joined = b" ".join(own)
    starts = list(accumulate((len(w) + 1 for w in own), initial=0))
    width = min(words, len(own))
    count = len(own) - width + 1 if own else 0
    ones = np.zeros(BITS, np.int64)
    for first in range(0, count, PIECE):
        hashes = [xxhash.xxh64_intdigest(joined[starts[i] : starts[i + width] - 1], SEED)
                  for i in range(first, min(first + PIECE, count))]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of the whole text as a signed number."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t, words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, bits long")


def _within(bits: str, distance: int):
    """All values that differ from ``bits`` in at most ``distance`` bits (some of them repeatedly)."""
    values = F.array(bits)
    for _ in range(distance):
        flips = F.expr(f"transform(sequence(0, {BITS - 1}), i -> shiftleft(1L, i))")
        values = F.array_distinct(F.concat(values, F.flatten(F.transform(
            values, lambda v: F.transform(flips, lambda flip: v.bitwiseXOR(flip))))))
    return values


def with_possible_partners(prints: DataFrame, radius: int) -> DataFrame:
    """The distinct ``bits`` that may have another within ``radius``; most fingerprints have none.

    In ``radius + 3`` blocks of bits, near fingerprints differ in at most ``radius`` blocks, so
    they agree in some three. Those that share no choice of three blocks with others are left out.
    """
    edges = [BITS * i // (radius + 3) for i in range(radius + 4)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(blocks, 3)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    parts = prints.select("bits", F.explode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("part"))
    return parts.withColumn("sharing", F.count("*").over(Window.partitionBy("part"))).where("sharing > 1").select("bits").distinct()


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``bits`` within ``radius`` of each other.

    At an even radius, all that meet at a value are that near to each other, so each links
    with the least of them. At an odd radius one side goes a step further, and a
    link is kept only if it holds.
    """
    prints = with_possible_partners(prints, radius)
    near = prints.select("bits", F.explode(_within("bits", radius // 2)).alias("value"))
    if radius % 2:
        far = prints.select(F.col("bits").alias("other"), F.explode(_within("bits", radius // 2 + 1)).alias("value"))
        met = near.join(far, "value").select("bits", "other")
    else:
        met = near.select("bits", F.min("bits").over(Window.partitionBy("value")).alias("other"))
    return met.where((F.col("bits") != F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= radius)
                     ).select(F.col("bits").alias("a"), F.col("other").alias("b")).distinct()


def group_near_copies(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents link where their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the least ``doc_id`` reachable by links. Null texts and texts
    without words have the fingerprint zero and link like all others. Rows with a null
    ``doc_id`` link too but name no component. Equal fingerprints are handled once, so a
    large group of copies costs no more than one text. An empty table gives an empty result.
    """
    session.ship_package(docs.sparkSession)
    read = session.materialize(with_fingerprints(docs, words), "fingerprints")
    prints = session.materialize(read.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = connected_components(link_fingerprints(prints, radius))
    group = F.coalesce("component", "bits")
    placed = prints.join(linked, prints["bits"] == linked["node"], "left").select("bits", "first", group.alias("group"))
    named = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    named = session.materialize(placed.join(named, "group").select("bits", "component_id"), "fingerprint-groups")
    return read.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most two bits."""
    return group_near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
