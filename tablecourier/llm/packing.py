"""Pack documents into training sequences: best fit under conflicts.

Bins stand in the order of their free space. A piece looks from the tightest bin that
holds it upwards and takes the first without a conflict: each bin carries one bitmap of
its sources and one of its duplicate clusters. Large sets of documents are packed in
groups drawn at random, each small enough for one task. Near copies can only meet within a
group, so they are found there, by short sketches that travel in place of the texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.llm.similar_texts import shingle_sets
from tablecourier.llm.text import word_count
from tablecourier.llm.words import slices

SKETCH, MARKS = 128, 8  # hashes kept of each text, and those by which near copies meet
ALIKE, SAME = 0.65, 0.85  # asked of sketches, so that few pairs with 0.8 or more are missed

SEQUENCES = ("sequence_id long, n_words long, pieces array<struct<doc_id:long,first_word:long,n_words:long>>, "
             "text string")


def source_bits(sources: list, sizes: list[int], capacity: int) -> list[int]:
    """A bit for each piece, so that pieces with equal bits may not share a bin.

    A source gets about twice as many bits as it has pieces in a bin of average mix, at
    least one, and its pieces take them in turn: a large source fills bins, yet spreads.
    """
    per_bin = capacity * len(sizes) / max(sum(sizes), 1)
    counts, seen, bits = Counter(sources), Counter(), {}
    out = []
    for source in sources:
        width = 1 + int(2 * per_bin * counts[source] / len(sizes))
        out.append(1 << bits.setdefault((source, seen[source] % width), len(bits)))
        seen[source] += 1
    return out


def cluster_bits(clusters: list) -> list[int]:
    """A bit for each cluster with several pieces, none for the others."""
    counts, bits = Counter(clusters), {}
    return [1 << bits.setdefault(c, len(bits)) if counts[c] > 1 else 0 for c in clusters]


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers; larger pieces go first."""
    free: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    held: list[tuple[int, int]] = []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(free, (sizes[piece], -1))
        while at < len(free) and (held[free[at][1]][0] & sources[piece] or held[free[at][1]][1] & clusters[piece]):
            at += 1
        if at < len(free):
            space, bin_ = free.pop(at)
        else:
            space, bin_ = capacity, len(bins)
            bins.append([])
            held.append((0, 0))
        bins[bin_].append(piece)
        held[bin_] = held[bin_][0] | sources[piece], held[bin_][1] | clusters[piece]
        if space > sizes[piece]:
            insort(free, (space - sizes[piece], bin_))
    return bins


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The least hashes of a set, enough to tell how similar two sets are; all of a small set."""
    return np.unique(shingles >> np.uint64(32))[:SKETCH].astype(np.int64)


def similarity(a: frozenset[int], b: frozenset[int]) -> float:
    """The Jaccard similarity of two sets as their sketches show it."""
    least = sorted(a | b)[:SKETCH]
    return sum(x in a and x in b for x in least) / max(len(least), 1)


def near_copies(sketches: list[np.ndarray]) -> list[int]:
    """A number for each text, equal for texts that a chain of near copies joins.

    A text is compared with earlier ones that share one of its least hashes, unless they
    are in its cluster already. One that hardly differs from an earlier text is not compared
    with again: what is near to it is near to the earlier one too, within the margin between
    ``ALIKE`` and the similarity asked for. So large groups of copies cost little.
    """
    cluster, sets, by_mark = list(range(len(sketches))), {}, {}

    def top(i: int) -> int:
        while cluster[i] != i:
            cluster[i] = i = cluster[cluster[i]]
        return i

    for i, own in enumerate(sketches):
        marks, own, closest = own[:MARKS].tolist(), frozenset(own.tolist()), 0.0
        for j in sorted({j for m in marks for j in by_mark.get(m, ())}):
            if closest < SAME and (top(j) != top(i) or not closest):
                found = similarity(own, sets[j])
                if found >= ALIKE:
                    cluster[top(i)] = top(j)
                    closest = max(closest, found)
        if closest < SAME:
            sets[i] = own
            for m in marks:
                by_mark.setdefault(m, []).append(i)
    return [top(i) for i in range(len(sketches))]


def describe_texts(docs: DataFrame, with_text: bool) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and the sketch of each text's five-word shingles."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=4 << 20):
            sketches = [sketch(s) for s in shingle_sets(batch["text"], 5)]
            offsets = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
            sizes = [len((t or "").encode("utf-8", "surrogatepass").split()) for t in batch["text"].to_pylist()]
            text = [batch["text"]] if with_text else []
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], batch["tag"], pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(offsets, np.concatenate(sketches).astype(np.uint32).view(np.int32)), *text],
                ["doc_id", "source", "tag", "size", "sketch", *(["text"] if with_text else [])])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", "source"))
    return docs.select("doc_id", "source", F.xxhash64("text").alias("tag"), "text").mapInArrow(
        describe, f"{kinds}, tag long, size long, sketch array<int>" + ", text string" * with_text)


def pack_documents(docs: DataFrame, capacity: int = 2048, group_words: int = 2_000_000,
                   cluster: str | None = None, with_text: bool = True) -> DataFrame:
    """Return one row per sequence of at most ``capacity`` words.

    Longer documents are cut: each full piece is a sequence of its own, the rest is
    packed. No sequence holds two pieces of one duplicate cluster or too many of one
    source. ``cluster`` names the column with the clusters; where it is null, equal texts are
    one. Without it, near copies are: texts that share 80 percent of their five-word
    shingles, as far as sketches of their least 128 hashes show it. Null text and texts without a
    word are in no sequence. Rows that share a ``doc_id`` are packed each.
    ``text`` joins the pieces with blank lines, or is null without ``with_text``.
    """
    session.ship_package(docs.sparkSession)
    none, text = F.lit(None), F.col("text") if with_text else F.lit(None).cast("string")
    if cluster:
        tag = F.xxhash64("text")
        rows = docs.select("doc_id", "source", tag.alias("tag"), word_count(F.col("text")).alias("size"), text.alias("text"),
                           F.when(F.col(cluster).isNotNull(), F.xxhash64(cluster)).otherwise(tag).alias("cluster"),
                           none.cast("array<int>").alias("sketch"))
        total = docs.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    else:
        rows = session.materialize(describe_texts(docs, with_text), "text-sketches")
        total = rows.agg(F.sum("size")).first()[0] or 0
        rows = rows.select("doc_id", "source", "tag", "size", text.alias("text"), none.cast("long").alias("cluster"), "sketch")
    groups = -(-total // group_words) or 1
    rows = rows.where("size > 0").withColumn("group", F.pmod(F.xxhash64("doc_id", "tag"), F.lit(groups)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "tag"]).reset_index(drop=True)
        group, out, rest = int(rows["group"].iloc[0]) << 32, [], []
        ids = [None if pd.isna(i) else int(i) for i in rows["doc_id"]]
        texts = [_cut(t, capacity) if with_text else None for t in rows["text"]]
        for i, size in enumerate(rows["size"].tolist()):
            for first in range(0, size, capacity):
                piece = i, first, min(capacity, size - first)
                if piece[2] == capacity:
                    out.append([piece])
                else:
                    rest.append(piece)
        sizes, owners = [n for *_, n in rest], [i for i, *_ in rest]
        sources = source_bits([rows["source"].iat[i] for i in owners], sizes, capacity)
        own = rows["cluster"] if cluster else near_copies([np.asarray(s).view(np.uint32) for s in rows["sketch"]])
        clusters = cluster_bits([own[i] for i in owners])
        out += [[rest[p] for p in b] for b in best_fit(sizes, sources, clusters, capacity)]
        return pd.DataFrame({
            "sequence_id": [group + k for k in range(len(out))],
            "n_words": [sum(n for *_, n in b) for b in out],
            "pieces": [[{"doc_id": ids[i], "first_word": first, "n_words": n} for i, first, n in b] for b in out],
            "text": ["\n\n".join(texts[i][first // capacity] for i, first, _ in b) if with_text else None for b in out]})

    return rows.groupBy("group").applyInPandas(pack, SEQUENCES)


def _cut(text: str, capacity: int) -> list[str]:
    """The text in pieces of ``capacity`` words; a text that fits stays as it is."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    if len(words) <= capacity:
        return [text]
    out, rest = [], data
    while rest.strip():
        tail = rest.split(None, capacity)
        left = tail[capacity] if len(tail) > capacity else b""
        out.append(rest[: len(rest) - len(left)].strip().decode("utf-8", "surrogatepass"))
        rest = left
    return out


def sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 words: who is in which, and where each piece begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return pack_documents(docs, with_text=False).select(
        "sequence_id", "n_words", F.col("pieces.doc_id").alias("doc_ids"), "pieces")
