"""Join texts whose sets of word shingles are similar, by PartEnum signatures.

Two sets with a Jaccard similarity of at least t differ in a bounded number of shingles.
The shingle domain is cut into more parts than differences fit, so some part holds at
most one; of its cells, all but one agree. Each set therefore emits, for every part, a
hash of each selection of cells that leaves one out, and similar sets share a signature.
The bound depends on the size, so sets are compared within bands of size.

There are more cells than the bound asks for, so similar sets share several signatures.
A set with fewer shared ones has no partner, and the others leave out their most common
ones: texts that merely quote the same passage are seldom compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.llm.components import connected_components
from tablecourier.llm.membership import drop_matches, mark_keys, with_possible
from tablecourier.llm.words import slices, split_words

CELLS, BAND = 2, 1.5
SPARE = 4  # one spare cell for this many differences
PROFILE = 128
CROWD = 32  # larger groups are searched by their rare shingles
SLICE_BYTES = 2 << 20  # of text at a time; its shingles take several times as much
RARE = 8  # a shingle of at most as many documents is rare
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values (the finisher of a common hash function)."""
    x = x ^ np.uint64(seed)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text, A-Z in lower case; a shorter text is one shingle."""
    from pandas.util import hash_array

    offsets, codes, distinct = split_words(pc.ascii_lower(texts))
    hashes = hash_array(np.array(distinct, object), categorize=False) if distinct else np.empty(0, np.uint64)
    blank = np.array([w == "" for w in distinct], bool)
    for start, end in zip(offsets[:-1], offsets[1:]):
        own = codes[start:end]
        own = own[~blank[own]]
        h, width = hashes[own], min(words, len(own))
        rolled = np.zeros(max(len(h) - width + 1, 0) if width else 0, np.uint64)
        for k in range(width):
            rolled = rolled * ODD + h[k : k + len(rolled)]
        yield np.unique(_mix(rolled, width))


@lru_cache(maxsize=None)
def _band(size: int) -> tuple[int, int]:
    """Number and largest size of the band of sizes that holds ``size``."""
    number, last = 0, 1
    while last < size:
        number, last = number + 1, max(last + 1, int(last * BAND))
    return number, last


def signatures(shingles: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Signatures of one set by band of size, each with how many a similar set shares at least.

    A set signs for its own band and for that of larger sets that it can be similar to.
    """
    size, out = len(shingles), []
    bands = {_band(size), _band(max(size, size * 100 // percent))} if size else ()
    lo, hi = shingles & np.uint64(0xFFFFFFFF), shingles >> np.uint64(32)
    for number, largest in bands:
        differences = 2 * largest * (100 - percent) // (100 + percent)
        parts = (differences + differences // SPARE) // CELLS + 1
        n = parts * CELLS
        cell = (_mix(shingles, number + 1) % np.uint64(n)).astype(np.int64)
        total = (np.bincount(cell, lo, n).astype(np.uint64)
                 + (np.bincount(cell, hi, n).astype(np.uint64) << np.uint64(32))).reshape(parts, CELLS)
        count = np.bincount(cell, minlength=n).reshape(parts, CELLS)
        rest, filled = total.sum(1, keepdims=True) - total, count.sum(1, keepdims=True) - count > 0
        least = n - differences - int((~filled).sum())
        if least < 1:  # all cells that agree may be empty
            filled[:], least = True, 1
        label = np.arange(n, dtype=np.uint64).reshape(parts, CELLS) + np.uint64(number << 40)
        out.append((least, _mix(rest * ODD + _mix(label))[filled]))
    return out


def describe_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, two fingerprints, signatures and profile of every document's shingle set.

    The profile counts the shingles in each of a few classes, up to 127.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            sets = list(shingle_sets(batch["text"], words))
            profiles = [np.bincount((s >> np.uint64(50)).astype(np.int64) % PROFILE, minlength=PROFILE) for s in sets]
            profile = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * PROFILE,
                                               np.minimum(np.concatenate(profiles), 127).astype(np.int8))
            rows = [(len(s), int(_mix(s, 1).sum().view(np.int64)), int(_mix(s, 2).sum().view(np.int64)),
                     signatures(s, percent)) for s in sets]
            n, one, two, signed = zip(*rows)
            bands = [band for own in signed for band in own]
            hashes = np.concatenate([np.empty(0, np.uint64), *(h for _, h in bands)]).view(np.int64)
            bands = pa.StructArray.from_arrays(
                [pa.array([least for least, _ in bands], pa.int32()),
                 pa.ListArray.from_arrays(np.cumsum([0, *(len(h) for _, h in bands)]).astype(np.int32), hashes)],
                ["least", "signatures"])
            offsets = np.cumsum([0, *map(len, signed)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.ListArray.from_arrays(offsets, bands), profile],
                ["doc_id", "n", "one", "two", "signed", "profile"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n long, one long, two long, "
                  "signed array<struct<least:int,signatures:array<long>>>, profile array<tinyint>")


def read_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and its shingle set."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            sets = list(shingle_sets(batch["text"], words))
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], shingles], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, shingles array<long>")


def _store_sets(sets: DataFrame, name: str) -> DataFrame:
    """Materialize what is made of texts, moving no more text to Python at once than is worked on."""
    with session.arrow_batches(sets.sparkSession, SLICE_BYTES):
        return session.materialize(sets, name)


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link where ``100 * intersection >= percent * union`` of their distinct
    shingles; ``component_id`` is the least ``doc_id`` reachable by links. Null texts and
    texts without words link with nothing. A null ``doc_id`` links with nothing and has a
    null component. Rows that share a ``doc_id`` share their links.

    Equal sets are compared once. Within a group that shares a signature, members are
    compared with a few hubs at a time, and only as long as the group spans several
    components, so a large group of near copies costs one comparison per member. Members
    edited too far to link with the others are told by their rare shingles.
    """
    session.ship_package(docs.sparkSession)
    described = _store_sets(describe_sets(docs, words, percent), "shingle-sets")
    linkable = described.where("n > 0 and doc_id is not null").select("doc_id", "n", "one", "two")
    distinct = session.materialize(linkable.groupBy("n", "one", "two").agg(F.min("doc_id").alias("first")), "distinct-sets")
    copies = session.materialize(linkable.join(distinct, ["n", "one", "two"]).where("doc_id <> first")
                                 .select("doc_id", "one", "two"), "equal-sets")
    signed = drop_matches(described.where("n > 0 and doc_id is not null"), copies, ["doc_id", "one", "two"])
    members = session.materialize(_rarest_shared(signed), "signature-members")
    found = _compare(members, described.select("doc_id", "n", "profile"), docs.select("doc_id", "text"), words, percent)
    same = distinct.join(found, distinct["first"] == found["node"], "left").select(
        "n", "one", "two", F.coalesce("component", "first").alias("component_id"))
    same = session.materialize(same, "set-components")
    return described.join(same, ["n", "one", "two"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def _rarest_shared(signed: DataFrame) -> DataFrame:
    """``signature``, ``doc_id`` and ``n`` for the signatures by which similar sets meet.

    If a set has c signatures that others have too, and shares m of them with any similar
    set, then the rarest one they share is among the c - m + 1 rarest of both.
    """
    signed = signed.select("doc_id", "n", "one", "two", F.posexplode("signed").alias("band", "own")).select(
        "doc_id", "n", "one", "two", "band", "own.least", F.explode("own.signatures").alias("signature"))
    shared = session.materialize(signed.groupBy("signature").count().where("count > 1"), "shared-signatures")
    signed = with_possible(signed, mark_keys(shared, ["signature"]), ["signature"]).where("possible").drop("possible")
    text = ["doc_id", "one", "two", "n", "band", "least"]
    ranked = signed.join(shared, "signature").groupBy(*text).agg(
        F.sort_array(F.collect_set(F.struct("count", "signature"))).alias("found"))
    keep = F.size("found") - F.col("least") + 1
    return ranked.where(keep > 0).select("doc_id", "n", F.explode(F.slice("found", F.lit(1), keep)).alias("found")).select(
        "found.signature", "doc_id", "n").distinct()


def _far_apart(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Mark pairs that differ in too many shingles by their profiles alone.

    Sets differ in at least as many shingles as the counts of their classes do. This
    settles most pairs without moving their sets.
    """
    one, two = (profiles.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("profile").alias(
        f"profile_{k}")) for k in "ab")
    classes = F.zip_with("profile_a", "profile_b", lambda x, y: F.abs(x.cast("int") - y.cast("int")))
    differ = F.aggregate(classes, F.lit(0), lambda n, x: n + x)
    far = differ * (100 + percent) > (F.col("n_a") + F.col("n_b")) * (100 - percent)
    # rows that share a doc_id are far apart only if all their texts are
    return pairs.join(one, "a").join(two, "b").select("a", "b", far.alias("far")).groupBy("a", "b").agg(
        F.bool_and("far").alias("far"))


def _only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of the ids, shuffling few others."""
    return with_possible(rows, mark_keys(ids, ["doc_id"]), ["doc_id"]).where("possible").drop("possible").join(
        ids, "doc_id", "left_semi")


def _rare_shingles(ids: DataFrame, docs: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """How many rare shingles each document has, and the pairs ``a``, ``b`` that share one.

    Rare means in few of the given documents. Each document is counted in one of a few
    shares of a shingle, and a share keeps two of its documents, so common shingles cost no
    more than others; a shingle with a fuller share counts as common.
    """
    sets = _store_sets(read_sets(_only(docs, ids), words), "crowded-sets")
    shares = sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy(
        "shingle", F.pmod(F.xxhash64("doc_id"), F.lit(RARE)).alias("share")).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    held = F.flatten(F.collect_list(F.when(F.col("n") == 1, F.array("low")).otherwise(F.array("low", "high"))))
    rare = session.materialize(
        shares.groupBy("shingle").agg(F.sum("n").alias("total"), F.max("n").alias("fullest"), held.alias("held"))
        .where(f"total <= {RARE} and fullest <= 2").select("held"), "rare-shingles")
    # the texts of a shared doc_id have shingles of their own: count none as rare
    single = sets.groupBy("doc_id").count().where("count = 1").select("doc_id")
    counts = rare.select(F.explode("held").alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("rare")).join(single, "doc_id")
    sharing = rare.where(F.size("held") > 1).select(F.explode("held").alias("a"), "held").select(
        "a", F.explode("held").alias("b")).where("a > b").distinct()
    return session.materialize(counts, "rare-counts"), session.materialize(sharing, "rare-pairs")


def _with_partners(placed: DataFrame) -> DataFrame:
    """The members that may link with one of their group in another component.

    Members are compared with the sizes in their group, of which there are no more than
    the largest text has shingles.
    """
    placed = session.materialize(placed, "placed")
    sizes = placed.groupBy("signature", "n").agg(
        F.max("largest").alias("largest"), F.min("component").alias("low"), F.max("component").alias("high"))
    sizes = sizes.groupBy("signature").agg(F.collect_list(F.struct("n", "largest", "low", "high")).alias("sizes"))
    return session.materialize(placed.join(sizes, "signature").where(F.exists("sizes", lambda s: (
        (s["n"] <= F.col("largest")) & (F.col("n") <= s["largest"])
        & ((s["low"] != F.col("component")) | (s["high"] != F.col("component")))))).drop("sizes"), "members")


def _compare(members: DataFrame, profiles: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Components (``node``, ``component``) among groups of ``signature``, ``doc_id``.

    Each round takes some members of every open group as hubs, at first one and then up
    to eight times as many as before, and compares them with the members outside their
    component. Then those hubs leave, and so do members without a possible partner.

    In large groups, pairs that share a rare shingle are compared first. For all others,
    rare shingles are differences: a set of n shingles, r of them rare, has no partner
    with more than (100 n - (100 + percent) r) / percent shingles. Hubs have the fewest.
    """
    spark, hubs_each, turn = members.sparkSession, 1, 0
    tested = spark.range(0).selectExpr("id as a", "id as b", "true as linked")
    found = spark.range(0).selectExpr("id as node", "id as component")
    largest = F.expr(f"(100 * n - {100 + percent} * rare) div {percent}")
    members = members.withColumn("rare", F.lit(0).cast("long"))
    while True:
        placed = members.join(found, F.col("doc_id") == F.col("node"), "left").select(
            "signature", "doc_id", "n", "rare", F.coalesce("component", "doc_id").alias("component"))
        placed = _with_partners(placed.withColumn("largest", largest))
        sharing = None
        if turn == 1:
            crowded = session.materialize(placed.groupBy("signature").count().where(f"count > {CROWD}").select(
                "signature", F.lit(True).alias("crowded")), "crowded-groups")
            if not crowded.isEmpty():
                ids = session.materialize(placed.join(crowded, "signature").select("doc_id").distinct(), "crowded")
                rare, sharing = _rare_shingles(ids, docs, words)
                placed = placed.drop("rare").join(crowded, "signature", "left").join(rare, "doc_id", "left").select(
                    "signature", "doc_id", "n", F.when(F.col("crowded"), F.col("rare")).alias("rare"), "component")
                placed = _with_partners(placed.fillna(0, ["rare"]).withColumn("largest", largest))
        if placed.isEmpty() and sharing is None:
            return found
        hubs = session.materialize(
            placed.groupBy("signature", F.pmod(F.xxhash64("doc_id"), F.lit(hubs_each)).alias("share"))
            .agg(F.min(F.struct("rare", "doc_id", "component", "n", "largest")).alias("hub"))
            .select("signature", F.col("hub.doc_id").alias("hub"), F.col("hub.n").alias("hub_n"),
                    F.col("hub.largest").alias("hub_largest"), F.col("hub.component").alias("hub_component")), "hubs")
        near = (F.col("n") <= F.col("hub_largest")) & (F.col("hub_n") <= F.col("largest"))
        pairs = (placed.join(hubs, "signature").where((F.col("component") != F.col("hub_component")) & near)
                 .select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")))
        if sharing is not None:
            pairs = pairs.union(sharing)
        pairs = pairs.distinct().join(tested, ["a", "b"], "left_anti")
        if turn == 0:  # one comparison per document joins most groups of near copies before all hubs have their turn
            pairs = pairs.groupBy("a").agg(F.min("b").alias("b"))
        pairs = session.materialize(_far_apart(pairs, profiles, percent), "pairs")
        near = pairs.where("not far")
        ids = session.materialize(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
        needed = _store_sets(read_sets(_only(docs, ids), words), "compared-sets")
        one, two = (needed.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
        both = F.size(F.array_intersect("set_a", "set_b"))
        new = near.join(one, "a").join(two, "b").select(
            "a", "b", (100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).alias("linked"))
        new = session.materialize(new.union(pairs.where("far").select("a", "b", F.lit(False))), "new-pairs")
        tested = tested.union(new)
        if not new.where("linked").isEmpty():
            found = session.materialize(connected_components(tested.where("linked")), "components")
        members = placed.select("signature", "doc_id", "n", "rare")
        if turn:
            gone = hubs.select("signature", F.col("hub").alias("doc_id"))
            members, hubs_each = members.join(gone, ["signature", "doc_id"], "left_anti"), 8 * hubs_each
        turn += 1


def keep_one_of_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the least ``doc_id`` of each group, with the columns of ``docs``.

    Documents are told apart by ``doc_id`` and text, so a text that is similar to none stays
    even if it shares its ``doc_id``. A null ``doc_id`` comes last. Rows equal in both stay or
    go together.
    """
    row = F.xxhash64("doc_id", "text")
    groups = group_similar(docs.select(row.alias("doc_id"), "text"), words, percent).select("doc_id", "component_id").distinct()
    shared = groups.groupBy("component_id").count().where("count > 1").drop("count")
    groups = session.materialize(groups.join(shared, "component_id").withColumnRenamed("doc_id", "row"), "similar-texts")
    known = with_possible(docs.select("doc_id", row.alias("row")), mark_keys(groups, ["row"]), ["row"]).where("possible").join(groups, "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = known.groupBy("component_id").agg(F.min_by("row", order).alias("kept"))
    gone = session.materialize(groups.join(kept, "component_id").where("row <> kept").select(F.col("row").alias("__row")), "gone-texts")
    return drop_matches(docs.withColumn("__row", row), gone, ["__row"]).drop("__row")


def similar_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return group_similar(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85)
