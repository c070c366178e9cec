"""Mix sources to target weights in blocks of words.

The words of each source form one stream, cut into blocks of nearly equal length. A
source's target fixes its number of slots in the mix. Each slot draws its output shard,
so a shard's counts by source are a multinomial draw while the totals meet the targets.
A keyed permutation maps a source's slots to its blocks, and a join on the block index
brings the documents' words. No block comes up again before all blocks of its source had
a turn. All of this works on sizes; texts move once, to meet the words drawn from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.llm.text import SPACES, WORD, word_count

BUCKETS = 1024
SLOTS_PER_ROW = 4096
ROUNDS = 6


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words per source, from one row per ``source`` with its ``source_size``.

    Sources take ``weights`` in turn, in code-point order with null last, and share
    ``share`` times all words. No target exceeds ``most`` times its source's size; the
    excess goes to the others by weight. The table has a row per source, so one task
    orders it.
    """
    every = Window.partitionBy()
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int")).cast("double")
    ranked = (sizes.withColumn("place", place).withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(most)))
              .withColumn("fill", F.col("limit") / F.col("weight")))
    order = every.orderBy("fill", "place")
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(every) * F.lit(float(share))
    # words per unit of weight if all sources before this one are full and the rest are not
    ranked = ranked.withColumn("level", (total - before) / after)
    level = F.max(F.when(F.col("fill") > F.col("level"), F.col("level"))).over(every)
    target = F.when(F.col("fill") <= F.col("level"), F.col("limit")).otherwise(F.col("weight") * level)
    return ranked.select("place", "source", "source_size", target.alias("target"))


def mix_blocks(docs: DataFrame, size: Column, block_words: int = 256, shards: int = 256, seed: int = 7,
               carry: tuple[str, ...] = (), **rule) -> tuple[DataFrame, DataFrame]:
    """Lay out all documents in blocks and draw the mix.

    Returns the placed documents (``row`` with the columns of ``docs``, ``size``,
    ``place`` of the source, ``start`` in the source's stream, ``source_size``,
    ``target``) and the drawn pieces: ``place``, ``start``, ``turn`` (0 at first, 1 for
    a repeat), ``first`` (word within the document), ``words``, ``shard``, ``slot`` and
    the columns of ``docs`` named in ``carry``, which also order equal ids. Documents
    without words are placed but never drawn.
    """
    rows = docs.select(F.struct("*").alias("row"), size.alias("size"))
    order = F.xxhash64("row.doc_id", F.lit(seed))
    rows = rows.withColumn("bucket", F.pmod(order, F.lit(BUCKETS)))
    cells = session.materialize(rows.groupBy(F.col("row.source").alias("source"), "bucket")
                                .agg(F.sum("size").alias("cell_size")), "mix-cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), **rule)
    # small sources have shorter blocks, so that whole blocks still come near their target
    side = F.greatest(F.ceil(F.sqrt(F.col("source_size") / block_words)), F.least(F.lit(16), F.floor(F.sqrt("source_size"))))
    targets = (targets.withColumn("side", side).withColumn("blocks", F.col("side") * F.col("side"))
               .withColumn("slots", F.when(F.col("source_size") > 0, F.round(
                   F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0).cast("long")))
    targets = session.materialize(targets, "mix-targets")

    before = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    same = cells["source"].eqNullSafe(targets["source"])
    cells = session.materialize(
        cells.join(targets, same).select(targets["source"], "bucket", "place", "source_size", "target", "blocks",
                                         F.coalesce(F.sum("cell_size").over(before), F.lit(0)).alias("cell_start")),
        "mix-starts")
    inside = (Window.partitionBy("place", "bucket").orderBy("row.doc_id", "size", *(f"row.{c}" for c in carry))
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.join(cells, rows["row.source"].eqNullSafe(cells["source"]) & (rows["bucket"] == cells["bucket"]))
              .select("row", "size", "place", "source_size", "target", "blocks", "cell_start", cells["bucket"])
              .withColumn("start", F.col("cell_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))))

    pieces = placed.where("size > 0")
    pieces = pieces.withColumn("block", F.explode(F.sequence(
        _block_of(F.col("start")), _block_of(F.col("start") + F.col("size") - 1))))
    first = F.greatest(_block_start(F.col("block")), F.col("start")) - F.col("start")
    end = F.least(_block_start(F.col("block") + 1), F.col("start") + F.col("size")) - F.col("start")
    pieces = pieces.select("place", "block", "start", first.alias("first"), (end - first).alias("words"),
                           *(f"row.{c}" for c in carry))
    # slots come from few rows but are many: without the hint Spark takes them for a small table
    return placed, pieces.join(_draw_slots(targets, shards, seed).hint("shuffle_merge"), ["place", "block"])


def _block_start(block: Column) -> Column:
    """The first word of a block: the first blocks of a source have one word more."""
    return block * F.expr("source_size div blocks") + F.least(block, F.expr("source_size % blocks"))


def _block_of(word: Column) -> Column:
    short, longer = F.expr("source_size div blocks"), F.expr("source_size % blocks")
    edge = longer * (short + 1)
    return F.when(word < edge, F.floor(word / (short + 1))).otherwise(longer + F.floor((word - edge) / short))


def _draw_slots(targets: DataFrame, shards: int, seed: int) -> DataFrame:
    """One row per slot of the mix: its block, turn, output shard and number in the source."""
    many = targets.where("slots > 0").select("place", "side", "blocks", "slots", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOTS_PER_ROW))).alias("part"))
    slots = many.repartition("place", "part").select("place", "side", "blocks", F.explode(F.sequence(
        F.col("part") * SLOTS_PER_ROW,
        F.least(F.col("slots"), (F.col("part") + 1) * SLOTS_PER_ROW) - 1)).alias("slot"))
    index, turn = F.expr("slot % blocks"), F.expr("slot div blocks")
    slots = slots.withColumns({"turn": turn, "left": F.floor(index / F.col("side")), "right": index % F.col("side")})
    for k in range(ROUNDS):
        mixed = F.pmod(F.col("left") + F.pmod(F.xxhash64("right", "turn", "place", F.lit(k), F.lit(seed)),
                                              F.col("side")), F.col("side"))
        slots = slots.withColumns({"left": F.col("right"), "right": mixed})
    return slots.select("place", (F.col("left") * F.col("side") + F.col("right")).alias("block"), "turn", "slot",
                        F.pmod(F.xxhash64("place", "slot", F.lit(seed)), F.lit(shards)).alias("shard"))


def mix_documents(docs: DataFrame, **rule) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document comes up once per turn in which the mix draws some of its words, with the
    text of those words in their order; a fully drawn document keeps its text as it is.
    Documents without words and sources without a share go.
    """
    values = [F.to_json(F.struct(c)) if "map<" in kind else F.col(c) for c, kind in docs.dtypes]
    key = [F.xxhash64(F.lit(k), *values).alias(f"key_{k}") for k in (1, 2)]
    sizes = session.materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("n_words"), *key), "mix-sizes")
    _, drawn = mix_blocks(sizes, F.col("n_words"), carry=("key_1", "key_2", "n_words"), **rule)
    drawn = drawn.groupBy("key_1", "key_2", "n_words", "start", "turn").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.struct("first", "words"))).alias("pieces"))
    # repeated rows have one key and a start each, so one of them serves all
    rows = docs.select(F.struct("*").alias("row"), *key).groupBy("key_1", "key_2").agg(F.first("row").alias("row"))
    text = F.when(F.col("taken") == F.col("n_words"), F.col("row.text")).otherwise(_cut_out(F.col("row.text"), F.col("pieces")))
    mixed = rows.join(drawn, ["key_1", "key_2"]).select("row", text.alias("mixed"))
    new = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return mixed.select(*[(new[c] if c in new else F.col("row").getField(c)).alias(c) for c in docs.columns])


def _cut_out(text: Column, pieces: Column) -> Column:
    """The words of ``pieces``, each with the white space before it."""
    words = F.regexp_extract_all(text, F.lit(f"([{SPACES}]*{WORD}(?:[{SPACES}]+\\z)?)"), F.lit(1))
    # as an item of a list the words are split once, not once a piece
    return F.transform(F.array(words), lambda split: F.array_join(F.flatten(F.transform(
        pieces, lambda p: F.slice(split, (p["first"] + 1).cast("int"), p["words"].cast("int")))), ""))[0]


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its source's target and how many of its words the mix takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", word_count(F.col("text")).alias("n_words"))
    placed, drawn = mix_blocks(docs, F.col("n_words"))
    taken = drawn.groupBy("place", "start").agg(F.sum("words").alias("taken"))
    placed = placed.select("row.doc_id", "size", "source_size", "target", "place", "start")
    # documents without words share their start with another, which must not lend them its words
    return placed.join(taken, ["place", "start"], "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))
