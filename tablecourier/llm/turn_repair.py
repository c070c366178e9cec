"""Repair conversations with the fewest, cheapest edits.

A sound conversation has an optional system turn, then user and assistant in turns. For
every role that may come last, a table keeps the cheapest edits so far. These edit
sequences share their beginnings as linked nodes. Each node knows its ancestors at
distances of powers of two and a rolling hash of its whole sequence, so two sequences of
equal cost are compared by searching for the end of their common beginning.

Faults are found on short descriptions of the turns. Conversations are solved in blocks,
each for every role that may precede it, and a second table of the same kind joins the
blocks. So the edits of a very long conversation come from many tasks, and texts move once.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cmp_to_key, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.llm.words import slices

BLOCK = 4096
BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
# the role initials that may follow nothing, a system, a user and an assistant turn, and where each leads
FOLLOW = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WANTED = "uuau"
CLOSING = ("", INSERT * 2, INSERT, "")
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3
ROLES = {"u": "user", "a": "assistant"}
MODULUS, BASE = (1 << 61) - 1, 1_000_003


class Sequences:
    """Sequences of symbols that share their beginnings; node 0 is the empty one.

    Equal sequences are one node: a node is looked up by its hash, and what is found must
    have the same parent and symbol, otherwise the hash moves on to a free value.
    """

    def __init__(self) -> None:
        self.ancestors: list[list[int]] = [[]]
        self.symbols, self.depths, self.hashes, self.nodes = [-1], [0], [0], {0: 0}

    def extend(self, node: int, symbols: Iterable[int]) -> int:
        for symbol in symbols:
            name = (self.hashes[node] * BASE + symbol + 1) % MODULUS
            while (known := self.nodes.get(name)) is not None:
                if known and self.ancestors[known][0] == node and self.symbols[known] == symbol:
                    break
                name = (name + 1) % MODULUS
            if known is None:
                jumps, known = [node], len(self.symbols)
                while len(self.ancestors[jumps[-1]]) >= len(jumps):
                    jumps.append(self.ancestors[jumps[-1]][len(jumps) - 1])
                self.ancestors.append(jumps)
                self.symbols.append(symbol)
                self.depths.append(self.depths[node] + 1)
                self.hashes.append(name)
                self.nodes[name] = known
            node = known
        return node

    def compare(self, a: int, b: int) -> int:
        """Below zero if ``a`` comes first, above if ``b`` does, zero if they are equal."""
        if a == b:
            return 0
        longer = self.depths[a] - self.depths[b]
        while self.depths[a] != self.depths[b]:
            gap = abs(self.depths[a] - self.depths[b]).bit_length() - 1
            a, b = (self.ancestors[a][gap], b) if self.depths[a] > self.depths[b] else (a, self.ancestors[b][gap])
        if a == b:
            return longer
        for step in reversed(range(len(self.ancestors[a]))):
            if step < len(self.ancestors[a]):
                up, over = self.ancestors[a][step], self.ancestors[b][step]
                if self.hashes[up] != self.hashes[over]:
                    a, b = up, over
        return self.symbols[a] - self.symbols[b]

    def read(self, node: int) -> list[int]:
        out = []
        while node:
            out.append(self.symbols[node])
            node = self.ancestors[node][0]
        return out[::-1]


@lru_cache(maxsize=None)
def moves(turn: str, state: int) -> list[tuple[bytes, int, int]]:
    """Edits of one turn after ``state``: their initials, their cost and the state they lead to.

    ``turn`` is the role's initial (x: no known role), upper-case if the text is truncated,
    or - for a turn that must go. One turn may be inserted before it.
    """
    out = [(DELETE, COSTS[DELETE], state)]
    extra = TRUNCATED if turn.isupper() else 0
    before = FOLLOW[state][WANTED[state]]
    for edits, cost, at in ("", 0, state), (INSERT, COSTS[INSERT], before):
        if turn == "-":
            continue
        if turn.lower() in FOLLOW[at]:
            out.append((edits + KEEP, cost + extra, FOLLOW[at][turn.lower()]))
        out.append((edits + REROLE, cost + extra + COSTS[REROLE], FOLLOW[at][WANTED[at]]))
    return [(edits.encode(), cost, to) for edits, cost, to in out]


def cheapest(steps: Iterable, options, start: int, known: Sequences) -> dict[int, tuple[int, int]]:
    """For each state the cheapest way to it from ``start``: cost and sequence, the first of equal cost."""
    best = {start: (0, 0)}
    for step in steps:
        now: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            for symbols, extra, to in options(step, state):
                held = now.get(to)
                if held is None or cost + extra <= held[0]:
                    new = known.extend(node, symbols)
                    if held is None or cost + extra < held[0] or known.compare(new, held[1]) < 0:
                        now[to] = cost + extra, new
        best = now
    return best


def solve_block(turns: str, starts: Iterable[int]) -> list[dict]:
    """The cheapest edits of a block from and to every state; ``rank`` orders their initials."""
    known = Sequences()
    found = [(start, end, *way) for start in starts for end, way in cheapest(turns, moves, start, known).items()]
    ordered = sorted({node for *_, node in found}, key=cmp_to_key(known.compare))
    ranks = {node: rank for rank, node in enumerate(ordered)}
    return [{"start": start, "end": end, "cost": cost, "rank": ranks[node], "edits": bytes(known.read(node)).decode()}
            for start, end, cost, node in found]


def join_blocks(blocks: list[list[dict]]) -> tuple[int, list[tuple[int, int]]]:
    """Total cost, and the state before and after each block on the cheapest way through all."""
    known = Sequences()

    def options(ways: list[dict], state: int):
        return [((w["rank"],), w["cost"], w["end"]) for w in ways if w["start"] == state]

    ends = cheapest(blocks, options, 0, known)
    ranked = [(cost + COSTS[INSERT] * len(CLOSING[end]), node) for end, (cost, node) in ends.items()]
    cost, node = min(ranked, key=cmp_to_key(lambda a, b: a[0] - b[0] or known.compare(a[1], b[1])))
    state, path = 0, []
    for ways, rank in zip(blocks, known.read(node)):
        end = next(w["end"] for w in ways if w["start"] == state and w["rank"] == rank)
        path.append((state, end))
        state = end
    return cost, path


def describe_turns(turns: DataFrame) -> DataFrame:
    """Short descriptions of the turns in blocks: a letter for each (see ``moves``), and counts of their faults."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    short = turns.where("conv_id is not null").select(
        "conv_id", "turn", "role", _digest().alias("digest"), F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"),
        (text == "").alias("blank"), (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("open"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "digest")
    short = short.select(
        "*", F.row_number().over(order).alias("place"),
        F.concat(F.lag("initial").over(order), "initial").alias("pair"),
        F.coalesce(~F.lag("turn").over(order).eqNullSafe(F.col("turn")), F.lit(True)).alias("new_turn"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "blank").when(seen, "duplicate").when(F.col("open"), "truncated")
    short = short.withColumn("fault", fault)
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).when(F.col("fault").isNotNull(), "-").otherwise(letter)
    letters = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    return short.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(
        F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("turns"),
        F.min(F.struct("place", "turn", "role", "digest")).alias("first"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.count_if(F.col("new_turn") & F.col("turn").isNotNull()).alias("distinct_turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high"))


def _digest():
    return F.sha2(F.coalesce("text", F.lit("")), 256)


WAYS = "array<struct<start:int,end:int,cost:long,rank:int,edits:string>>"


def choose_edits(blocks: DataFrame) -> DataFrame:
    """For each block of ``describe_turns`` the initials of its ``edits``, and the ``cost`` of the whole conversation."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ways = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()),
                                   ("rank", pa.int32()), ("edits", pa.string())]))
        for batch in slices(batches, "turns", 1 << 18):
            solved = [solve_block(turns, range(4) if block else (0,))
                      for block, turns in zip(batch["block"].to_pylist(), batch["turns"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["block"], pa.array(solved, ways)],
                                             ["conv_id", "block", "ways"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = [join_blocks([b["ways"] for b in blocks]) for blocks in batch["blocks"].to_pylist()]
            paths = [[{"block": i, "start": s, "end": e} for i, (s, e) in enumerate(path)] for _, path in joined]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([cost for cost, _ in joined], pa.int64()), pa.array(paths, pa.list_(pa.struct(
                    [("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])))], ["conv_id", "cost", "path"])

    solved = session.materialize(blocks.select("conv_id", "block", "turns").repartition("conv_id", "block").mapInArrow(
        solve, f"conv_id long, block long, ways {WAYS}"), "block-edits")
    light = F.transform("ways", lambda w: F.struct(w["start"], w["end"], w["cost"], w["rank"]).cast(
        "struct<start:int,end:int,cost:long,rank:int>"))
    paths = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", light.alias("ways")))).alias("blocks"))
    paths = paths.mapInArrow(choose, "conv_id long, cost long, path array<struct<block:long,start:int,end:int>>")
    path = paths.select("conv_id", "cost", F.size("path").alias("blocks"), F.explode("path").alias("at")).select(
        "conv_id", "cost", "blocks", "at.*")
    way = F.filter("ways", lambda w: (w["start"] == F.col("from")) & (w["end"] == F.col("to")))[0]["edits"]
    closing = F.when(F.col("block") == F.col("blocks") - 1, F.array(*map(F.lit, CLOSING))[F.col("to")]).otherwise("")
    return path.withColumnsRenamed({"start": "from", "end": "to"}).join(solved, ["conv_id", "block"]).select(
        "conv_id", "block", "cost", F.concat(way, closing).alias("edits"))


REPAIRED = "conv_id long, edit string, role string, text string"


def apply_edits(turns: DataFrame, blocks: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per edit: its initial, and the role and text that the repaired turn has (null if deleted).

    The rows of a conversation stand together and in order within a partition.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, waiting, state = None, deque(), 0
        out: list[tuple] = []

        def insert_turns() -> None:
            nonlocal state
            while waiting and waiting[0] == INSERT:
                out.append((conversation, waiting.popleft(), ROLES[WANTED[state]], ""))
                state = FOLLOW[state][WANTED[state]]

        for batch in slices(batches):
            for conv_id, planned, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "edits", "role", "text"))):
                if conv_id != conversation:
                    insert_turns()
                    conversation, waiting, state = conv_id, deque(), 0
                if planned is not None:
                    waiting.extend(planned)
                    continue
                insert_turns()
                edit = waiting.popleft()
                if edit == DELETE:
                    out.append((conv_id, edit, None, None))
                    continue
                initial = WANTED[state] if edit == REROLE else role[:1]
                out.append((conv_id, edit, ROLES[initial] if edit == REROLE else role, text or ""))
                state = FOLLOW[state][initial]
            yield _rows(out)
            out.clear()
        insert_turns()
        yield _rows(out)

    plan = edits.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "first.turn", "first.role", "first.digest", "block", "edits", F.lit(None).cast("string").alias("text"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", _digest().alias("digest"),
                        F.lit(None).cast("long").alias("block"), F.lit(None).cast("string").alias("edits"), "text")
    together = plan.union(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "digest", F.col("block").asc_nulls_last())
    return together.select("conv_id", "edits", "role", "text").mapInArrow(repair, REPAIRED)


def _rows(out: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*out)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])],
                                      ["conv_id", "edit", "role", "text"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``; see ``apply_edits``.

    Turns stand in the order of ``turn``, null first, then of role and text digest. A turn
    is blank, else a duplicate of an earlier role and text, else truncated if it does not
    end in ``.``, ``!`` or ``?``. Blank and duplicate turns are deleted. Null text counts as
    empty; a null or unknown role is replaced or its turn deleted. Rows without ``conv_id``
    belong to no conversation and are left out. Of equally cheap repairs the one whose
    initials come first is taken. An empty table gives an empty result.
    """
    session.ship_package(turns.sparkSession)
    blocks = session.materialize(describe_turns(turns), "turn-blocks")
    return apply_edits(turns, blocks, choose_edits(blocks))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per repaired conversation: its faults, the cost and initials of its edits, and a hash of the result.

    ``repaired_sha256`` is that of the lines ``role:text``. It is taken from the stream of
    repaired turns, so no conversation is held as a whole. For the rest see
    ``repair_conversations``.
    """
    session.ship_package(turns.sparkSession)
    blocks = session.materialize(describe_turns(turns), "turn-blocks")
    edits = session.materialize(choose_edits(blocks), "chosen-edits")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, hashed, lines, audit = None, hashlib.sha256(), 0, []

        def done() -> pa.RecordBatch:
            rows = [conversation], ["".join(audit)], [hashed.hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.string()),
                                               pa.array(rows[2], pa.string())], ["conv_id", "audit", "repaired_sha256"])

        ready: list[pa.RecordBatch] = []
        for batch in batches:
            for conv_id, edit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != conversation:
                    if conversation is not None:
                        ready.append(done())
                    conversation, hashed, lines, audit = conv_id, hashlib.sha256(), 0, []
                audit.append(edit)
                if edit != DELETE:
                    hashed.update(("\n" * (lines > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                    lines += 1
            if ready:
                yield pa.Table.from_batches(ready).combine_chunks().to_batches()[0]
                ready.clear()
        if conversation is not None:
            yield done()

    hashes = apply_edits(turns, blocks, edits).mapInArrow(digest, "conv_id long, audit string, repaired_sha256 string")
    faults = blocks.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("distinct_turns"), F.lit(0)).alias("gaps"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")))
    costs = edits.where("block = 0").select("conv_id", "cost")
    return faults.join(costs, "conv_id").join(hashes, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
