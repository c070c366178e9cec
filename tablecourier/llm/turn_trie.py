"""Group conversations by the turns they begin with.

Every distinct beginning is a node of one tree. Turns are numbered by a dictionary, so a
conversation is a short list of numbers. Sorted ranges of these lists are the shards: each
builds a ternary search tree, middle list first, so that the branches stay balanced.
Only the beginnings of a shard's first and last list can also stand in other shards; these
few nodes are merged afterwards.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecourier import session

SHARD_TURNS = 250_000
NO_END = hashlib.sha256().hexdigest()
MEMBERS = "turns array<long>, sizes array<int>, n_convs long, conv_id long, ends_sha256 string"
NODES = ("shard int, node long, parent long, edge boolean, turn long, size long, depth long, conv_id long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


class TurnTree:
    """A ternary search tree: a node has its turn, siblings with lower and higher turns, and what may follow."""

    def __init__(self) -> None:
        self.turn, self.size, self.parent, self.depth = (array("q", [v]) for v in (-1, 0, -1, 0))
        self.lower, self.higher, self.first = (array("q", [0]) for _ in range(3))
        self.n_convs, self.conv_id = array("q", [0]), array("q", [1 << 62])
        self.ends: dict[int, str] = {}

    def find(self, parent: int, turn: int, size: int) -> int:
        """The node that continues ``parent`` with ``turn``; a new one if there is none."""
        at, branch, last = self.first[parent], self.first, parent
        while at and self.turn[at] != turn:
            branch, last = (self.lower if turn < self.turn[at] else self.higher), at
            at = branch[at]
        if not at:
            at = branch[last] = len(self.turn)
            for column, value in ((self.turn, turn), (self.size, size), (self.parent, parent),
                                  (self.depth, self.depth[parent] + 1), (self.lower, 0), (self.higher, 0),
                                  (self.first, 0), (self.n_convs, 0), (self.conv_id, 1 << 62)):
                column.append(value)
        return at

    def count(self, node: int, n_convs: int, conv_id: int) -> None:
        self.n_convs[node] += n_convs
        self.conv_id[node] = min(self.conv_id[node], conv_id)

    def insert(self, turns: list[int], sizes: list[int], n_convs: int, conv_id: int, ends: str) -> None:
        node = 0
        self.count(node, n_convs, conv_id)
        for turn, size in zip(turns, sizes):
            node = self.find(node, turn, size)
            self.count(node, n_convs, conv_id)
        self.ends[node] = ends

    def path(self, turns: list[int]) -> set[int]:
        """The nodes of all beginnings of ``turns``."""
        found = [0]
        for turn in turns:
            found.append(self.find(found[-1], turn, 0))
        return set(found)

    def summarise(self, open_nodes: set[int], children=None, leaves=None, saved=None) -> tuple[array, array, array]:
        """Children, leaves and saved code points below each node.

        Children stand behind their parents, so one pass from the end adds everything up.
        What lies at or below an open node is not added to its parent, nor is it a leaf yet.
        """
        zeros = [0] * len(self.turn)
        children, leaves, saved = (array("q", v or zeros) for v in (children, leaves, saved))
        for node in range(len(self.turn) - 1, -1, -1):
            if node in open_nodes:
                continue
            leaves[node] = leaves[node] or 1
            saved[node] += (self.n_convs[node] - 1) * self.size[node]
            parent = self.parent[node]
            if parent >= 0:
                children[parent] += 1
                leaves[parent] += leaves[node]
                saved[parent] += saved[node]
        return children, leaves, saved


def _median_order(n: int) -> Iterator[int]:
    """The middle of a range first, then the middles of both halves."""
    waiting = [(0, n)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


def _schema(fields: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
             "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in fields.split(", "))])


def _emit(tree: TurnTree, shard: int, edges: set[int], totals: tuple[array, array, array]) -> Iterator[pa.RecordBatch]:
    """Rows of all nodes; the parent of an edge node's child is named later."""
    children, leaves, saved = totals
    for start in range(0, len(tree.turn), 50_000):
        nodes = range(start, min(start + 50_000, len(tree.turn)))
        parents = [tree.parent[i] for i in nodes]
        named = [None if p < 0 or p in edges else tree.conv_id[p] for p in parents]
        part = slice(nodes.start, nodes.stop)
        columns = [[shard] * len(nodes), list(nodes), parents, [i in edges for i in nodes], tree.turn[part], tree.size[part],
                   tree.depth[part], tree.conv_id[part], named, tree.n_convs[part], children[part], leaves[part],
                   saved[part], [tree.ends.get(i) for i in nodes]]
        schema = _schema(NODES)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def number_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, its turns as numbers and the code points of each; turns are equal in role and text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    rows = session.materialize(turns.where("conv_id is not null").select(
        "conv_id", "turn", key.alias("key"), F.length(text).alias("size")), "turn-keys")
    numbers = session.materialize(rows.select("key").distinct().withColumn("number", F.monotonically_increasing_id()),
                                  "turn-numbers")
    lists = rows.join(numbers, "key").groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"), "key", "number", "size"))).alias("all"))
    lists = lists.select("conv_id", F.col("all.number").alias("turns"), F.col("all.size").alias("sizes"))
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(lists, "conv_id", "left_anti")
    return lists.union(silent.select("conv_id", F.array().cast("array<long>"), F.array().cast("array<int>")))


def count_members(lists: DataFrame) -> DataFrame:
    """One row per distinct list of turns: how many conversations have it, the least, and a hash of all their ids.

    The ids pass in order, so a list that very many conversations share needs no memory.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out, schema = None, [], _schema(MEMBERS)
        for batch in batches:
            for turns, sizes, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or turns != current[0]:
                    if current:
                        out.append((*current[:4], current[4].hexdigest()))
                    current = [turns, sizes, 0, conv_id, hashlib.sha256()]
                current[4].update(f",{conv_id}".encode()[current[2] == 0:])
                current[2] += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if current:
            out = [(*current[:4], current[4].hexdigest())]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return lists.repartition("turns").sortWithinPartitions("turns", "conv_id").select("turns", "sizes", "conv_id").mapInArrow(
        count, MEMBERS)


def build_trees(members: DataFrame, shards: int) -> DataFrame:
    """The nodes of every shard; ``edge`` marks those that other shards may have too."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = sorted((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), key=lambda r: r[0])
        if rows:
            tree = TurnTree()
            for i in _median_order(len(rows)):
                tree.insert(*rows[i])
            edges = tree.path(rows[0][0]) | tree.path(rows[-1][0])
            yield from _emit(tree, TaskContext.get().partitionId(), edges, tree.summarise(edges))

    return members.repartitionByRange(shards, "turns").mapInArrow(build, NODES)


def merge_edges(edges: DataFrame) -> DataFrame:
    """The edge nodes of all shards as one tree, each row with the ``shard`` and ``node`` it comes from."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, place, sums, origin = TurnTree(), {}, ([0], [0], [0]), []
        for batch in batches:
            for row in batch.to_pylist():
                node = 0
                if row["depth"]:
                    node = tree.find(place[row["shard"], row["parent"]], row["turn"], row["size"])
                place[row["shard"], row["node"]] = node
                origin.append((row["shard"], row["node"], node))
                tree.count(node, row["n_convs"], row["conv_id"])
                if row["ends_sha256"]:
                    tree.ends[node] = row["ends_sha256"]
                for total, name in zip(sums, ("n_children", "n_leaves", "saved_tokens")):
                    total.extend([0] * (node + 1 - len(total)))
                    total[node] += row[name]
        if not origin:
            return
        rows = pa.Table.from_batches(list(_emit(tree, 0, set(), tree.summarise(set(), *sums)))).combine_chunks()
        rows = rows.take(pa.array([node for *_, node in origin], pa.int64()))
        rows = rows.set_column(0, "shard", pa.array([s for s, *_ in origin], pa.int32()))
        merged = rows.column("node")
        rows = rows.set_column(1, "node", pa.array([n for _, n, _ in origin], pa.int64())).set_column(2, "parent", merged)
        yield from rows.to_batches()

    return edges.repartition(1).sortWithinPartitions("shard", "node").mapInArrow(merge, NODES)


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` names all
    ``conv_id``, also those without a turn. Turns stand in the order of ``turn``, null first;
    ties stand in the order of a hash of role and text. Null role and text count as empty.
    Rows without ``conv_id`` are left out. Without conversations the result is empty.

    ``conv_id`` is the least member, a conversation that begins so; ``ends_sha256`` hashes
    the ids of those that also end there. ``saved_tokens`` counts the code points that need
    not be read again when all members share the turn, summed over the node and all below it.
    """
    session.ship_package(turns.sparkSession)
    members = session.materialize(count_members(number_turns(turns, conversations)), "turn-lists")
    total = members.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    nodes = session.materialize(build_trees(members, 1 + total // SHARD_TURNS), "turn-trees")
    merged = session.materialize(merge_edges(nodes.where("edge")), "merged-edges")
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
              F.coalesce("ends_sha256", F.lit(NO_END)).alias("ends_sha256")]
    inner = nodes.where("not edge")
    above = merged.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("edge_conv_id"))
    below = inner.where("parent_conv_id is null").join(above, ["shard", "parent"]).withColumn("parent_conv_id", F.col("edge_conv_id"))
    once = merged.dropDuplicates(["parent"])  # here the number of the merged node
    return inner.where("parent_conv_id is not null").select(*result).union(below.select(*result)).union(once.select(*result))
