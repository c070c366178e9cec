"""Conversation operators and fingerprints against brute force on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

import pytest
import xxhash

from tablecourier.llm import simhash, turn_repair, turn_trie

TURNS = "conv_id long, turn long, role string, text string, cost string"


@pytest.fixture(scope="module")
def turns(spark):
    """Chats made up for the test: unknown and null roles, blank, repeated, cut and long texts, null keys, a long chat."""
    rng = random.Random(11)
    rows = []
    for c in range(120):
        for t in range(150 if c == 7 else rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Why?\n", "cut off", "", " \t", None, f"Number {rng.randrange(9)}.", "long " * 2000])
            rows.append((c, rng.choice([t, t, t, None]), role, text, "other"))
    return spark.createDataFrame(rows + [(None, 0, "user", "Hi.", "")] + rows[:5], TURNS).persist()


def repairs(letters):
    """All repairs of a short chat by trying every edit of every turn: least cost, then least initials."""
    best = None
    for edits in itertools.product(["K", "R", "D", "IK", "IR", "IIK", "ID"], repeat=len(letters)):
        for closing in ("", "I", "II"):
            last, cost = "", 0
            for letter, edit in zip([*letters, ""], [*edits, closing]):
                for e in edit:
                    if e == "D":
                        cost += 4
                        continue
                    wanted = "a" if last == "u" else "u"
                    new = letter.lower() if e == "K" else wanted
                    if letter == "-" and e != "I" or new not in {"": ("s", "u"), "s": "u", "u": "a", "a": "u"}[last]:
                        break
                    cost += 3 * (e != "K") + 3 * (e != "I" and letter.isupper())
                    last = new
                else:
                    continue
                break
            else:
                if last in ("", "a"):
                    best = min(best or (999, ""), (cost, "".join(edits) + closing))
    return best


@pytest.mark.parametrize("block", [1, 2, 9])
def test_edits_are_cheapest_and_first(block):
    rng = random.Random(block)
    for _ in range(60):
        letters = "".join(rng.choice("suaxSUAX-ua") for _ in range(rng.randrange(1, 5)))
        solved = [turn_repair.solve_block(letters[i : i + block], range(4) if i else (0,)) for i in range(0, len(letters), block)]
        cost, path = turn_repair.join_blocks(solved)
        audit = "".join(next(w["edits"] for w in ways if (w["start"], w["end"]) == way) for ways, way in zip(solved, path))
        assert (cost, audit + turn_repair.CLOSING[path[-1][1]]) == repairs(letters), letters


def test_sequences_survive_equal_hashes(monkeypatch):
    monkeypatch.setattr(turn_repair, "MODULUS", 7919)
    monkeypatch.setattr(turn_repair, "BASE", 1)  # all orders of the same symbols collide
    known, texts = turn_repair.Sequences(), ["".join(t) for t in itertools.product("DKR", repeat=5)]
    nodes = {t: known.extend(0, t.encode()) for t in texts}
    assert [bytes(known.read(n)).decode() for n in nodes.values()] == texts
    assert all((known.compare(nodes[a], nodes[b]) < 0) == (a < b) for a, b in itertools.product(texts[::7], texts))


def test_blocks_do_not_change_repairs(turns, monkeypatch):
    whole = sorted(map(tuple, turn_repair.repair_report(turns).collect()))
    monkeypatch.setattr(turn_repair, "BLOCK", 3)
    assert sorted(map(tuple, turn_repair.repair_report(turns).collect())) == whole
    assert len(whole) == 120
    repaired = defaultdict(list)
    for r in turn_repair.repair_conversations(turns).collect():
        repaired[r.conv_id].append(r)
    for conv_id, *_, audit, digest in whole:
        kept = [r for r in repaired[conv_id] if r.edit != "D"]
        assert "".join(r.edit for r in repaired[conv_id]) == audit
        assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in kept).encode()).hexdigest() == digest
        initials = "".join(r.role[0] for r in kept).removeprefix("s")
        assert initials == "ua" * (len(initials) // 2)
    assert turn_repair.repair_report(turns.limit(0)).isEmpty()


@pytest.mark.parametrize("shard", [20, 250_000])
def test_prefix_tree(spark, turns, monkeypatch, shard):
    monkeypatch.setattr(turn_trie, "SHARD_TURNS", shard)
    rng = random.Random(3)
    chats = {c: [rng.choice(["Hi.", "Hello.", ""]) for _ in range(rng.choice([0, 1, 3, 6, 40]))] for c in range(200)}
    rows = [(c, t, "user", text or None, "x") for c, own in chats.items() for t, text in enumerate(own)]
    ids = spark.createDataFrame([(c,) for c in [*chats, None, 5]], "conv_id long")
    nodes = defaultdict(list)
    for c, own in chats.items():
        for d in range(len(own) + 1):
            nodes[tuple(own[:d])].append(c)
    want = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        inner = {n[:-1] for n in nodes if n}
        ends = ",".join(str(c) for c in members if len(chats[c]) == len(node))
        want.append((min(members), len(node), min(nodes[node[:-1]]) if node else -1, len(members),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
                     sum((len(nodes[n]) - 1) * len(n[-1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    got = turn_trie.prefix_tree(spark.createDataFrame(rows, TURNS), ids).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == sorted(want)
    assert turn_trie.prefix_tree(turns.limit(0), ids.limit(0)).isEmpty()


def bits_by_hand(text, words=3):
    own = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    shingles = [b" ".join(own[i : i + words]) for i in range(max(len(own) - words + 1, 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_near_fingerprints(spark, radius):
    rng = random.Random(13)
    base = [[rng.choice("abcdefghij") * rng.randrange(1, 4) for _ in range(300)] for _ in range(12)]
    texts = [" ".join(t) for t in base] + [None, "", " \n", "One", "one two", "É É é", "x " * 70_000]
    for t in base * 8:
        copy = list(t)
        copy[rng.randrange(300)] = "Changed"
        texts.append("\n".join(copy))
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(None, texts[0], "mine"), (0, texts[0], "mine")]
    prints = {i: bits_by_hand(t) for i, t, _ in rows if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for i, j in itertools.combinations(prints, 2):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                group[i] = group[j] = min(group[i], group[j])
    found = simhash.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string, bits string"), radius=radius).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found if r.doc_id is not None} == {
        (i, f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(found) == len(rows) and next(r for r in found if r.doc_id is None).component_id == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_lone_fingerprints_are_left_out_early(spark, radius):
    rng = random.Random(7)
    alone = [rng.getrandbits(64) for _ in range(500)]
    near = [(x, x ^ sum(1 << b for b in rng.sample(range(64), radius))) for x in (rng.getrandbits(64) for _ in range(50))]
    near = {x for pair in near for x in pair} if radius else set()
    rows = [(x - (1 << 64) if x >> 63 else x,) for x in [*alone, *near]]
    kept = {r.bits % (1 << 64) for r in simhash.with_possible_partners(spark.createDataFrame(rows, "bits long"), radius).collect()}
    assert near <= kept and len(kept - near) < 10


def test_near_copies_job(spark, sf0001):
    got = simhash.near_copies_job(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{bits_by_hand(t):016x}" for i, t in texts.items()}
    assert all(r.component_id <= r.doc_id for r in got)
