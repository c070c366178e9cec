"""Text operators against brute force on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from tablecourier.llm import (
    exact_dedup, language_id, mixing, packing, pseudonyms, quality, similar_texts, token_counts,
    web_archive,
)
from tablecourier.llm.text import word_count
from tests.compare import assert_same

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("", "n", "st")]
SCHEMA = "doc_id long, text string, lang string, source string, kept string, size long"


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, copies, repeated and null ids, null, blank and long texts, clashing column names."""
    rng = random.Random(5)
    texts = [[rng.choice(WORDS) for _ in range(rng.choice([1, 3, 40, 200]))] for _ in range(60)]
    near = [t[:-2] + ["changed"] for t in texts if len(t) == 200]
    texts = [" ".join(t) for t in texts + near] + [" ".join(texts[0])] * 5 + ["ab" * 400, None, "", " \n\t ", "é" * 99 + "!"]
    rows = [(i, t, "xx" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "mine", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, texts[4], None, None, None, None)], SCHEMA).persist()


def texts_of(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def test_exact_copies(spark, docs, sf0001):
    assert_same(exact_dedup.exact_copies_job(spark, sf0001), sf0001, exact_dedup.EXACT_COPIES_SQL)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for _, t in texts_of(docs)})


def similar_by_pairs(rows, words, percent):
    sets, parent = {}, {}
    for i, text in rows:
        own = [w.lower() for w in (text or "").encode().split()]
        sets[i] = {tuple(own[k : k + words]) for k in range(len(own) - words + 1)} or ({tuple(own)} if own else set())
        parent[i] = i

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_texts(docs, words, percent):
    known = docs.where("doc_id is not null")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.group_similar(docs, words, percent).collect()}
    assert got.pop(None)[1] is None
    assert got == similar_by_pairs(texts_of(known), words, percent)


def test_large_families_of_edited_texts(spark):
    rng = random.Random(8)
    families = [[rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)] for n in (120, 60)]
    rows = []
    for i in range(260):
        text = list(families[i % 2])
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
            at = rng.randrange(len(text))
            new = [rng.choice(WORDS), f"new{i}"][: rng.choice([0, 1, 1, 2])]  # left out, replaced or put in
            text[at : at + 1] = new
        rows.append((rng.randrange(10**6) if i % 40 else 7, " ".join(text)))  # some share an id
    got = similar_texts.group_similar(spark.createDataFrame(rows[1:], "doc_id long, text string"), 4, 85).collect()
    once = [row for row in rows[1:] if row[0] != 7]
    expected = similar_by_pairs([(-i if d == 7 else d, t) for i, (d, t) in enumerate(rows[1:])], 4, 85)
    joined = {top for d, (_, top) in expected.items() if d < 0}
    joined |= {expected[d][1] for d in expected if d < 0}
    least = min([7] + [d for d, (_, top) in expected.items() if top in joined and d >= 0])
    assert len(got) == len(rows) - 1 and len({top for _, top in expected.values()}) > 20
    components = {r.doc_id: r.component_id for r in got}
    assert components[7] == least
    assert {d: components[d] for d, _ in once} == {
        d: least if expected[d][1] in joined else expected[d][1] for d, _ in once}


def test_long_texts_reach_python_in_small_batches(spark):
    def bounded(batches):
        for batch in batches:
            assert batch.nbytes < 8 << 20, f"{batch.nbytes} bytes at once"
            yield batch

    docs = spark.range(0, 300, numPartitions=1).selectExpr("id as doc_id", "concat(id, repeat(' word', 20000)) as text")
    docs = docs.mapInArrow(bounded, "doc_id long, text string")  # 30 MB of text in one task
    got = similar_texts.group_similar(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, 2, i) for i in range(300)}


def cut_by_position(rows, length=100):
    seen, out = set(), {}
    for i, text in sorted(set(rows)):
        data = (text or "").encode()
        cut = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            part = data[at : at + length]
            cut[at : at + length] |= part in seen
            seen.add(part)
        out[i] = np.frombuffer(data, np.uint8)[~cut].tobytes()
    return out


def test_source_mix(spark, docs):
    placed, drawn = mixing.mix_blocks(docs, word_count(F.col("text")), block_words=32)
    sources = placed.groupBy("place").agg(F.first("target").alias("target"), F.first("source_size").alias("size"))
    taken = {r.place: r.taken for r in drawn.groupBy("place").agg(F.sum("words").alias("taken")).collect()}
    for r in sources.collect():
        assert abs(taken.get(r.place, 0) - r.target) <= 32 and r.target <= 2 * r["size"]
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    _, drawn = mixing.mix_blocks(docs, word_count(F.col("text")))
    words = mixed.agg(F.sum(word_count(F.col("text")))).first()[0]
    assert words == drawn.agg(F.sum("words")).first()[0]
    texts = {}
    for r in docs.where("text is not null").collect():
        texts.setdefault(r.doc_id, []).append(r.text.encode())
    for r in mixed.collect():  # words keep their order
        assert any(all(w in rest for w in r.text.encode().split()) for rest in
                   (iter(t.split()) for t in texts[r.doc_id]))
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixing.mix_documents(docs).collect()), key=str)


def test_token_counts(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    library, merges = Tokenizer.from_file(path), token_counts.WordMerges(definition)
    odd = ["aaaaaaa", "<|endoftext|>It's<|startoftext|>", "İÉé", "漢字 かな", "12.5", "<|endoftext"]
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    assert merges.count_words(odd).tolist() == [count(w) for w in odd]
    got = sorted((r.n_tokens, r.n_bytes) for r in token_counts.count_tokens(docs, definition).collect())
    assert got == sorted((count(t or ""), len((t or "").encode())) for _, t in texts_of(docs))


def test_quality_trees_follow_their_directions(docs):
    rng = np.random.default_rng(1)
    x = rng.random((3000, 2))
    good = (x[:, 0] + 0.3 * rng.random(3000) < 0.6) ^ (rng.random(3000) < 0.05)
    trees = quality.fit_trees(x, good.astype(float), [-1, 0])
    assert ((trees.score(x) > 0.5) == good).mean() > 0.85
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], axis=1)
    assert (np.diff(trees.score(line)) <= 1e-12).all()
    assert quality.count_statistics("a b c a b c\n# x\n# x")[0] == [10, 10, 2, 1, 6]
    assert quality.judge_quality(docs, None).where("kept and n_words < 50").isEmpty()


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    alphabets = {"aa": "abcdeo", "bb": "éfghiu"}
    make = lambda lang: " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(30))
    rows = [(i, make(lang), lang) for i in range(80) for lang in alphabets]
    models = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, make("aa")), (2, make("bb")), (3, None), (4, "12 !"), (5, "")]
    out = language_id.identify_language(spark.createDataFrame(new, "doc_id long, text string"), models, ["doc_id"])
    assert {r.doc_id: (r.lang_pred, r.rejected) for r in out.collect()} == {
        1: ("aa", False), 2: ("bb", False), 3: ("und", True), 4: ("und", True), 5: ("und", True)}


def test_languages_that_share_a_later_script(spark):
    rng = random.Random(4)
    alphabets = {"aa": "กขคงจฉ", "bb": "ชซญดตถ"}
    make = lambda lang: " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(30))
    rows = [(i, make(lang), lang) for i in range(40) for lang in alphabets]
    models = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, make("ab"[i % 2] * 2)) for i in range(10)]
    out = language_id.identify_language(spark.createDataFrame(new, "doc_id long, text string"), models, ["doc_id"])
    assert {r.doc_id: (r.lang_pred, r.rejected) for r in out.collect()} == {i: ("ab"[i % 2] * 2, False) for i, _ in new}


def test_limits_of_a_rare_language(spark):
    rng = random.Random(6)
    make = lambda letters, n: " ".join("".join(rng.choices(letters, k=4)) for _ in range(n))
    rows = [(i, make("ab", 2), "aa") for i in range(20_000)] + [(-i, make("cdefghijklmnop", 20), "bb") for i in (1, 2, 3)]
    models = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    own = models.languages.index("bb")
    loss = models.describe(pa.array([text for _, text, lang in rows if lang == "bb"]))[0][:, own]
    assert models.usual[own] == pytest.approx(np.median(loss)) and models.spread[own] > 0


def test_rare_grams_count_before_they_are_left_out(spark):
    edge, bits = language_id.EDGE, language_id.BITS
    pair = lambda letter: edge << bits | ord(letter)  # a letter at the start of a word
    counts = {"a": 10**9, "b": 10**6, "c": 1, "d": 1, "e": 1, "f": 2}
    rows = [("xx", pair(c), n) for c, n in counts.items()]
    got = language_id.gram_shares(spark.createDataFrame(rows, "lang string, gram long, n long")).where("order = 2").collect()
    discount, total = 3 / (3 + 2 * 1), sum(counts.values())
    assert {r.gram: r.share for r in got} == {pair(c): pytest.approx((counts[c] - discount) / total, rel=1e-15) for c in "ab"}
    model = language_id.CharacterModel.from_shares(*(np.array([r[c] for r in got]) for c in ("order", "gram", "share")))
    assert model.contexts[1][1] == pytest.approx([1 - sum(r.share for r in got)])


def test_web_archive_round_trip(spark):
    pages = [(1, "http://a.example/x", "same\r\n\r\nWARC/1.1\r\n"), (2, None, "same\r\n\r\nWARC/1.1\r\n"), (3, "u v", None),
             (4, "http://b.example", "é")]
    path = web_archive.session.scratch_path(spark, "archive-test")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = web_archive.assemble_captures(web_archive.read_archives(spark, path)).collect()
    got = {int(bytes(r.metadata.payload).split(b":")[1]): r for r in rows}
    for i, _, html in pages:
        data, response = (html or "").encode(), got[i].response
        assert response.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert response.payload_bytes == len(data) and got[i].request.record_type == "request"
        assert response.record_type == ("revisit" if i == 2 else "response")
    assert got[2].response.refers_to == got[1].response.record_id


def test_packing(docs):
    rows = packing.pack_documents(docs, capacity=64).collect()
    assert all(r.n_words <= 64 and len(r.text.encode().split()) == r.n_words for r in rows)
    assert sum(r.n_words for r in rows) == sum(len((t or "").encode().split()) for _, t in texts_of(docs))
    copies = {i for i, t in texts_of(docs) if t == texts_of(docs)[0][1]}
    assert all(sum(p.doc_id in copies for p in r.pieces) <= 1 or r.n_words == 64 for r in rows)


def test_packing_keeps_near_copies_apart(spark, tmp_path):
    rng = random.Random(8)
    make = lambda n: [rng.choice(WORDS) for _ in range(n)]
    first = make(100)
    near = [" ".join([*first[:-1], f"end{i}"]) for i in range(6)]
    texts = near + [" ".join(make(100)) for _ in range(40)]
    rows = [(i if i else None, f"s{i}", t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = packing.sequences_job(spark, str(tmp_path)).collect()
    assert sorted(str(i) for r in found for i in r.doc_ids) == sorted(str(i) for i, *_ in rows)
    assert max(sum(i is None or i < 6 for i in r.doc_ids) for r in found) == 1


def test_pipeline_packs_parts_of_a_document_apart(spark):
    words = [" ".join(WORDS[k:] + WORDS[:k]) for k in range(40)]
    rows = [(k, f"s{k}", t) for k, text in enumerate(words) for t in (text, text[:60])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for r in corpus_pipeline.packed_sequences(spark, docs, "").collect():
        assert len({p.doc_id for p in r.pieces}) == len(r.pieces)


def test_pseudonyms(spark):
    text = "card 4111 1111 1111 1111, 4111111111111112, born 1984-02-29, 10.0.0.1, 10.0.0.999, +1 (555) 123-4567, a@b.example"
    rows = spark.createDataFrame([(1, text), (2, "4111111111111111"), (3, None), (4, "plain")], "doc_id long, text string")
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(rows, "test key").collect()}
    new = out[1].text
    assert out[1].n_values == 5 and "4111111111111112" in new and "10.0.0.999" in new and "a@b" not in new
    assert "".join(new.split(",")[0].split()[1:]) == out[2].text != "4111111111111111"
    assert (out[3].text, out[4].text, out[4].n_values) == (None, "plain", 0)
    sizes = spark.range(21 * 487).select(pseudonyms.permute(F.col("id"), F.lit(21), F.lit(487), "d", "k").alias("x"))
    assert sizes.agg(F.count_distinct("x"), F.min("x"), F.max("x")).first()[:] == (10227, 0, 10226)


def test_pseudonyms_beside_other_numbers(spark):
    # test card numbers and phone numbers made up for the test
    card = "4111 1111 1111 1111"
    around = ["{} 12/27", "{} 123", "pay 2 {}", "2027 {}", "5678 {} 99", "{} 5500 0000 0000 0004", "{} 1st", "+15551234567 {}"]
    phones = ["+44 20 7946 0958", "020 7946 0958", "06 12 34 56 78", "+33 6 12 34 56 78", "+15551234567", "(555) 123-4567",
              "+49 30 1234567", "030 1234567", "612 34 56 78", "0612345678"]
    plain = ["4294967295", "1700000000", "1 234 567", "3.14159", "4111 1111 1111 1112"]
    texts = [a.format(card) for a in around] + [f"call {p} now" for p in phones] + plain
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(rows, "test key").collect()}
    new = [out[i].text for i in range(len(texts))]
    own = new[0][:19]
    assert own != card
    assert new[:5] == [a.format(own) for a in around[:5]] and new[6] == f"{own} 1st"
    assert new[5].startswith(own) and "5500 0000" not in new[5] and new[7].endswith(own) and "5551234567" not in new[7]
    digits = ["".join(c for c in t if c.isdigit()) for t in new[8:18]]
    for phone, text, old in zip(phones, new[8:18], texts[8:18]):
        assert phone not in text and len(text) == len(old), (phone, text)
    assert digits[0][2:] == digits[1][1:] and digits[2][1:] == digits[3][2:] == digits[9][1:] and digits[4][1:] == digits[5]
    assert new[18:] == plain and [out[i].n_values for i in (0, 5, 7, 8, 18)] == [1, 2, 2, 1, 0]


def test_unlabelled_corpus_stays(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert language_id.keep_known_languages(docs).count() == 2


def test_unique_text_stays_beside_a_near_copy_with_its_id(spark):
    text = " ".join(WORDS)
    rows = [(1, text), (2, f"{text} end"), (2, " ".join(reversed(WORDS))), (None, f"{text} stop"), (3, None)]
    kept = similar_texts.keep_one_of_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[4]}


def test_small_sources_come_near_their_target(spark):
    rows = [(i, " ".join("w" for _ in range(n)), s) for i, (n, s) in enumerate([(60, "a"), (40, "a"), (100, "b"), (7, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = {r.source: r.n for r in mixing.mix_documents(docs).groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()}
    sizes = spark.createDataFrame([("a", 100), ("b", 100), (None, 7)], "source string, source_size long")
    for r in mixing.source_targets(sizes).collect():
        assert abs(mixed[r.source] - r.target) <= 1


def test_sketches_find_near_copies():
    rng = random.Random(4)
    sets = [np.array([rng.getrandbits(64) for _ in range(500)], np.uint64) for _ in range(30)]
    near = [np.concatenate([s[25:], np.array([rng.getrandbits(64) for _ in range(25)], np.uint64)]) for s in sets for _ in range(5)]
    found = packing.near_copies([packing.sketch(s) for s in sets + near])
    assert found[30:] == [i for i in found[:30] for _ in range(5)] and len(set(found)) == 30
