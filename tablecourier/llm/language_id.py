"""Language identification with a Kneser-Ney character model per language.

Models predict each letter of a word from up to four before it. They come from counts
over all labelled documents, added up by Spark, and lie in sorted arrays of packed
character codes. A text gets the language with the lowest cross-entropy per character,
and is rejected where even that is far above what known texts of the language show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.llm.words import SLICE_BYTES, slices, split_words, sum_by_text

ORDER, BITS = 5, 12
EDGE, OTHER, FIRST_BLOCK = 1, 2, 3584
UNKNOWN, TEXT = "und", "__text"


def _code(point: int) -> int:
    """Letters have codes of their own up to U+0DFF; later ones share 512 codes, those of one small script none."""
    if not chr(point).isalpha():
        return OTHER
    return point if point < FIRST_BLOCK else FIRST_BLOCK + point % 512


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each character of each word, and the word's end, with up to four characters before it.

    Returns the packed grams, the word of each, and the number of letters of each word.
    Words begin and end with ``EDGE``; no gram reaches back beyond the edge of its word.
    """
    text = "\n" + "\n".join(words).lower() + "\n"
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    known, at = np.unique(points, return_inverse=True)
    codes = np.array([EDGE if p == 10 else _code(int(p)) for p in known], np.int64)[at]
    edges, grams = np.cumsum(codes == EDGE), codes.copy()
    for back in range(1, ORDER):
        same = edges[back - 1 : -1] == edges[:-back]
        grams[back:] |= np.where(same, codes[:-back], 0) << (BITS * back)
    word, codes, grams = edges[:-1] - 1, codes[1:], grams[1:]
    letters = np.bincount(word[codes > OTHER], minlength=len(words))
    real = grams != (EDGE << BITS | EDGE)  # the end of an empty word
    return grams[real], word[real], letters


@dataclass
class CharacterModel:
    """Interpolated Kneser-Ney: per order, sorted grams with their share and sorted contexts with theirs."""

    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    @classmethod
    def from_shares(cls, order: np.ndarray, grams: np.ndarray, shares: np.ndarray) -> CharacterModel:
        """What the stored grams of a context leave of its probability goes to the next lower order."""
        model = cls()
        for k in range(1, ORDER + 1):
            keys, own = grams[order == k], shares[order == k]
            by = np.argsort(keys)
            keys, own = keys[by], own[by]
            context, at = np.unique(keys >> BITS, return_inverse=True)
            model.grams.append((keys, own))
            model.contexts.append((context, np.maximum(1 - np.bincount(at, own, len(context)), 1e-9)))
        return model

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        p = np.full(len(grams), 1 / (1 << BITS))
        for k, (table, contexts) in enumerate(zip(self.grams, self.contexts)):
            reaches = grams >> (BITS * k) != 0
            key = grams & ((1 << BITS * (k + 1)) - 1)
            rest = _find(contexts, key >> BITS, np.nan)
            use = reaches & ~np.isnan(rest)
            p[use] = _find(table, key[use], 0.0) + rest[use] * p[use]
        return np.log(p)


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    own, values = table
    if not len(own):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
    return np.where(own[at] == keys, values[at], missing)


@dataclass
class LanguageModels:
    languages: list[str]
    models: list[CharacterModel]
    #: Per language: usual cross-entropy per character, and its spread over one character.
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy per character by language, characters and letters of each text."""
        offsets, codes, words = split_words(texts)
        grams, word, letters = word_grams(words)
        distinct, at = np.unique(grams, return_inverse=True)
        sizes = np.bincount(word, minlength=len(words))
        n = sum_by_text(sizes[codes], offsets)
        loss = np.stack([-sum_by_text(np.bincount(word, m.log_probability(distinct)[at], len(words))[codes], offsets)
                         for m in self.models], axis=1)
        return loss / np.maximum(n, 1)[:, None], n, sum_by_text(letters[codes], offsets)

    def predict(self, texts: pa.Array, slack: float, strictness: float) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence and rejection of each text."""
        loss, n, letters = self.describe(texts)
        best = loss.argmin(1)
        least = loss[np.arange(len(best)), best]
        score = 1 / np.exp(np.maximum(-(loss - least[:, None]) * n[:, None], -700)).sum(1)
        limit = self.usual[best] + slack + strictness * self.spread[best] / np.sqrt(np.maximum(n, 1))
        blank = letters == 0
        return ([UNKNOWN if b else self.languages[i] for i, b in zip(best, blank)], np.where(blank, 0.0, score),
                blank | (least > limit))


def count_grams(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add up packed grams by ``lang`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=slice_bytes):
            offsets, codes, words = split_words(batch["text"])
            langs = batch["lang"].dictionary_encode()
            lang = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
            grams, word, _ = word_grams(words)
            distinct, at = np.unique(grams, return_inverse=True)
            for i, name in enumerate(langs.dictionary.to_pylist()):
                often = np.bincount(codes[lang == i], minlength=len(words))
                n = np.bincount(at, often[word], len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([name] * int((n > 0).sum()), pa.string()),
                                                  pa.array(distinct[n > 0]), pa.array(n[n > 0])], ["lang", "gram", "n"])

    return docs.select("text", "lang").mapInArrow(count, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n"))


def gram_shares(grams: DataFrame) -> DataFrame:
    """The discounted share of each gram in its context, by ``lang`` and ``order``, from counts of all grams.

    Below the highest order a gram counts once for each different character before it;
    grams at the start of a word have none and keep their own counts. Discounts and totals
    cover every gram. Only then those seen less than a thousandth of the square root of
    their language's characters are left out, so tables grow with the corpus, but slower.
    """
    longer, levels = None, []
    for order in range(ORDER, 0, -1):
        own = grams.where((F.shiftright("gram", BITS * (order - 1)) != 0) & (F.shiftright("gram", BITS * order) == 0)
                          ).select("lang", "gram", "n", F.col("n").alias("seen"))
        if longer is not None:
            inner = F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))
            own = own.union(longer.groupBy("lang", inner.alias("gram")).agg(
                F.count("*").alias("n"), F.sum("seen").alias("seen")))
        longer = session.materialize(own, "gram-counts")
        levels.append(longer.withColumn("order", F.lit(order)))
    counts = reduce(DataFrame.union, levels).withColumn("context", F.shiftright("gram", BITS))
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discounts = counts.groupBy("lang", "order").agg(
        F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.75).alias("discount"))
    least = grams.groupBy("lang").agg((F.sqrt(F.sum("n")) / 1000).alias("least"))
    totals = counts.groupBy("lang", "order", "context").agg(F.sum("n").alias("total"))
    return (counts.join(F.broadcast(least), "lang").where("seen >= least").join(totals, ["lang", "order", "context"])
            .join(F.broadcast(discounts), ["lang", "order"])
            .select("lang", "order", "gram", ((F.col("n") - F.col("discount")) / F.col("total")).alias("share")))


def fit_languages(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> LanguageModels:
    """Fit one model per ``lang`` on all texts of ``docs``; rows without text or language are left out.

    The usual cross-entropy and its spread come from all documents of a language; where
    these show no spread, as with a single one, the largest of the other languages holds.
    Tasks work on ``slice_bytes`` of text at once: fewer need less memory and more time.
    """
    session.ship_package(docs.sparkSession)
    docs = docs.where("text is not null and lang is not null")
    grams = session.materialize(count_grams(docs, slice_bytes), "character-grams")
    table = gram_shares(grams).toArrow().to_pandas()
    fitted = {lang: CharacterModel.from_shares(*(t[c].to_numpy() for c in ("order", "gram", "share")))
              for lang, t in table.groupby("lang")}
    models = LanguageModels(list(fitted), list(fitted.values()))
    if not fitted:
        return models

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=slice_bytes):
            loss, n, _ = models.describe(batch["text"])
            own = np.array([models.languages.index(x) if x in fitted else 0 for x in batch["lang"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(loss[np.arange(len(own)), own]), pa.array(n)],
                                             ["lang", "loss", "n"])

    seen = session.materialize(docs.select("text", "lang").mapInArrow(losses, "lang string, loss double, n long")
                               .where("n > 0"), "language-losses")
    usual = seen.groupBy("lang").agg(F.percentile_approx("loss", 0.5).alias("usual"))
    off = (F.col("loss") - F.col("usual")) ** 2 * F.col("n")
    limits = seen.join(F.broadcast(usual), "lang").groupBy("lang").agg(
        F.first("usual").alias("usual"), (F.sqrt(F.percentile_approx(off, 0.5)) / 0.6745).alias("spread")).toPandas()
    limits = limits.set_index("lang").reindex(models.languages)
    models.usual = limits["usual"].fillna(np.inf).to_numpy()
    spread = limits["spread"].where(limits["spread"] > 0)
    models.spread = spread.fillna(spread.max()).fillna(0).to_numpy()
    return models


def identify_language(docs: DataFrame, models: LanguageModels, columns: list[str], slack: float = 1.0,
                      strictness: float = 8.0, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Return ``columns`` of ``docs`` with ``lang_pred``, ``score`` and ``rejected``.

    Only ``text`` decides. Null texts and texts without a letter give ``und``, are
    rejected and score 0; so does every text where no language was learned. A text is
    also rejected where its cross-entropy exceeds the usual one of its language by
    ``slack`` nats and ``strictness`` spreads for its length; it keeps its nearest
    language. Columns named like the three new ones are replaced.
    """
    session.ship_package(docs.sparkSession)
    columns = [c for c in columns if c not in ("lang_pred", "score", "rejected")]
    known = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = known.value
        for batch in slices(batches, TEXT, slice_bytes):
            if models.languages:
                lang, score, rejected = models.predict(batch[TEXT], slack, strictness)
            else:
                lang, score, rejected = [UNKNOWN] * len(batch), np.zeros(len(batch)), np.ones(len(batch), bool)
            yield pa.RecordBatch.from_arrays(
                [*(batch[i] for i in range(len(columns))), pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)],
                [*columns, "lang_pred", "score", "rejected"])

    rows = docs.select(*columns, F.col("text").alias(TEXT))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    return rows.mapInArrow(identify, f"{kinds}, lang_pred string, score double, rejected boolean")


def keep_known_languages(docs: DataFrame, slice_bytes: int = SLICE_BYTES // 4) -> DataFrame:
    """Drop texts in no language that ``lang`` teaches, with the columns of ``docs``.

    Where no text has a language, nothing can be told apart, and all of them stay.
    """
    models = fit_languages(docs, slice_bytes)
    if not models.languages:
        return docs
    return identify_language(docs, models, docs.columns, slice_bytes=slice_bytes).where("not rejected").select(*docs.columns)


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    models = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, models, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
