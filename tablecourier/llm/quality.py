"""Quality rules: fixed limits, then boosted trees over statistics of each document.

The trees are fitted on a bounded sample of labelled documents. Chosen statistics (marks,
repeated lines and words, capitals) can only lower a score as they grow. The fitted trees
lie in flat arrays, one row per tree, so a batch of documents walks all of them at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session

SPACES, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics that the trees see, with the direction in which each may move the score.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "capitals": -1,
            "digits": 0, "marks": -1, "distinct_words": 0, "words_per_line": 0}


def count_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts in ``COUNTS`` and the values in ``FEATURES`` of one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    chars = len(text or "") - (len(data) - len(data.translate(None, SPACES)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeated = 0
    if n > 2:
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        if len(seen) < len(windows):
            covered = 0  # words before this one are counted
            for i, w in enumerate(windows):
                if seen[w] > 1:
                    repeated += i + 3 - max(i, covered)
                    covered = i + 3
    codes = np.bincount(np.frombuffer(data, np.uint8), minlength=128)
    capitals, small, digits = codes[65:91].sum(), codes[97:123].sum(), codes[48:58].sum()
    marks = codes[33:128].sum() - capitals - small - digits
    return ([n, chars, symbols, dup_lines, repeated],
            [np.log1p(n), chars / max(n, 1), symbols / max(chars, 1), dup_lines / max(len(lines), 1), repeated / max(n, 1),
             capitals / max(capitals + small, 1), digits / max(chars, 1), marks / max(chars, 1),
             len(set(words)) / max(n, 1), n / max(len(lines), 1)])


@dataclass
class Trees:
    """Full binary trees of equal depth: node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality of each row."""
        tree, row = np.arange(len(self.leaf))[None, :], np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(self.leaf)), np.int64)
        for _ in range(int(np.log2(self.leaf.shape[1]))):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, node - self.feature.shape[1]].sum(1)))


def fit_trees(x: np.ndarray, good: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Fit by Newton steps on the logistic loss, with splits at quantiles of each feature.

    A feature with direction -1 or 1 only splits where the score falls or rises with it,
    and the children's scores stay on either side of their mean further down.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    codes = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)]
    inner, rate_good = 2**depth - 1, np.clip(good.mean(), 1e-3, 1 - 1e-3)
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                float(np.log(rate_good / (1 - rate_good))))
    value = np.full(len(x), out.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-value))
        slope, bend = good - p, p * (1 - p)
        rows, limits = {0: np.arange(len(x))}, {0: (-np.inf, np.inf)}
        for node in range(inner):
            own, (low, high), best = rows.pop(node), limits[node], (1e-6, 0, np.inf, None)
            total = slope[own].sum(), bend[own].sum() + ridge
            for f, direction in enumerate(directions):
                if len(own) < 20 or not len(cuts[f]):
                    continue
                g = np.cumsum(np.bincount(codes[f][own], slope[own], len(cuts[f]) + 1))[:-1]
                h = np.cumsum(np.bincount(codes[f][own], bend[own], len(cuts[f]) + 1))[:-1]
                left, right = np.clip(g / (h + ridge), low, high), np.clip(
                    (total[0] - g) / (total[1] - h), low, high)
                gain = (g * left - (h + ridge) * left**2 / 2 + (total[0] - g) * right - (total[1] - h) * right**2 / 2
                        - total[0] ** 2 / total[1] / 2)
                gain[(right - left) * direction < 0] = 0
                gain[(h < 1) | (total[1] - ridge - h < 1)] = 0
                if gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = gain[k], f, cuts[f][k], (direction, (left[k] + right[k]) / 2)
            _, out.feature[t, node], out.threshold[t, node], split = best
            above = x[own, out.feature[t, node]] > out.threshold[t, node]
            for child, part in ((2 * node + 1, own[~above]), (2 * node + 2, own[above])):
                rows[child], limits[child] = part, (low, high)
                if split and split[0]:
                    falls = (child % 2 == 1) == (split[0] > 0)
                    limits[child] = (low, split[1]) if falls else (split[1], high)
        for node, own in rows.items():
            step = rate * np.clip(slope[own].sum() / (bend[own].sum() + ridge), *limits[node])
            out.leaf[t, node - inner] = step
            value[own] += step
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> Trees | None:
    """Fit on at most ``fit_rows`` labelled documents, those whose hashed ids come first.

    Returns None where the labels do not show both kinds.
    """
    sample = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [count_statistics(t.as_py())[1] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["quality"].cast(pa.int64()), pa.array(values, pa.list_(pa.float64()))],
                                             ["quality", "x"])

    # the limit above bounds what is sent to all tasks
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInArrow(describe, "quality long, x array<double>").toPandas())
    if rows["quality"].nunique() < 2:
        return None
    rows = rows.assign(key=rows["x"].map(tuple)).sort_values(["key", "quality"])  # one order whatever the partitions
    return fit_trees(np.stack(rows["x"].to_numpy()), (rows["quality"] > 0).to_numpy(float), list(FEATURES.values()))


def judge_quality(docs: DataFrame, trees: Trees | None, least_words: int = 50, most_repeated: int = 50,
                  threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id``, the counts, ``base_failed``, ``score`` and ``kept`` of every document.

    A document fails the fixed limits with under ``least_words`` words or over
    ``most_repeated`` percent of its words in repeated three-word windows. Null text has
    no words. Without trees all that pass the limits are kept, with a null score.
    """
    session.ship_package(docs.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            counts, x = zip(*(count_statistics(t.as_py()) for t in batch["text"]))
            counts = np.array(counts, np.int64)
            failed = (counts[:, 0] < least_words) | (100 * counts[:, 4] > most_repeated * counts[:, 0])
            score = trees.score(np.array(x)) if trees else None
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, counts.T.copy()), pa.array(failed),
                 pa.array(score) if trees else pa.nulls(len(batch), pa.float64()),
                 pa.array(~failed & (score >= threshold if trees else True))],
                ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    kinds = ", ".join(f"{c} long" for c in ["doc_id", *COUNTS])
    return docs.select("doc_id", "text").mapInArrow(judge, f"{kinds}, base_failed boolean, score double, kept boolean")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, with trees fitted on the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    session.ship_package(spark)
    return judge_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
