"""Count subword tokens by merging all words of a batch at once.

Words stand in one ragged symbol array. In each round every word merges its pair of
lowest rank, at all its places, until no word has a pair left; the symbols that survive
are the tokens. White space ends every word in the vocabularies this reads, so a text
has as many tokens as its words, and each distinct word of a batch is merged once.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablecourier import session
from tablecourier.llm.words import slices, split_words, sum_by_text

NO_RANK = np.iinfo(np.int64).max
WORDS_AT_ONCE = 256
REMEMBERED = 1 << 20


class WordMerges:
    """Merge ranks of a tokenizer file whose pre-tokens never span white space."""

    def __init__(self, definition: str):
        import re

        from tokenizers import Tokenizer

        spec = json.loads(definition)
        tokenizer, model = Tokenizer.from_str(definition), spec["model"]
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        left, right = (np.array([self.vocab[p[i]] for p in pairs], np.int64) for i in (0, 1))
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        self.known: dict[str, int] = {}

    def pieces(self, words: list[str]) -> tuple[list[str], list[int]]:
        """Pre-tokens of the words, and the word that each belongs to."""
        text = " ".join(words)
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        starts = np.cumsum([0] + [len(w) + 1 for w in text.split(" ")])
        if len(starts) != len(words) + 1:  # a word holds white space beyond ASCII
            if len(words) == 1:
                found = [p for p, _ in self.splitter.pre_tokenize_str(text)]
                return found, [0] * len(found)
            parts = [self.pieces([w])[0] for w in words]
            return [p for part in parts for p in part], [i for i, part in enumerate(parts) for _ in part]
        found = self.splitter.pre_tokenize_str(text)
        at = np.fromiter((start for _, (start, _) in found), np.int64, len(found))
        return [p for p, _ in found], (np.searchsorted(starts, at, side="right") - 1).tolist()

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; special strings inside a word count as one each."""
        counts, parts, owner = np.zeros(len(words), np.int64), [], []
        for i, word in enumerate(words):
            inside = [word]
            if self.special and "<" in word:
                inside = self.special.split(word)
                counts[i] = len(inside) - 1
            for part in filter(None, inside):
                parts.append(part)
                owner.append(i)
        found, part_of = [], []
        for k in range(0, len(parts), WORDS_AT_ONCE):
            pieces, at = self.pieces(parts[k : k + WORDS_AT_ONCE])
            found += pieces
            part_of += [k + i for i in at]
        if found:
            np.add.at(counts, np.array(owner)[part_of], self.count_pieces(found))
        return counts

    def count_known(self, words: list[str]) -> np.ndarray:
        """As ``count_words``, remembering up to ``REMEMBERED`` words for later batches."""
        new = [w for w in words if w not in self.known]
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = words
            self.known.update(zip(new, self.count_words(new).tolist()))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def count_pieces(self, pieces: list[str]) -> np.ndarray:
        last = {c: self.vocab[c + self.end] for c in {p[-1] for p in pieces}}
        inner = {c: self.vocab[c] for c in set("".join(pieces))}
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = np.array([inner[c] for c in "".join(pieces)], np.int64)
        symbols[np.cumsum(lengths) - 1] = [last[p[-1]] for p in pieces]
        return self.merge(symbols, np.repeat(np.arange(len(pieces)), lengths), len(pieces))

    def merge(self, symbols: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
        """Merge until no row has a known pair; return how many symbols each row keeps."""
        done = np.zeros(n, np.int64)
        while len(symbols):
            rank = np.full(len(symbols), NO_RANK)
            inside = np.flatnonzero(row[:-1] == row[1:])
            pair = symbols[inside] << 32 | symbols[inside + 1]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = self.keys[at] == pair
            rank[inside[known]] = self.ranks[at[known]]
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            lengths = np.diff(np.r_[starts, len(row)])
            best = np.minimum.reduceat(rank, starts)
            over = best == NO_RANK
            done[row[starts[over]]] = lengths[over]
            best = np.repeat(best, lengths)
            hit = np.flatnonzero((rank == best) & (best != NO_RANK))
            # in a run such as "aaa" the pairs overlap: every second one, from the left, merges
            run = np.flatnonzero(np.r_[True, np.diff(hit) != 1])
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = best != NO_RANK
            keep[hit + 1] = False
            symbols, row = symbols[keep], row[keep]
        return done


@functools.lru_cache(maxsize=1)
def word_merges(definition: str) -> WordMerges:
    """One per Python worker, which runs many tasks."""
    return WordMerges(definition)


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``definition`` is the content of a tokenizer file with word-end merges. Null text
    counts as empty, with zero tokens; repeated rows are counted each; other columns of
    ``docs`` are not read.
    """
    session.ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        merges = word_merges(definition)
        for batch in slices(batches):
            offsets, codes, words = split_words(batch["text"])
            tokens = sum_by_text(merges.count_known(words)[codes], offsets)
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], size, pa.array(tokens)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, folder: str, tokenizer: str | None = None,
                     limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed the context length.

    ``tokenizer`` is a local file; by default the lower-case word vocabulary in the
    folder that TOKENIZER_DIR names.
    """
    import os

    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    counts = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), definition)
    return counts.withColumn("over_limit", counts.n_tokens > limit)
