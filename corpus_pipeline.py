"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written and read
again as the next stage's documents. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecourier import session
from tablecourier.llm import exact_dedup, language_id, mixing, packing, similar_texts


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages."""
    return language_id.keep_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return similar_texts.keep_one_of_similar(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's words up to its target, some of them twice."""
    return mixing.mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill sequences of 2,048 words, none with two parts of the mix from one document."""
    return packing.pack_documents(docs, cluster="doc_id")


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = session.materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
