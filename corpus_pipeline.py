"""Corpus cleaning from raw documents to token ids, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a table that is
written and read again as the next one's ``docs``.  All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.llm import byte_bpe, decontamination, language_id, line_dedup, ngram_join
from boardpulse.llm.tables import read_table, staged, unused_name


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a language that the labels know."""
    language, score = unused_name(docs, "language"), unused_name(docs, "score")
    found = language_id.predicted(docs, language_id.learned(docs), language, score)
    return found.where(F.col(language) != language_id.UNKNOWN).drop(language, score)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents repeat; a document that loses all goes."""
    counts = unused_name(docs, "n_lines"), unused_name(docs, "n_dropped")
    found = line_dedup.deduplicated(docs, counts=counts)
    left = F.col("text").rlike(r"\S") | (F.col(counts[1]) == 0)
    return with_lengths(found.where(left).drop(*counts))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = ngram_join.grouped(docs)
    copy = unused_name(docs, "copy")
    copies = groups.where("component_id <> doc_id").select(F.col("doc_id").alias(copy)).distinct()
    return docs.join(copies, F.col("doc_id") == F.col(copy), "left_anti")


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out benchmark passages; drop documents that consist of them."""
    return with_lengths(decontamination.without_passages(docs, read_table(spark, data_dir, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining texts, with digests that prove the way back."""
    return byte_bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("language ID", known_language),
    ("line dedup", fresh_lines),
    ("near duplicates", one_of_each_group),
    ("decontamination", no_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
