"""Prepares the documents of a folder for training: good texts, once each, as sequences.

``STAGES`` run in order.  Each takes the documents that its predecessor kept; all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.llm import (binary_packing, content_sort, queries, rule_quality, sentence_spans,
                           simhash_positions)
from shopaudit.llm.staging import staged, table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rules learned from the folder's labels reject."""
    model = queries.quality_model(spark, sf_dir)
    return (rule_quality.score_quality(docs, model, score_col="__score")
            .where(F.col("__score") >= rule_quality.THRESHOLD).drop("__score"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the largest id."""
    return content_sort.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one document."""
    return simhash_positions.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of passages that stand in several documents."""
    return sentence_spans.drop_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and cut into sequences; the last stage returns pieces instead of documents."""
    return binary_packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
