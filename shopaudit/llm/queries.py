"""The text jobs over the tables of one folder.

Each takes the session and the folder and applies one operator to its whole table.  Where a
result would repeat texts or tokens, it carries their digests or checksums instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.llm import (binary_packing, bit_sliced, chunk_bpe, content_sort, dual_tree, licence_digest,
                           reversed_search, rule_quality, sentence_spans, simhash_positions, token_counts,
                           token_frames, url_templates)
from shopaudit.llm.staging import staged, table
from shopaudit.session import scratch_path

LONG_DOCUMENT = 2048        # tokens

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, never used to fit."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    coded = chunk_bpe.encode_documents(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text after passages that stand in earlier documents are cut."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return sentence_spans.drop_repeated_spans(docs)


def quality_model(spark: SparkSession, base_dir: str) -> rule_quality.RuleModel:
    labels = table(spark, base_dir, "labels")
    return rule_quality.fit_rules(table(spark, base_dir, "documents"), labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, by rules learned without the held-out quarter."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return rule_quality.score_quality(docs, quality_model(spark, base_dir)).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= rule_quality.THRESHOLD).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return content_sort.duplicate_groups(table(spark, base_dir, "documents"))


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written to token files and read back: place, size and checksum of each."""
    manifest = token_frames.write_token_files(
        table(spark, base_dir, "documents"), scratch_path(spark, "token-files"), tokenizer_file("byte_bpe_50k.json"))
    return token_frames.read_token_files(spark, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return bit_sliced.top_k(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return licence_digest.find_licences(table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces and the training sequences that hold them."""
    pieces = binary_packing.pack(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return with_checksums(pieces)


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash_positions.near_duplicate_groups(table(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return url_templates.judge_urls(table(spark, base_dir, "pages"), URL_RULES)


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's code and its error, beside the error of all vectors with its label."""
    coded, codebooks = dual_tree.compress(table(spark, base_dir, "embeddings"))
    coded = staged(coded, "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(dual_tree.digest(codebooks)).alias("codebooks_sha256"))


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return reversed_search.rank_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is longer than a sequence."""
    counts = token_counts.count_tokens(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT)
