"""Token counts of documents without their token ids.

1. Documents are cut into the words that the tokenizer never joins.  Each different word of the
   whole corpus is tokenized once, and only its number of pieces is kept.
2. Each document's word frequencies meet these numbers.  The words that occur most widely are a
   list of bounded size that every task receives, so they are added up at once.  The other words,
   none of which is frequent, are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopaudit.llm.encoding import WORD_CHARS, encoder, text_groups
from shopaudit.llm.staging import id_and_text, staged

FREQUENT = 50_000           # words that every task receives, each of at most WORD_CHARS bytes
FREQUENCIES = "row long, doc_id long, n_bytes long, n_tokens long, words array<string>, times array<int>"


def pieces_of_words(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(word, spread, pieces)``: how many blocks of text hold a word, and how many tokens it has."""
    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch.column(0)):
                words = encoder(tokenizer).split(texts)[0].cast(pa.string())
                yield pa.record_batch([words], names=["word"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words in text_groups(batch.column(0)):
                yield pa.record_batch([words, batch.column(1).slice(done, len(words)),
                                       pa.array(encoder(tokenizer).word_ids(words)[2], pa.int32())],
                                      names=["word", "spread", "pieces"])
                done += len(words)

    words = docs.select("text").mapInArrow(words_of, "word string").groupBy("word").agg(F.count("*").alias("spread"))
    return words.mapInArrow(measure, "word string, spread long, pieces int")


def word_frequencies(docs: DataFrame, tokenizer: str, frequent: pa.Table) -> DataFrame:
    """Each document's tokens in frequent words, and how often it has which other words."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pieces = (shared.value.column(c).combine_chunks() for c in ("word", "pieces"))
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column(1)):
                words, places, starts = encoder(tokenizer).split(texts)
                found = pc.take(pieces, pc.index_in(words, known.cast(words.type)))
                tokens = np.add.reduceat(pc.fill_null(found, 0).to_numpy().astype(np.int64)[places], starts[:-1])
                doc = np.repeat(np.arange(len(texts)), np.diff(starts))
                other = found.is_null().to_numpy(zero_copy_only=False)[places]
                entries, times = np.unique((doc * len(words) + places)[other], return_counts=True)
                cuts = pa.array(np.searchsorted(entries, np.arange(len(texts) + 1) * len(words)), pa.int32())
                yield pa.record_batch(
                    [pa.array(np.arange(row, row + len(texts))), batch.column(0).slice(done, len(texts)),
                     pc.binary_length(texts).cast(pa.int64()), pa.array(tokens),
                     pa.ListArray.from_arrays(cuts, words.take(pa.array(entries % len(words))).cast(pa.string())),
                     pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32()))],
                    names=["row", "doc_id", "n_bytes", "n_tokens", "words", "times"])
                done += len(texts)
                row += len(texts)

    return docs.mapInArrow(tally, FREQUENCIES)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)``, one row per row of ``docs``, whatever its other columns.

    Counts are those of the tokenizers library without added special tokens.  A null text counts
    as empty and has none.  Rows that repeat an id, or have none, are counted like any others;
    an empty table gives no rows.  Very long texts are counted whole.
    """
    plain = id_and_text(docs, id_col, text_col)
    pieces = staged(pieces_of_words(plain, tokenizer), "word-pieces")
    frequent = (pieces.where(F.octet_length("word") <= WORD_CHARS).orderBy(F.desc("spread"), "word").limit(FREQUENT)
                .select("word", "pieces").toArrow())
    counted = staged(word_frequencies(plain, tokenizer, frequent), "word-frequencies")
    others = (counted.select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
              .select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
              .join(pieces.select("word", "pieces"), "word")
              .groupBy("row").agg(F.sum(F.col("times").cast("long") * F.col("pieces")).alias("others")))
    return counted.select("row", "doc_id", "n_bytes", "n_tokens").join(others, "row", "left").select(
        "doc_id", "n_bytes", (F.col("n_tokens") + F.coalesce("others", F.lit(0))).alias("n_tokens"))
