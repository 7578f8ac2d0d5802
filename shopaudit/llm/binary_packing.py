"""Packing of tokenized documents into training sequences without mixing documents.

A document's tokens are cut into as many full sequences as fit and the rest into pieces
whose lengths are the powers of two in its binary form.  Every piece is a sequence of its
own, so no sequence crosses documents and none needs padding.  Sequences of equal length
form a bucket, stored in a folder of its own; batches are drawn from one bucket at a time.

Cutting needs nothing from other documents, so packing is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.llm.encoding import encoder
from shopaudit.llm.staging import id_and_text

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])
ROWS = 20_000


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full sequences first, then the powers of two that make up the rest, large to small."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: its tokens (``ids``, little-endian unsigned 32-bit) and its place.

    ``longest`` is a power of two.  ``end_id`` closes each document, so an empty or null
    text gives one piece of one token; an empty table gives no rows.  Rows that repeat an id
    are packed like any others.  ``sequence_id`` is unique in one run and sorts by bucket:
    its top bits hold the length's exponent, the middle ones the task, the last a count.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        used = dict.fromkeys(range(longest.bit_length()), 0)
        end = np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1))):
                ids += end
                total, start = len(ids) // 4, 0
                for length in piece_lengths(total, longest):
                    bucket = length.bit_length() - 1
                    sequence = (bucket << 58) | (task << 36) | used[bucket]
                    used[bucket] += 1
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)],
                                 total, sequence, 0))
                    start += length
                if len(rows) >= ROWS:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    return id_and_text(docs, id_col, text_col).mapInArrow(cut, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store the pieces that ``pack`` gave, each length in its own folder below ``path``."""
    pieces.write.partitionBy("length").parquet(path)


def read_bucket(spark: SparkSession, path: str, length: int) -> DataFrame:
    """The stored pieces of one length; no other bucket is read."""
    return spark.read.parquet(path).where(F.col("length") == length)
