"""BPE encoding and decoding that encodes text shared by documents only once.

1. A rolling hash over the last 32 bytes decides where a document is cut.  The cuts depend
   on nothing but the text around them, so a passage that stands in many documents falls
   into the same chunks in each.
2. Documents meet in one task by the smallest hash among their chunks, which copies and
   close relatives share.  A task encodes each distinct chunk once and reuses its ids.
   Adaptive execution splits a task's share when too many documents meet.
3. A cut may fall inside a word.  Each join is then repaired: the text from the last white
   space before the cut to the first one after it is encoded again and replaces the tokens
   on either side.  If a chunk holds no white space the repaired stretch grows over it.  At
   white space both encodings agree exactly, because the tokenizer drops it.

For tokenizers that keep white space in their tokens, a document is one chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopaudit.llm.encoding import encoder
from shopaudit.llm.staging import id_and_text

MEAN_CHUNK = 1024
CACHE_BYTES = 48 << 20
ENCODED = "doc_id long, ids array<int>, decoded string"
_GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: bytes, mean: int = MEAN_CHUNK) -> list[int]:
    """Content-defined ends of the chunks of a UTF-8 text, never inside a character."""
    hashed = _GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8, 16):      # each step doubles the window
        hashed[shift:] += hashed[:-shift] << np.uint32(shift)
    ends = []
    for end in (np.flatnonzero(hashed < (1 << 32) // mean) + 1).tolist():
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        if end < len(data) and (not ends or end > ends[-1]):
            ends.append(end)
    return [*ends, len(data)] if data else []


def chunks(data: bytes) -> Iterator[bytes]:
    start = 0
    for end in chunk_ends(data):
        yield data[start:end]
        start = end


@dataclass(slots=True)
class Chunk:
    """A chunk's ids, and the unfinished words at its two edges with their token counts."""

    ids: bytes
    head: bytes
    tail: bytes
    head_ids: int
    tail_ids: int
    solid: bool     # one unfinished word, without white space


class ChunkEncoder:
    """Encodes texts chunk by chunk, each distinct chunk once while its ids are kept."""

    def __init__(self, tokenizer: str):
        self.words = encoder(tokenizer)
        self.kept: dict[bytes, Chunk] = {}
        self.size = 0
        self.encoded = 0

    def _take(self, texts: dict[bytes, bytes]) -> None:
        """Encode chunks that are not kept yet."""
        new = [(key, text) for key, text in texts.items() if key not in self.kept]
        if self.size > CACHE_BYTES:
            new, self.kept, self.size = list(texts.items()), {}, 0
        edges = []
        for _, text in new:
            flat = text.replace(b"\n", b" ")
            edges.append((flat.find(b" "), flat.rfind(b" ")))
        parts = [x for (_, text), (a, b) in zip(new, edges)
                 for x in (text, text[:a] if a > 0 else b"", text[b + 1:] if a >= 0 else b"")]
        ids = iter(self.words.encode([x.decode() for x in parts]))
        for (key, text), (a, b) in zip(new, edges):
            whole, head, tail = next(ids), next(ids), next(ids)
            self.kept[key] = Chunk(whole, text[:max(a, 0)], text[b + 1:] if a >= 0 else b"",
                                   len(head), len(tail), a < 0)
            self.size += len(whole) + 300
        self.encoded += len(new)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, equal to those of encoding it whole."""
        if self.words.gaps != "dropped":
            return self.words.encode(texts)
        split = [[(xxhash.xxh3_128_digest(c), c) for c in chunks(t.encode())] for t in texts]
        self._take({key: c for doc in split for key, c in doc})
        plans, seams = [], []
        for doc in split:
            plan: list = []         # packed ids, or the number of a seam to be encoded
            open_word, cut = b"", 0     # text since the last white space; bytes of its ids
            for n, (key, text) in enumerate(doc):
                chunk = self.kept[key]
                if chunk.solid:
                    if not open_word:
                        plan.append(chunk.ids)
                        cut = len(chunk.ids)
                    elif isinstance(plan[-1], bytes):
                        plan[-1] = plan[-1][:len(plan[-1]) - cut]
                        plan.append(len(seams))
                        seams.append(open_word + text)
                    else:
                        seams[plan[-1]] = open_word + text
                    open_word += text
                    continue
                ids = chunk.ids
                if open_word and chunk.head:
                    ids = ids[chunk.head_ids:]
                    if isinstance(plan[-1], bytes):
                        plan[-1] = plan[-1][:len(plan[-1]) - cut]
                        plan.append(len(seams))
                        seams.append(open_word + chunk.head)
                    else:
                        seams[plan[-1]] = open_word + chunk.head
                plan.append(ids)
                open_word, cut = chunk.tail, chunk.tail_ids
            plans.append(plan)
        repaired = self.words.encode([s.decode() for s in seams])
        return [b"".join(p if isinstance(p, bytes) else repaired[p] for p in plan) for plan in plans]


def _meeting_hash(text: pd.Series) -> pd.Series:
    smallest = [min((xxhash.xxh3_64_intdigest(c) for c in chunks(t.encode())), default=0) for t in text]
    return pd.Series(np.asarray(smallest, np.uint64).view(np.int64))


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every document and the text that they decode to.

    A null text counts as empty and has no ids; rows that repeat an id are encoded like any
    others; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkEncoder(tokenizer)
        for batch in batches:
            doc_ids, texts = (c.to_pylist() for c in batch.columns[:2])
            start = size = 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size < 2_000_000 and end < len(texts):
                    continue
                ids = [np.frombuffer(x, "<u4").astype(np.int32) for x in coder.encode(texts[start:end])]
                offsets = np.cumsum([0, *map(len, ids)])
                values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
                yield pa.record_batch(
                    [pa.array(doc_ids[start:end], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
                     pa.array(coder.words.decode(ids))], names=["doc_id", "ids", "decoded"])
                start, size = end, 0

    meeting = F.pandas_udf(_meeting_hash, "long")
    plain = id_and_text(docs, id_col, text_col)
    return (plain.withColumn("meeting", meeting("text")).hint("rebalance", "meeting")
            .select("doc_id", "text").mapInArrow(run, ENCODED))
