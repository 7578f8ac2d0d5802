"""Removal of passages that repeat across documents.

Every run of several consecutive sentences is hashed, and equal hashes are brought together
over the whole corpus.  The first occurrence of a run (smallest document id, then position)
stays; a sentence is removed when any later occurrence covers it.

A sentence ends at a full stop, question or exclamation mark and at a line break.  Passages are
often pasted into the middle of other text, and some text has no sentence ends, so long
sentences are cut after words chosen by their own hash, which gives the same pieces wherever the
passage stands.

Chinese, Japanese, Thai and some other scripts put no space between words, nor after a full
stop.  Such text is cut after characters chosen by hash, and its words are counted by characters.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopaudit.llm.staging import id_and_text, staged

RUN = 3             # sentences in a run
RUN_WORDS = 10      # shorter runs repeat by chance, so they go on to further sentences
LONG_WORDS = 24     # longer sentences are cut further
_GAP = re.compile(r"\s*\n\s*|(?<=[.!?…。！？])\s+")
_SPACE = re.compile(r"\s+")
# The same, and the end of a sentence that no space follows; closing quotes stay with it.
_WIDE_STOP = re.compile("[。！？｡]")
_WIDE_GAP = re.compile(_GAP.pattern + r"|(?<=[。！？｡])(?=[^\s。！？｡」』）”’])|(?<=[。！？｡][」』）”’])(?=[^\s。！？｡」』）”’])")
_DENSE = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"     # Chinese and Japanese
_LOOSE = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff"       # Thai, Lao, Tibetan, Burmese and Khmer
_UNSPACED = re.compile(f"[{_DENSE}{_LOOSE}]")
_WORD = re.compile(rf"[{_DENSE}]{{1,2}}|[{_LOOSE}]{{1,4}}|[^\s{_DENSE}{_LOOSE}]+")
LEAST_CHARS = 5     # shortest piece that is cut from text without spaces


def unspaced_pieces(text: str, start: int, end: int) -> Iterator[tuple[int, int, int]]:
    """``(start, end, words)`` of the pieces of a sentence that holds text without spaces.

    A row of one repeated sign is no passage, like one long word, and is never cut.
    """
    last = start
    for char in _UNSPACED.finditer(text, start, end):
        at = char.end()
        if at - last >= LEAST_CHARS and at < end and text[at - 2] != text[at - 1] and zlib.crc32(text[at - 2:at].encode()) % 8 == 0:
            yield last, at, len(_WORD.findall(text, last, at))
            last = at
            while text[last].isspace():
                last += 1
    yield last, end, len(_WORD.findall(text, last, end))


def sentences(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, words)`` of each sentence, in order, without the space between them."""
    found = []
    start = len(text) - len(text.lstrip())
    gaps = _WIDE_GAP if _WIDE_STOP.search(text) else _GAP
    for gap in [*gaps.finditer(text, start), None]:
        end = gap.start() if gap else len(text.rstrip())
        if end > start:
            words = len(text[start:end].split())
            if words > LONG_WORDS:
                last, since = start, 0
                for space in _SPACE.finditer(text, start, end):
                    since += 1
                    word = text[text.rfind(" ", last, space.start()) + 1 or last:space.start()]
                    if since > 2 and zlib.crc32(word.encode()) % 4 == 0:
                        found.append((last, space.start(), since))
                        last, since, words = space.end(), 0, words - since
                start = last
            found.append((start, end, words))
        start = gap.end() if gap else end
    if _UNSPACED.search(text):
        return [piece for a, b, words in found for piece in (
            unspaced_pieces(text, a, b) if _UNSPACED.search(text, a, b) else [(a, b, words)])]
    return found


def run_ends(words: list[int], length: int, least_words: int) -> list[int]:
    """Where the run that starts at each sentence ends: after ``length`` sentences, or later if
    these have fewer than ``least_words`` words.  Runs that the text is too short for are left out.
    """
    ends, end, size = [], 0, 0
    for start, own in enumerate(words):
        while end < len(words) and (end < start + length or size < least_words):
            size += words[end]
            end += 1
        if end < start + length or size < least_words:
            break
        ends.append(end)
        size -= own
    return ends


def runs(text: str, length: int, least_words: int) -> Iterator[tuple[int, int]]:
    """``(number of the first sentence, hash)`` of every run of sentences."""
    parts = sentences(text)
    hashes = [xxhash.xxh64_digest(" ".join(text[a:b].split())) for a, b, _ in parts]
    for i, end in enumerate(run_ends([p[2] for p in parts], length, least_words)):
        yield i, xxhash.xxh64_intdigest(b"".join(hashes[i:end]))


def without(text: str, first: np.ndarray | None, length: int, least_words: int) -> str:
    """``text`` without the sentences of the runs that start at ``first``."""
    if first is None or not len(first):
        return text
    parts, kept, start = sentences(text), [], 0
    ends = run_ends([p[2] for p in parts], length, least_words)
    gone = {k for i in first.tolist() if i < len(ends) for k in range(i, ends[i])}
    for i, (a, _, _) in enumerate(parts):
        after = parts[i + 1][0] if i + 1 < len(parts) else len(text)
        if i in gone:
            kept.append(text[start:a])
            start = after
    return "".join([*kept, text[start:]]).rstrip()


def drop_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        run: int = RUN, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of the text; all columns and rows stay.

    A document that consists of repeated passages alone keeps an empty text, and null stays
    null.  Repeats within one document count too.  Rows that share an id count as one
    occurrence and lose the same sentences; an empty table stays empty.
    """
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 500).columns[:2])
                rows = [(d, i, h) for d, t in zip(ids, texts) for i, h in runs(t, run, run_words)]
                if rows:
                    d, i, h = zip(*rows)
                    yield pa.record_batch(
                        [pa.array(d, pa.int64()), pa.array(i, pa.int32()),
                         pa.array(np.array(h, np.uint64).view(np.int64))], names=["doc_id", "at", "hash"])

    def cut(text: pd.Series, first: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else without(t, f, run, run_words) for t, f in zip(text, first)], dtype=object)

    found = staged(id_and_text(docs, id_col, text_col).where(F.col("doc_id").isNotNull())
                   .mapInArrow(spans, "doc_id long, at int, hash long"), "sentence-runs")
    repeated = staged(found.groupBy("hash")
                      .agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("hash", "first"), "repeated-runs")
    later = (found.join(repeated, "hash")
             .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("at") != F.col("first.at")))
             .groupBy(F.col("doc_id").alias("__cut_doc")).agg(F.collect_set("at").alias("__cut_at")))
    return (docs.join(later, docs[id_col] == later["__cut_doc"], "left")
            .withColumn(text_col, F.pandas_udf(cut, "string")(F.col(text_col), F.col("__cut_at")))
            .drop("__cut_doc", "__cut_at"))
