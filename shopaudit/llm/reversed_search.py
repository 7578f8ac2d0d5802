"""Ranks all documents for a set of items, with the search turned around.

The items' terms form an inverted index that every task receives; documents stream through it.

1. Each document is reduced to its length and its counts of the items' terms.  The number of
   documents, their total length and each term's document frequency are summed from these.
2. The counts of a batch of documents go through the index term by term and add to the scores
   of the items that hold the term.  For each item a task keeps only its best documents.
3. The tasks' best documents are merged per item.

Items are taken in blocks with a bounded number of terms, which bounds what is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopaudit.llm.encoding import text_groups
from shopaudit.llm.staging import id_and_text, staged

BLOCK_TERMS = 200_000       # terms of the items that are searched for together
BLOCK_ITEMS = 1_000
SCORED_ROWS = 4_096         # documents whose scores are held at once
MERGED = 64                 # groups of tasks whose results are merged first
MATCHES = "doc_id long, length long, terms array<int>, times array<int>"
BEST = "item int, doc_id long, score long, part int"

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.  Every other
# byte becomes a space; only A-Z are lower-cased.
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def folded(texts: pa.Array) -> pa.Array:
    """Texts as their terms with spaces between; the bytes change one by one."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])      # without the offset of a slice
    _, offsets, data = texts.buffers()
    new = _FOLD[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(new)])


def terms_of(text: str | None) -> set[str]:
    return set(folded(pa.array([text or ""]))[0].as_py().split())


@dataclass
class ItemIndex:
    """An inverted index over items: each term's place and the items that hold it."""

    item_ids: list[int]
    terms: list[str]
    items: list[np.ndarray]

    @classmethod
    def of(cls, items: dict[int, set[str]]) -> "ItemIndex":
        holders: dict[str, list[int]] = {}
        for number, terms in enumerate(items.values()):
            for term in terms:
                holders.setdefault(term, []).append(number)
        return cls(list(items), list(holders), [np.array(x) for x in holders.values()])


def index_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[ItemIndex]:
    """The items' index in blocks.  Rows that share an id are one item."""
    block: dict[int, set[str]] = {}
    size = 0
    rows = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    for row in rows.orderBy("id").toLocalIterator():
        if row.id not in block and (size >= BLOCK_TERMS or len(block) >= BLOCK_ITEMS):
            yield ItemIndex.of(block)
            block, size = {}, 0
        terms = terms_of(row.text)
        size += len(terms)
        block.setdefault(row.id, set()).update(terms)
    if block:
        yield ItemIndex.of(block)


def matched_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Each document's number of terms, and how often it has which of the given ones."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.large_string())
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column(1)):
                lists = pc.split_pattern(folded(texts), " ")
                words, starts = lists.flatten(), lists.offsets.to_numpy()
                filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
                lengths = np.add.reduceat(filled.astype(np.int64), starts[:-1])
                place = pc.fill_null(pc.index_in(words, known), -1).to_numpy()
                doc = np.repeat(np.arange(len(texts)), np.diff(starts))
                entries, times = np.unique((doc * len(known) + place)[place >= 0], return_counts=True)
                cuts = pa.array(np.searchsorted(entries, np.arange(len(texts) + 1) * len(known)), pa.int32())
                yield pa.record_batch(
                    [batch.column(0).slice(done, len(texts)), pa.array(lengths),
                     pa.ListArray.from_arrays(cuts, pa.array(entries % max(1, len(known)), pa.int32())),
                     pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32()))],
                    names=["doc_id", "length", "terms", "times"])
                done += len(texts)

    return docs.mapInArrow(match, MATCHES)


class BestDocuments:
    """The ``k`` best documents of every item so far; equal scores go to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.ones(items, np.int64)      # score that a document must reach
        self.kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(items)]

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Take documents with their scores ``[item, document]``."""
        least = self.least
        if len(doc_ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        enough = scores >= least[:, None]
        for item in np.flatnonzero(enough.any(axis=1)).tolist():
            old_ids, old_scores = self.kept[item]
            ids = np.concatenate([old_ids, doc_ids[enough[item]]])
            found = np.concatenate([old_scores, scores[item, enough[item]]])
            best = np.lexsort((ids, -found))[:self.k]
            self.kept[item] = ids[best], found[best]
            if len(best) == self.k:
                self.least[item] = found[best[-1]]


def _best_of_tasks(matches: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """Score documents against one block of items; each task gives its ``k`` best per item."""
    spark = matches.sparkSession
    count, length = matches.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * holding.get(t, 0) + 1)))
                        for t in range(len(index.terms))], np.int64)
    shared = spark.sparkContext.broadcast((index.items, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, weight = shared.value
        best = BestDocuments(len(index_ids), k)
        for whole in batches:
            for at in range(0, whole.num_rows, SCORED_ROWS):
                batch = whole.slice(at, SCORED_ROWS)
                terms, times = (batch.column(i).flatten().to_numpy() for i in (2, 3))
                doc = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
                reach = 10 + 90 * batch.column(1).to_numpy() * count // max(1, length)
                tf = times.astype(np.int64)
                worth = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * reach[doc]))
                scores = np.zeros((len(index_ids), batch.num_rows), np.int64)
                order = np.argsort(terms, kind="stable")
                present, first = np.unique(terms[order], return_index=True)
                for term, rows in zip(present.tolist(), np.split(order, first[1:])):
                    scores[np.ix_(holders[term], doc[rows])] += worth[rows]
                best.add(batch.column(0).to_numpy(), scores)
        part = TaskContext.get().partitionId() % MERGED
        for item, (ids, found) in enumerate(best.kept):
            if len(ids):
                yield pa.record_batch([pa.array(np.full(len(ids), item), pa.int32()), pa.array(ids), pa.array(found),
                                       pa.array(np.full(len(ids), part), pa.int32())],
                                      names=["item", "doc_id", "score", "part"])

    index_ids = index.item_ids
    found = matches.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(score, BEST)
    return found.withColumn("item_id", F.element_at(F.lit(index_ids), F.col("item") + 1))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each item.

    A term that is rare among documents weighs more; repeats within a document add less and less,
    and long documents need more of them.  Only scores above 0 count; equal ones go to the smaller
    id.  A null or empty text has no terms.  Rows of ``docs`` that repeat an id are documents of
    their own; those without an id count in the statistics but are not ranked.  Very long texts are
    read whole.  Without documents or items there are no rows.
    """
    plain, found = id_and_text(docs, id_col, text_col), []
    for index in index_blocks(items, item_id_col, item_text_col):
        matches = staged(matched_terms(plain, index.terms), "matched-terms")
        found.append(_best_of_tasks(matches, index, k))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = reduce(DataFrame.unionAll, found)
    for keys in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
