"""Near duplicates by SimHash, found through an inverted index on fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits share at least
``8 - max_bits`` of their eight bytes, each at its own position.  The index therefore lists
fingerprints under every choice of that many positional bytes.  A pair that shares enough
bytes meets in some list, and no other pair meets: the count of shared bytes is settled by
the key, instead of being summed over lists of single bytes that each hold a 256th of the
corpus.  Pairs that meet are verified by their bit distance.

A list has few members even where thousands of near copies crowd together, because they can
only differ in the remaining bytes.  It gives back a forest of links, one per member at
most, never all pairs.  Equal fingerprints count as one entry, so copies add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopaudit.llm.staging import id_and_text, staged
from shopaudit.operators.graph import contract_links

SEED = 42
GROUP_HASHES = 200_000
PIECE_CHARS = 1 << 20       # characters of a long text that are cut into words at once


def word_lists(text: str) -> Iterator[list[bytes]]:
    """The words of a text, lower-cased in A-Z, as one list for each piece of it."""
    rest = b""
    for at in range(0, len(text), PIECE_CHARS):
        piece = rest + text[at:at + PIECE_CHARS].encode().lower()
        words, rest = piece.split(), b""
        if words and piece[-1] not in b" \t\n\v\f\r" and at + PIECE_CHARS < len(text):
            rest = words.pop()      # goes on in the next piece
        yield words


def shingle_hashes(text: str, words: int) -> Iterator[list[int]]:
    """XXH64 of each run of words, joined by single spaces; a shorter text is one run."""
    digest, open_words, whole = xxhash.xxh64_intdigest, [], True
    for found in word_lists(text):
        found = open_words + found
        if len(found) >= words:
            line = b" ".join(found)
            ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
            starts = [0, *ends[:-words].tolist()]
            yield [digest(line[a:b], SEED) for a, b in zip(starts, (ends[words - 1:] - 1).tolist())]
            found, whole = found[len(found) - words + 1:], False
        open_words = found
    if whole and open_words:
        yield [digest(b" ".join(open_words), SEED)]


def fingerprints(texts: list[str], words: int) -> np.ndarray:
    """A bit is 1 where more than half of a text's shingle hashes have it; no words: zero.

    Bits are counted for a bounded number of hashes at a time, within a long text too.
    """
    ones, sizes = np.zeros((len(texts), 64), np.int64), np.zeros((len(texts), 1), np.int64)
    hashes: list[int] = []
    rows: list[int] = []
    starts: list[int] = []

    def settle() -> None:
        if rows:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little")
            np.add.at(ones, rows, np.add.reduceat(bits, starts, axis=0, dtype=np.int64))
            np.add.at(sizes[:, 0], rows, np.diff([*starts, len(hashes)]))

    for row, text in enumerate(texts):
        for found in shingle_hashes(text, words):
            rows.append(row)
            starts.append(len(hashes))
            hashes += found
            if len(hashes) > GROUP_HASHES:
                settle()
                hashes, rows, starts = [], [], []
    settle()
    return np.packbits(2 * ones > sizes, axis=1, bitorder="little").view("<u8")[:, 0]


def links_in_list(members: list[tuple[int, int]], max_bits: int) -> Iterator[tuple[int, int]]:
    """Links ``(larger node, smaller node)`` that connect whatever is within ``max_bits``.

    ``members`` holds ``(node, fingerprint)``, each fingerprint once.  Long lists are searched
    by the bits that may differ, so the work grows with their length, not its square.
    """
    members = sorted(members)
    parent = {node: node for node, _ in members}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(a: int, b: int) -> None:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)

    if len(members) <= 64:
        for (a, x), (b, y) in combinations(members, 2):
            if (x ^ y).bit_count() <= max_bits:
                join(a, b)
    else:
        node = {f & (1 << 64) - 1: n for n, f in members}
        differing = 0
        for f in node:
            differing |= f ^ next(iter(node))
        bits = [1 << b for b in range(64) if differing >> b & 1]
        masks = [sum(c) for k in range(1, max_bits + 1) for c in combinations(bits, k)]
        for f, a in node.items():
            for mask in masks:
                if (b := node.get(f ^ mask)) is not None:
                    join(a, b)
    return ((n, root(n)) for n, _ in members if root(n) != n)


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``(doc_id, digest, print, first)``, where ``first`` is the id and text digest of the row
    that stands for the component.  Fingerprints are linked, so ids that repeat link nothing."""
    def run(text: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(text.tolist(), shingle_words).view(np.int64))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {x for members in batch.column(0).to_pylist()
                     for x in links_in_list([(m, m) for m in members], max_bits)}
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["u", "v"])

    prints = staged(id_and_text(docs, id_col, text_col)
                    .select("doc_id", F.sha2("text", 256).alias("digest"), F.pandas_udf(run, "long")("text").alias("print")),
                    "fingerprints")
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "digest"))
    nodes = staged(prints.groupBy("print").agg(F.min(row).alias("first")), "fingerprint-nodes")
    keys = []
    for places in combinations(range(8), 8 - max_bits):
        kept = sum(0xFF << 8 * p for p in places)
        kept -= (kept >> 63) << 64      # as a signed 64-bit number
        keys.append(F.struct(F.lit(sum(1 << p for p in places)).alias("places"),
                             F.col("print").bitwiseAND(F.lit(kept)).alias("bytes")))
    lists = (nodes.select("print", F.explode(F.array(*keys)).alias("key"))
             .groupBy("key.places", "key.bytes")
             .agg(F.collect_list("print").alias("members"))
             .where(F.size("members") > 1).select("members"))
    stars = contract_links(lists.mapInArrow(link, "u long, v long"))
    labels = staged(nodes.join(stars.withColumnRenamed("u", "print"), "print", "left")
                    .select("print", "first", F.coalesce("v", "print").alias("root")), "fingerprint-roots")
    firsts = staged(labels.groupBy("root").agg(F.min("first").alias("first")), "component-firsts")
    groups = staged(labels.drop("first").join(firsts, "root").select("print", "first"), "fingerprint-groups")
    return prints.join(groups, "print")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; a
    component holds all that links reach, and its id is its smallest document id.  Texts
    without words, null ones included, have fingerprint zero and are linked like any others.
    Rows that repeat an id keep their own fingerprints; an empty table gives no rows.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with the smallest id of each component, all columns kept.

    A row is known by its id and its text's digest together, so different texts that share
    an id don't drop each other.  Rows without an id stay.
    """
    dropped = (_grouped(docs, id_col, text_col, shingle_words, max_bits)
               .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("digest") != F.col("first.digest")))
               .where("doc_id IS NOT NULL")
               .select(F.concat_ws(" ", F.col("doc_id").cast("string"), "digest").alias("__row")))
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    return (docs.withColumn("__row", F.concat_ws(" ", F.col(id_col).cast("string"), digest))
            .join(dropped, "__row", "left_anti").select(docs.columns))
