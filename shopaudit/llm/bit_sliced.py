"""Exact top-k search by inner product over a bit-sliced index.

Vector components are whole numbers.  The index holds blocks of rows; a block stores, for
each component and each binary digit, one bitmap over its rows.  A query multiplies and adds
these bitmaps, all rows of a block at once, which gives the scores in the same sliced form.
The best rows are then selected from the most significant slice downward.  Rows that tie at
the boundary are settled by their id.

The index is built once and stored, one row for each component of a block.  Every query
meets every block.  Blocks and groups of queries have a fixed size, so a task holds one of
each whatever the size of the table, and only ``k`` rows per query and block leave it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopaudit.llm.staging import staged

BLOCK_ROWS = 16_384
GROUP_QUERIES = 1_024
PAIRS = "query_id long, vec_id long, score long"
INDEX = "block int, component int, least long, digits int, bitmaps binary"
IDS = -1            # the component under which a block's row ids stand


def _matrix(values: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    values = values.combine_chunks()
    lengths = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values.flatten().to_numpy()
    return out


def slices_of(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps ``[component, digit, word]`` of the values above the smallest, and that one."""
    least = int(matrix.min(initial=0))
    above = (matrix - least).astype(np.uint64)
    digits = int(above.max(initial=0)).bit_length()
    rows = -len(matrix) % 64
    above = np.ascontiguousarray(np.pad(above, ((0, rows), (0, 0))).T)
    out = np.empty((above.shape[0], digits, above.shape[1] // 64), np.uint64)
    for b in range(digits):
        bits = (above >> np.uint64(b) & np.uint64(1)).astype(np.uint8)
        out[:, b] = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    return out, least


def add_slices(slices: np.ndarray, least: int, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """The sliced sum of ``query`` times the rows, least significant first, and its offset.

    A negative factor multiplies the complement, so that all terms are added.
    """
    digits = slices.shape[1]
    offset = least * int(query.sum()) - ((1 << digits) - 1) * -int(query[query < 0].sum())
    size = np.abs(query)
    waiting: dict[int, list[np.ndarray]] = {}
    flip = np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None]
    for j in range(int(size.max(initial=0)).bit_length()):
        chosen = (size >> j & 1).astype(bool)
        for b in range(digits):
            waiting.setdefault(j + b, []).append(slices[chosen, b] ^ flip[chosen])
    out, weight = [], 0
    while weight <= max(waiting, default=-1):
        terms = np.concatenate(waiting.pop(weight, [np.zeros((0, slices.shape[2]), np.uint64)]))
        while len(terms) > 1:       # three bitmaps become a sum and a carry
            third = max(1, len(terms) // 3)
            a, b = terms[:third], terms[third:2 * third]
            half = a ^ b
            if len(terms) == 2:
                waiting.setdefault(weight + 1, []).append(a & b)
                terms = half
                break
            c = terms[2 * third:3 * third]
            waiting.setdefault(weight + 1, []).append(a & b | c & half)
            terms = np.concatenate([half ^ c, terms[3 * third:]])
        out.append(terms[0] if len(terms) else np.zeros(slices.shape[2], np.uint64))
        weight += 1
    return out, offset


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def select_top(sums: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Rows with the ``k`` highest sums; of equal ones at the boundary, the first rows."""
    taken, open_rows = np.zeros_like(allowed), allowed
    for digit in reversed(sums):
        more = taken | open_rows & digit
        count = int(np.bitwise_count(more).sum())
        if count > k:
            open_rows = open_rows & digit
        else:
            taken, open_rows = more, open_rows & ~digit
            if count == k:
                return _rows(taken)
    sure = _rows(taken)
    return np.concatenate([sure, _rows(open_rows)[:k - len(sure)]])


def index_block(key: tuple, block: pa.Table) -> pa.Table:
    """The stored form of a block: its ids in ascending order, and each component's bitmaps."""
    ids = block.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    slices, least = slices_of(_matrix(block.column("values"))[order])
    stored = [ids[order].astype("<i8").tobytes(), *(component.astype("<u8").tobytes() for component in slices)]
    rows = len(stored)
    return pa.table([pa.array([key[0].as_py()] * rows, pa.int32()), pa.array(range(IDS, rows + IDS), pa.int32()),
                     pa.array([least] * rows, pa.int64()), pa.array([slices.shape[1]] * rows, pa.int32()),
                     pa.array(stored, pa.binary())], names=["block", "component", "least", "digits", "bitmaps"])


def _score(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found: list[tuple[int, int, int]] = []
    if block.num_rows and queries.num_rows:
        first, *components = block.sort_by("component").to_pylist()
        ids, least = np.frombuffer(first["bitmaps"], "<i8"), first["least"]
        slices = np.frombuffer(b"".join(c["bitmaps"] for c in components), "<u8").reshape(
            len(components), first["digits"], -(-len(ids) // 64))
        # Where one side is shorter, its missing components are zero and add nothing.
        asked = _matrix(queries.column("values"))[:, :len(slices)]
        asked = np.pad(asked, ((0, 0), (0, len(slices) - asked.shape[1])))
        everyone = np.packbits(np.arange(-(-len(ids) // 64) * 64) < len(ids), bitorder="little").view("<u8")
        for query_id, query in zip(queries.column("vec_id").to_pylist(), asked):
            allowed = everyone.copy()
            for own in range(*np.searchsorted(ids, [query_id, query_id + 1]).tolist()):
                allowed[own // 64] &= ~np.uint64(1 << own % 64)
            sums, offset = add_slices(slices, least, query)
            for row in select_top(sums, allowed, k).tolist():
                word, bit = row // 64, row % 64
                total = sum((int(s[word]) >> bit & 1) << i for i, s in enumerate(sums))
                found.append((query_id, int(ids[row]), total + offset))
    return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                    names=["query_id", "vec_id", "score"])


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component has no finite
    value."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other rows for each query row.

    Ties go to the smaller id.  Vectors that are null or hold a null or non-finite component,
    and rows without an id, take no part; shorter vectors count as ending in zeros.  A query
    never finds rows with its own id.  Fewer than ``k`` others give them all; an empty table
    gives no rows.
    """
    rows = staged(vectors.select(F.col(id_col).alias("vec_id"), is_query.alias("asks"),
                                 whole_numbers(F.col(vector_col), scale).alias("values"))
                  .where("vec_id IS NOT NULL AND values IS NOT NULL"), "whole-vectors")
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = max(1, math.ceil(total / BLOCK_ROWS)), max(1, math.ceil(asking / GROUP_QUERIES))
    spread = F.xxhash64("vec_id", "values")
    index = staged(rows.select(F.pmod(spread, F.lit(blocks)).cast("int").alias("block"), "vec_id", "values")
                   .groupBy("block").applyInArrow(index_block, INDEX), "bit-sliced-index")
    indexed = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    queries = rows.where("asks").select("vec_id", "values", F.pmod(spread, F.lit(groups)).cast("int").alias("group"),
                                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        return _score(left, right, k)

    found = (indexed.groupBy("block", "group").cogroup(queries.groupBy("block", "group"))
             .applyInArrow(score, PAIRS))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
