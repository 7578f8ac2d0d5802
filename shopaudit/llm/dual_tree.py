"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

The codebooks come from Lloyd's rounds in whole numbers: assign every part to its nearest
entry, then replace each entry by the mean of its parts.  Rounds are sped up by two trees:

* The vectors are kept in blocks.  For each part position, a block has a tree over its rows
  whose nodes know their bounding box, their number of rows and the sum of their values.
* The entries of a codebook form such a tree too.  Pairs of nodes are followed downward
  together; a pair is dropped once another entry is nearer for every row of the node.
* A node of rows that is left with one entry is assigned as a whole, by its stored sum.  Rows
  of other leaves are compared with the remaining entries in whole numbers.

So the result is exactly that of comparing everything with everything.  Each round is one job
over the blocks; only the codebooks, of fixed size, and their sums pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopaudit.llm.bit_sliced import whole_numbers
from shopaudit.llm.staging import staged

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
BLOCK_ROWS = 8_192
LEAF_ROWS = 32
LARGEST = 1 << 27           # components beyond this could overflow a squared distance
SUMS = "part int, entry int, place int, total long, parts long"


@dataclass
class Tree:
    """A binary tree over the rows of a matrix, level by level from the root.

    ``order`` lists the rows so that every node holds neighbours; a level's nodes start at
    ``starts``.  Each level has the nodes' least and greatest values and their sums.
    """

    order: np.ndarray
    starts: list[np.ndarray]
    least: list[np.ndarray]
    most: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def over(cls, values: np.ndarray, leaf_rows: int) -> "Tree":
        order, starts = np.arange(len(values)), [np.array([0, len(values)])]
        while np.diff(starts[-1]).max() > leaf_rows:
            old = starts[-1]
            for a, b in zip(old[:-1], old[1:]):
                rows = values[order[a:b]]
                widest = int(np.argmax(rows.max(axis=0) - rows.min(axis=0)))
                order[a:b] = order[a:b][np.argpartition(rows[:, widest], (b - a) // 2)]
            starts.append(np.sort(np.concatenate([old, (old[:-1] + old[1:]) // 2])))
        rows, cuts = values[order], [s[:-1] for s in starts]
        return cls(order, starts, *([f.reduceat(rows, c, axis=0) for c in cuts] for f in (np.minimum, np.maximum, np.add)))


def _square(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)


def match(tree: Tree, entries: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, np.ndarray]]]:
    """Follow both trees down together.

    Returns the nodes that one entry takes whole, as ``(level, node, entry)``, and the leaves left
    open, as ``(first, end, entries)`` with positions in ``tree.order`` and ascending entries.
    """
    other = Tree.over(entries, 1)
    whole, left = [], []
    mine, theirs = np.zeros(1, np.int64), np.zeros(1, np.int64)     # pairs of nodes, by the first
    level = depth = 0
    last, deepest = len(tree.starts) - 1, len(other.starts) - 1
    while True:
        low, high, near, far = (x[i] for x, i in ((tree.least[level], mine), (tree.most[level], mine),
                                                  (other.least[depth], theirs), (other.most[depth], theirs)))
        closest = _square(np.maximum(np.maximum(near - high, low - far), 0))
        farthest = _square(np.maximum(np.abs(high - near), np.abs(far - low)))
        first = np.flatnonzero(np.diff(mine, prepend=-1))
        bound = np.repeat(np.minimum.reduceat(farthest, first), np.diff(first, append=len(mine)))
        mine, theirs = mine[closest <= bound], theirs[closest <= bound]
        if depth == deepest:
            nodes, first, count = np.unique(mine, return_index=True, return_counts=True)
            entry = other.order[other.starts[depth][theirs]]
            single = count == 1
            whole += zip([level] * int(single.sum()), nodes[single].tolist(), entry[first[single]].tolist())
            if level == last:
                edges = tree.starts[level]
                left = [(int(edges[n]), int(edges[n + 1]), np.sort(entry[f:f + c]))
                        for n, f, c in zip(nodes[~single], first[~single], count[~single])]
                return whole, left
            keep = ~np.repeat(single, count)
            mine, theirs = mine[keep], theirs[keep]
            if not len(mine):
                return whole, left
        # Nodes of one row have a single child, so children are found by their first row.
        if level < last:
            mine, theirs = _children(tree, level, mine, theirs)
            level += 1
        if depth < deepest:
            theirs, mine = _children(other, depth, theirs, mine)
            depth += 1
        order = np.lexsort((theirs, mine))
        mine, theirs = mine[order], theirs[order]


def _children(tree: Tree, level: int, nodes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the first node of every pair by its children on the next level."""
    edges = np.searchsorted(tree.starts[level + 1], tree.starts[level])
    count = np.diff(edges)[nodes]
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(edges[nodes], count) + within, np.repeat(others, count)


def nearest(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The position of the nearest entry for each row; of equal ones the first."""
    return np.argmin(((rows[:, None, :] - entries[None]) ** 2).sum(axis=2), axis=1)


def assign(tree: Tree, values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Each row's nearest entry."""
    codes = np.empty(len(values), np.int64)
    whole, left = match(tree, entries)
    for level, node, entry in whole:
        codes[tree.order[slice(*tree.starts[level][node:node + 2])]] = entry
    for a, b, candidates in left:
        rows = tree.order[a:b]
        codes[rows] = candidates[nearest(values[rows], entries[candidates])]
    return codes


def add_sums(tree: Tree, values: np.ndarray, entries: np.ndarray, totals: np.ndarray, parts: np.ndarray) -> None:
    """Add each row's values, and one, to its nearest entry's sums."""
    whole, left = match(tree, entries)
    for level, node, entry in whole:
        totals[entry] += tree.sums[level][node]
        parts[entry] += tree.starts[level][node + 1] - tree.starts[level][node]
    for a, b, candidates in left:
        rows = values[tree.order[a:b]]
        codes = candidates[nearest(rows, entries[candidates])]
        np.add.at(totals, codes, rows)
        np.add.at(parts, codes, 1)


@dataclass
class VectorBlocks:
    """Vectors in blocks, each with its trees; ``rows`` is a written table."""

    rows: DataFrame
    width: int
    first_entries: np.ndarray       # [part, entry, place]


def _trees(block: dict, width: int) -> Iterator[tuple[int, np.ndarray, Tree]]:
    """Each part position with the block's values there and the tree over them."""
    values = np.frombuffer(block["parts"], np.int32).reshape(PARTS, -1, width).astype(np.int64)
    orders = np.frombuffer(block["orders"], np.int32).reshape(PARTS, -1)
    edges, starts = np.frombuffer(block["starts"], np.int32), []
    while len(edges):       # a level has twice as many nodes as the one above
        starts.append(edges[:(1 << len(starts)) + 1])
        edges = edges[len(starts[-1]):]
    nodes = np.frombuffer(block["nodes"], np.int64).reshape(PARTS, 3, -1, width)
    levels = np.cumsum([len(s) - 1 for s in starts])[:-1]
    for part in range(PARTS):
        yield part, values[part], Tree(orders[part], starts, *(np.split(x, levels) for x in nodes[part]))


def block_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> VectorBlocks:
    """Turn vectors into whole numbers and write them in blocks with their trees."""
    kept = staged(vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                                 whole_numbers(F.col(vector_col), SCALE).alias("values"))
                  .where("vec_id IS NOT NULL AND values IS NOT NULL"), "code-vectors")
    length, size = kept.agg(F.max(F.size("values")), F.max(F.array_max(F.transform("values", F.abs)))).first()
    if (size or 0) > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
    width = max(1, -(-(length or 0) // PARTS))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                values = np.zeros((rows.num_rows, PARTS * width), np.int64)
                lengths = rows.column(2).value_lengths().to_numpy()
                values[np.arange(PARTS * width) < lengths[:, None]] = rows.column(2).flatten().to_numpy()
                parts = values.reshape(-1, PARTS, width).swapaxes(0, 1)
                trees = [Tree.over(p, LEAF_ROWS) for p in parts]
                packed = [
                    parts.astype(np.int32), np.stack([t.order for t in trees]).astype(np.int32),
                    np.concatenate(trees[0].starts).astype(np.int32),
                    np.stack([[np.concatenate(x) for x in (t.least, t.most, t.sums)] for t in trees]).astype(np.int64)]
                lists = [pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(i)) for i in (0, 1)]
                yield pa.record_batch([*lists, *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
                                      names=["vec_ids", "labels", "parts", "orders", "starts", "nodes"])

    label = kept.schema["label"].dataType.simpleString()
    blocks = staged(kept.mapInArrow(grouped, f"vec_ids array<long>, labels array<{label}>, parts binary, "
                                             "orders binary, starts binary, nodes binary"), "vector-blocks")
    lowest = [r["values"] for r in kept.orderBy("vec_id", "values").limit(ENTRIES).select("values").collect()]
    entries = np.array([v + [0] * (PARTS * width - len(v)) for v in lowest], np.int64).reshape(-1, PARTS, width)
    return VectorBlocks(blocks, width, entries.swapaxes(0, 1))


def next_codebooks(blocks: VectorBlocks, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the mean of its parts, rounded down; unused ones stay."""
    width = blocks.width

    def sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, parts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                for part, values, tree in _trees(block, width):
                    add_sums(tree, values, codebooks[part], totals[part], parts[part])
        used = np.argwhere(np.broadcast_to(parts[:, :, None] > 0, totals.shape))
        columns = [*(pa.array(c, pa.int32()) for c in used.T), pa.array(totals[tuple(used.T)]),
                   pa.array(parts[tuple(used.T[:2])])]
        yield pa.record_batch(columns, names=["part", "entry", "place", "total", "parts"])

    sums = (blocks.rows.select("parts", "orders", "starts", "nodes").mapInArrow(sum_parts, SUMS)
            .groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("parts")))
    new = codebooks.copy()
    for part, entry, place, total, parts in sums.collect():         # one row per number of the codebooks
        new[part, entry, place] = total // parts
    return new


def codes_of(blocks: VectorBlocks, codebooks: np.ndarray) -> DataFrame:
    """``(vec_id, label, codes, error)``: the entries nearest to each vector's parts."""
    width = blocks.width

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block in enumerate(batch.drop_columns(["vec_ids", "labels"]).to_pylist()):
                codes, error = [], 0
                for part, values, tree in _trees(block, width):
                    codes.append(assign(tree, values, codebooks[part]))
                    error = error + _square(values - codebooks[part][codes[-1]])
                flat = np.stack(codes, axis=1).astype(np.uint8)
                yield pa.record_batch([batch.column("vec_ids")[k].values, batch.column("labels")[k].values,
                                       pa.array([c.tobytes() for c in flat], pa.binary()), pa.array(error)],
                                      names=["vec_id", "label", "codes", "error"])

    label = blocks.rows.schema["labels"].dataType.elementType.simpleString()
    return blocks.rows.mapInArrow(encode, f"vec_id long, label {label}, codes binary, error long")


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks ``[part, entry, place]`` that they refer to.

    Components are multiplied by 1,024 and rounded down.  Codebooks start as the vectors with the
    smallest ids, and there are as many entries as vectors if these are few.  Vectors that are null
    or hold a null or non-finite component, and rows without an id, are left out; shorter vectors
    count as ending in zeros.  Rows that repeat an id or a vector all get a code and all count.  Of
    equally near entries the first is taken.  An empty table gives no rows.
    """
    blocks = block_vectors(vectors, id_col, vector_col, label_col)
    codebooks = blocks.first_entries
    for _ in range(ROUNDS if codebooks.size else 0):
        codebooks = next_codebooks(blocks, codebooks)
    return codes_of(blocks, codebooks), codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks in order, as decimal text with commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
