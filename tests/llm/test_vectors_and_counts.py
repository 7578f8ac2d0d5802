"""Vector codes, ranked search and token counts against plain versions of the same rules."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from samples import ODD_TEXTS, documents, prose, tokenizer
from shopaudit.llm import dual_tree, reversed_search, token_counts

VECTORS = "vec_id long, embedding array<float>, label int, part int, entry int, values string"


def plain_codes(rows: dict[int, list[int]], width: int) -> tuple[dict[int, tuple], list]:
    """Lloyd's rounds by comparing every part with every entry."""
    ids = sorted(rows)
    parts = {i: [rows[i][p * width:(p + 1) * width] for p in range(4)] for i in ids}
    books = [[parts[i][p] for i in ids[:256]] for p in range(4)]

    def codes() -> dict[int, tuple]:
        out = {}
        for i in ids:
            best = [min((sum((a - b) ** 2 for a, b in zip(parts[i][p], e)), k) for k, e in enumerate(books[p]))
                    for p in range(4)]
            out[i] = tuple(k for _, k in best), sum(d for d, _ in best)
        return out

    for _ in range(4):
        now = codes()
        for p in range(4):
            for k in range(len(books[p])):
                own = [parts[i][p] for i in ids if now[i][0][p] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    return codes(), books


@pytest.mark.parametrize("count,kind", [(700, "groups"), (40, "few"), (600, "ties")])
def test_vector_codes_equal_comparing_everything(spark, count, kind):
    rng = random.Random(count)
    centres = [[rng.uniform(-0.3, 0.3) for _ in range(8)] for _ in range(12)]
    spread = {"groups": 0.002, "few": 0.2, "ties": 0.0}[kind]
    rows = [(i * 2, [float(np.float32(c + rng.gauss(0, spread))) for c in rng.choice(centres)]) for i in range(count)]
    odd = [(1, None), (3, [float("nan")] * 8), (5, [None] * 8), (None, [0.0] * 8), (7, [float("inf")] * 8), (9, [0.25])]
    table = spark.createDataFrame([(i, v, 1, 2, 3, "x") for i, v in rows + odd], VECTORS).repartition(3)
    coded, books = dual_tree.compress(table)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows} | {9: [256] + [0] * 7}
    want, want_books = plain_codes(whole, 2)
    assert {r.vec_id: (tuple(r.codes), r.error) for r in coded.collect()} == want
    assert books.tolist() == want_books


def test_whole_nodes_are_assigned_by_their_sums():
    rng = np.random.default_rng(1)
    centres = rng.integers(-300, 300, (16, 4)) * 100
    values = centres[np.repeat(np.arange(16), 200)] + rng.integers(-3, 4, (3200, 4))
    tree = dual_tree.Tree.over(values, 32)
    whole, left = dual_tree.match(tree, centres)
    settled = sum(int(np.diff(tree.starts[level][node:node + 2])[0]) for level, node, _ in whole)
    assert settled > 2500 and settled + sum(b - a for a, b, _ in left) == 3200
    assert (dual_tree.assign(tree, values, centres) == dual_tree.nearest(values, centres)).all()


def test_no_vectors_have_no_codes(spark):
    coded, _ = dual_tree.compress(spark.createDataFrame([(1, None, 1, 2, 3, "x")], VECTORS))
    assert coded.isEmpty()


def plain_ranking(docs: list[tuple[int, str | None]], items: dict[int, str], k: int) -> list[tuple]:
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = [(i, [w.translate(lower) for w in word.findall(t or "")]) for i, t in docs]
    filled = [t for _, t in terms if t]
    total, out = sum(map(len, filled)), []
    for item, text in items.items():
        scores = []
        for i, own in terms:
            score = 0
            for term in {w.translate(lower) for w in word.findall(text)} & set(own):
                df, tf = sum(term in t for t in filled), own.count(term)
                reach = 10 + 90 * len(own) * len(filled) // total
                score += math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * df + 1))) * (10 ** 9 * tf // (1000 * tf + 8 * reach))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_ranked_search_equals_scoring_every_pair(spark, monkeypatch):
    shared = prose(1, 60)
    texts = [*ODD_TEXTS, *(prose(i, 5 + i * 3) for i in range(60)), shared, shared, shared + " " + prose(2, 30)]
    rows = list(enumerate(texts))
    items = {5: shared, 2: "an re tion", 7: "straße Straße ÉTÉ zero", 9: "nothing_matches-thisitem", 11: "..."}
    table = spark.createDataFrame([(i, t, "x") for i, t in items.items()] + [(None, "an", "x"), (12, None, "x")],
                                  "item_id long, text string, doc_id string")
    want = sorted(plain_ranking(rows, items, 10))
    docs = documents(spark, rows).repartition(4)
    assert sorted(map(tuple, reversed_search.rank_documents(docs, table).collect())) == want
    monkeypatch.setattr(reversed_search, "BLOCK_ITEMS", 2)      # items in several blocks
    monkeypatch.setattr(reversed_search, "SCORED_ROWS", 7)
    assert sorted(map(tuple, reversed_search.rank_documents(docs, table).collect())) == want


def test_ranked_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "an")], "item_id long, text string")
    assert reversed_search.rank_documents(documents(spark, []), items).isEmpty()
    assert reversed_search.rank_documents(documents(spark, [(1, "an")]), items.limit(0)).isEmpty()


@pytest.mark.parametrize("name,frequent", [("word_bpe_49k.json", 50_000), ("word_bpe_49k.json", 30), ("byte_bpe_50k.json", 30)])
def test_token_counts_equal_the_library(spark, monkeypatch, name, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    plain = Tokenizer.from_file(tokenizer(name))
    rows = list(enumerate([*ODD_TEXTS, *(prose(i, 30 * i) for i in range(1, 20)), prose(3, 90)])) + [(3, "again"), (None, "no id")]
    want = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    got = map(tuple, token_counts.count_tokens(documents(spark, rows).repartition(3), tokenizer(name)).collect())
    assert sorted(got, key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(documents(spark, []), tokenizer(name)).isEmpty()
