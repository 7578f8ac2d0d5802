"""Connected components on small hand-made graphs, checked against union-find."""

from __future__ import annotations

import random

from shopaudit.operators.graph import connected_components


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for member, attr in pairs:
        find(member)
        if attr in first:
            a, b = find(member), find(first[attr])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[attr] = member
    groups = {}
    for member, _ in pairs:
        groups.setdefault(find(member), set()).add(member)
    return {m: min(g) for g in groups.values() for m in g}


def _components(spark, pairs):
    df = spark.createDataFrame(pairs, "member long, attr string")
    rows = connected_components(df, "member", "attr").collect()
    assert len(rows) == len({m for m, _ in pairs})
    return {r.member: r.component for r in rows}


def test_long_chain_settles(spark):
    # A path of 400 members, each sharing one attribute with the next, numbered so the
    # smallest id sits in the middle: label propagation would need hundreds of rounds.
    order = list(range(200, 0, -1)) + list(range(201, 401))
    pairs = [(order[i], f"a{i}") for i in range(len(order) - 1)]
    pairs += [(order[i + 1], f"a{i}") for i in range(len(order) - 1)]
    got = _components(spark, pairs)
    assert set(got.values()) == {1}


def test_random_graph_with_hub_repeats_and_loners(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(1, 300), f"ip{rng.randrange(0, 260)}") for _ in range(400)]
    pairs += [(m, "shared-hub") for m in range(1000, 1200)]   # one attribute, many members
    pairs += [(5000 + i, f"solo{i}") for i in range(20)]        # members alone on theirs
    pairs += pairs[:50]                                         # repeated rows
    assert _components(spark, pairs) == _union_find(pairs)
