"""Co-purchase pairs against a brute-force count, with hot orders split into slices."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from shopaudit.operators.basket import co_purchase


def _brute(rows, min_support):
    baskets: dict = {}
    for order, product in rows:
        baskets.setdefault(order, set()).add(product)
    per_product = Counter(p for ps in baskets.values() for p in ps)
    support = Counter()
    for ps in baskets.values():
        known = sorted(p for p in ps if p is not None)
        support.update(itertools.combinations(known, 2))
    total = len(baskets)
    return {(a, b): (s, per_product[a], per_product[b], s * total / (per_product[a] * per_product[b]))
            for (a, b), s in support.items() if s >= min_support}


def _rows():
    rows = []
    # One hot order holding 40 products, far above the slice size used below.
    rows += [(1, p) for p in range(40)]
    # Ordinary orders overlapping the hot one, with a repeated product and a NULL product.
    for order in range(2, 12):
        rows += [(order, p) for p in range(order, order + 6)]
        rows.append((order, order))
        rows.append((order, None))
    # A second hot order sharing part of the first.
    rows += [(20, p) for p in range(20, 55)]
    # A loner order with one product.
    rows.append((30, 99))
    return rows


@pytest.mark.parametrize("slice_size", [4, 7, 1000])
def test_pairs_match_brute_force(spark, slice_size):
    rows = _rows()
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = {(r.product_a, r.product_b): (r.support, r.orders_a, r.orders_b, r.lift)
           for r in co_purchase(df, 3, slice_size=slice_size).collect()}
    want = _brute(rows, 3)
    assert got.keys() == want.keys()
    for key, (s, na, nb, lift) in want.items():
        gs, gna, gnb, glift = got[key]
        assert (gs, gna, gnb) == (s, na, nb)
        assert glift == pytest.approx(lift, rel=1e-12)


def test_hot_order_is_joined_on_slices(spark):
    df = spark.createDataFrame(_rows(), "order_id bigint, product_id bigint")
    plan = co_purchase(df, 3, slice_size=4)._jdf.queryExecution().optimizedPlan().toString()
    assert "_sa" in plan and "_sb" in plan
    assert "CartesianProduct" not in plan
