"""Recommendations, last touches and status histories against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import permutations

from shopaudit.operators.basket import recommend
from shopaudit.operators.orders import status_periods
from shopaudit.operators.web import last_touches

START = dt.datetime(2025, 3, 1)


def test_recommendations_match_a_search_of_all_pairs(spark):
    rng = random.Random(3)
    products = range(1, 41)
    # Product 1 is a best seller in a third of the orders; user 1 owns most of the products.
    baskets = {o: {p for p in rng.choices(products, k=4)} | ({1} if o % 3 == 0 else set()) for o in range(300)}
    owned = {u: set(rng.sample(products, 30 if u == 1 else rng.randint(1, 6))) for u in range(1, 25)}
    known = set(products) - {2, 3}
    shared = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    expected = set()
    for user, own in owned.items():
        best = {}
        for (mine, other), n in shared.items():
            if mine in own and other not in own and other in known:
                best[other] = max(best.get(other, (0, 0)), (n, -mine))
        ranked = sorted(best, key=lambda p: (-best[p][0], p))[:5]
        expected |= {(user, i, p, best[p][0], -best[p][1]) for i, p in enumerate(ranked, 1)}
    got = recommend(
        spark.createDataFrame([(u, p) for u, own in owned.items() for p in own], "user_id long, product_id long"),
        spark.createDataFrame([(o, p) for o, b in baskets.items() for p in b], "order_id long, product_id long"),
        spark.createDataFrame([(p,) for p in known], "product_id long"))
    assert {tuple(r) for r in got.collect()} == expected


def test_last_touch_is_found_across_days(spark):
    rng = random.Random(5)
    at = lambda: START + dt.timedelta(hours=rng.randrange(0, 24 * 90, 6))
    events = [(i, rng.choice([1, 2, None]), at(), rng.choice([None, 1, 2]), f"s{i}") for i in range(60)]
    orders = [(i, rng.choice([1, 2, 3, None]), at()) for i in range(200)]
    got = last_touches(
        spark.createDataFrame(orders, "order_id long, user_id long, order_created_at timestamp_ntz"),
        spark.createDataFrame(events, "id long, user_id long, created_at timestamp_ntz, sequence_number int, source string"))
    expected = {}
    for order_id, user, placed in orders:
        before = [e for e in events if user is not None and e[1] == user
                  and placed - dt.timedelta(days=30) <= e[2] <= placed]
        last = max(before, key=lambda e: (e[2], e[3] or 0, e[0]), default=None)
        expected[order_id] = last and last[4]
    rows = got.collect()
    assert len(rows) == len(orders)
    assert {r.order_id: r.touch and r.touch.source for r in rows} == expected


def test_status_periods_merge_neighbours_and_simultaneous_updates(spark):
    hour = lambda h: START + dt.timedelta(hours=h)
    orders = spark.createDataFrame([(1, "Processing"), (2, "Shipped")], "order_id long, status string")
    updates = spark.createDataFrame([
        (1, 1, "Processing", hour(1), hour(1)), (2, 1, "Shipped", hour(2), hour(3)),
        (3, 1, "Cancelled", hour(2), hour(2)), (4, 1, "Shipped", hour(4), hour(4)),
        (5, 1, "Complete", hour(5), hour(5)), (6, 9, "Complete", hour(5), hour(5))],
        "update_id long, order_id long, status string, changed_at timestamp_ntz, ingested_at timestamp_ntz")
    got = sorted(tuple(r) for r in status_periods(orders, updates).collect())
    assert got == [(1, 1, "Processing", None, hour(2), None, False),
                   (1, 2, "Shipped", hour(2), hour(5), 3 * 3600, False),
                   (1, 3, "Complete", hour(5), None, None, True),
                   (2, 1, "Shipped", None, None, None, True)]
