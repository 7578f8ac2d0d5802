"""Approximate reports are checked against exact brute-force answers within their bounds;
customer groups against a union-find over the same edges."""

from __future__ import annotations

import math

from shopaudit.plans import analytics as A


def test_monthly_sessions_within_five_percent(spark, duck, sf001):
    got = {(r.year, r.month): r for r in A.approx_monthly_sessions(spark, sf001).collect()}
    exact = duck.execute("""
        WITH e AS (SELECT * FROM web_events
                   QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at) = 1)
        SELECT year(created_at), month(created_at), count(*), count(DISTINCT session_id),
               count(DISTINCT user_id) FROM e GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for y, m, events, sessions, users in exact:
        r = got[(y, m)]
        assert r.events == events
        assert abs(r.sessions_est - sessions) <= 0.05 * sessions
        assert abs(r.users_est - users) <= 0.05 * users


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in values if v < estimate) + 1
    hi = sum(1 for v in values if v <= estimate)
    return estimate in values and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_lead_time_quantiles_rank_bounds(spark, duck, sf001):
    rows = A.approx_lead_time_quantiles(spark, sf001).collect()
    assert rows
    for r in rows:
        hours = [h for (h,) in duck.execute(f"""
            SELECT epoch_us(shipped_at - created_at) / 3.6e9 FROM shop_orders
            WHERE shipped_at IS NOT NULL AND year(created_at) = {r.year} AND month(created_at) = {r.month}
              AND CAST(created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2026-02-28'""").fetchall()]
        assert r.orders == len(hours)
        for q, est in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            assert any(abs(est - h) < 1e-9 for h in hours)
            assert _rank_ok(hours, min(hours, key=lambda h: abs(h - est)), q)


def test_heavy_hitters_bounds(spark, duck, sf001):
    got = {r.product_id: r.items_est for r in A.approx_heavy_hitter_products(spark, sf001).collect()}
    n, = duck.execute("SELECT count(DISTINCT id) FROM order_items").fetchone()
    exact = dict(duck.execute("""SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM order_items)
                                 GROUP BY 1""").fetchall())
    for pid, c in exact.items():
        if c > 0.011 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n


def test_country_buyers_within_five_percent(spark, duck, sf001):
    got = {(r.country, r.year, r.month): r for r in A.approx_country_buyers(spark, sf001).collect()}
    exact = duck.execute("""
        WITH i AS (SELECT DISTINCT * FROM order_items)
        SELECT u.country, year(o.delivered_at), month(o.delivered_at), count(*), count(DISTINCT o.user_id)
        FROM i JOIN shop_orders o ON o.order_id = i.order_id LEFT JOIN users u ON u.id = o.user_id
        WHERE i.status IN ('Complete', 'Returned')
          AND CAST(o.delivered_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2026-02-28'
        GROUP BY 1, 2, 3""").fetchall()
    assert len(got) == len(exact)
    for country, y, m, items, buyers in exact:
        r = got[(country, y, m)]
        assert r.items == items
        assert abs(r.buyers_est - buyers) <= 0.05 * buyers


def test_price_quartiles(spark, duck, sf001):
    rows = A.approx_price_quantiles_by_category(spark, sf001).collect()
    assert rows
    for r in rows:
        cond = "p.category IS NULL" if r.category is None else f"p.category = '{r.category}'"
        prices = [float(p) for (p,) in duck.execute(f"""
            WITH i AS (SELECT DISTINCT * FROM order_items)
            SELECT i.sale_price FROM i JOIN shop_orders o ON o.order_id = i.order_id
            JOIN products p ON p.id = i.product_id
            WHERE i.status IN ('Complete', 'Returned') AND i.sale_price IS NOT NULL AND {cond}
              AND CAST(o.delivered_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2026-02-28'""").fetchall()]
        assert r.items == len(prices)
        assert r.min_price == min(prices) and r.max_price == max(prices)
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(prices, est, q)


def test_shared_ip_groups_match_union_find(spark, duck, sf001):
    edges = duck.execute("""
        WITH e AS (SELECT * FROM web_events
                   QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at) = 1)
        SELECT DISTINCT user_id, ip_address FROM e
        WHERE user_id IS NOT NULL AND ip_address IS NOT NULL""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = {}
    for user, ip in edges:
        find(("u", user))
        if ip in by_ip:
            a, b = find(("u", user)), find(("u", by_ip[ip]))
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_ip[ip] = user
    groups = {}
    for user, _ in edges:
        groups.setdefault(find(("u", user)), set()).add(user)
    expected = {}
    for members in groups.values():
        for u in members:
            expected[u] = (min(members), len(members))
    ips = {}
    for user, ip in edges:
        ips.setdefault(user, set()).add(ip)
    got = A.shared_ip_user_groups(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        assert (r.group_id, r.group_size) == expected[r.user_id]
        assert r.ips == len(ips[r.user_id])
