"""Analyses whose rule is an algorithm, against plain versions of it and small solved examples."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopaudit.operators.orders import order_versions, orders_known_on
from shopaudit.operators.ranking import numbered
from shopaudit.params import AuditScope
from shopaudit.plans import activity, coverage, history, matching, paths, quality, risk
from shopaudit.sources.schemas import SCHEMAS
from shopaudit.sources.tables import Shop


def test_stretches_equal_trying_all_cuts():
    rng = random.Random(4)
    for _ in range(60):
        months = rng.randint(1, 8)
        items = [rng.randint(1, 60) for _ in range(months)]
        returned = [rng.randint(0, n) if rng.random() < 0.5 else 0 for n in items]

        def cost(cuts):
            total = len(cuts) * 2 * math.log(sum(items))
            for a, b in zip((0, *cuts), (*cuts, months)):
                n, x = sum(items[a:b]), sum(returned[a:b])
                total -= (x * math.log(x / n) if x else 0) + ((n - x) * math.log(1 - x / n) if n > x else 0)
            return total

        ways = [c for size in range(months) for c in combinations(range(1, months), size)]
        least = min(map(cost, ways))
        want = min((c for c in ways if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))
        assert risk.best_stretches(items, returned) == list(want)


def test_breaks_are_found_in_every_series(spark, sf001):
    rows = risk.return_rate_breaks(spark, sf001).collect()
    months = quality.settled_sales_fact(spark, sf001)
    series = {(r.category, r.country) for r in rows}
    assert len(series) == sum(r.stretch == 1 for r in rows)
    counted = months.where("status IN ('Complete', 'Returned') AND order_delivered_at >= '2025-01-01' "
                           "AND order_delivered_at < '2026-03-01' AND brand IS NOT NULL").count()
    assert counted <= sum(r["items"] for r in rows)         # items of products without a brand count too


# Two channels, made up: six journeys, of which a-b buys twice, b once, and a, b-a and a are lost.
STEPS = [(("start", None), ("channel", "a"), 4), (("start", None), ("channel", "b"), 2), (("channel", "a"), ("channel", "b"), 2),
         (("channel", "b"), ("channel", "a"), 1), (("channel", "a"), ("lost", None), 3), (("channel", "b"), ("bought", None), 3)]


def test_removal_effects_of_a_solved_example():
    # b leads to a sale with 3/4 + 1/4 a, a with 2/5 b: b = 5/6, a = 1/3, from the start 2/3 a + 1/3 b = 1/2.
    # Without a: 1/3 * 3/4 = 1/4.  Without b nobody buys.
    assert paths.removal_effects(STEPS, ["a", "b"]) == pytest.approx([0.5, 1.0])
    assert paths.removal_effects([(("start", None), ("channel", "a"), 1), (("channel", "a"), ("lost", None), 1)], ["a"]) == [None]


def test_journeys_end_with_a_purchase_or_the_last_visit(spark):
    def event(i, user, session, source, kind):
        return i, user, session, dt.datetime(2025, 1, 1, i), source, kind

    # Made-up visits of one customer: Email, then Search with a purchase, then one without a channel.
    events = spark.createDataFrame(
        [event(1, 7, "s1", "Email", "home"), event(2, 7, "s2", "Search", "product"), event(3, 7, "s2", "Email", "purchase"),
         event(4, 7, "s3", None, "home"), event(5, None, "s4", "Display", "home"), event(6, 8, None, "Display", "purchase")],
        "id long, user_id long, session_id string, created_at timestamp_ntz, traffic_source string, event_type string")
    got = sorted((r.journey, str(r.channel), r.came_from.kind, r.came_from.channel, r.goes_to) for r in paths.channel_journeys(events).collect())
    assert got == [(0, "Email", "start", None, None), (0, "Search", "channel", "Email", "bought"), (1, "None", "start", None, "lost")]


def test_credit_sums_to_all_purchases_that_end_journeys(spark, sf001):
    rows = paths.channel_path_credit(spark, sf001).collect()
    events = paths.site_and_app_events(Shop.load(spark, sf001), "user_id", "session_id", "event_type")
    bought = events.where("event_type = 'purchase' AND user_id IS NOT NULL AND session_id IS NOT NULL").select("user_id", "session_id").distinct().count()
    assert sum(r.credit for r in rows) == pytest.approx(bought, abs=1e-4)


def test_any_range_is_answered_from_daily_summaries(spark, sf001, duck):
    summaries = activity.daily_summaries(Shop.load(spark, sf001)).checkpoint()
    for first, last in ((dt.date(2025, 3, 3), dt.date(2025, 8, 19)), (dt.date(2026, 1, 5), dt.date(2026, 1, 5))):
        want = duck.execute(f"""SELECT (SELECT count(*) FROM shop_orders WHERE created_at::DATE BETWEEN '{first}' AND '{last}'),
            (SELECT count(DISTINCT user_id) FROM shop_orders WHERE created_at::DATE BETWEEN '{first}' AND '{last}'),
            count(DISTINCT session_id), count(DISTINCT user_id) FROM web_events WHERE created_at::DATE BETWEEN '{first}' AND '{last}'""").fetchone()
        assert tuple(activity.active_in_range(summaries, first, last).first()) == want


def test_a_past_day_shows_the_orders_known_then(spark, sf001):
    shop = Shop.load(spark, sf001)
    versions = order_versions(shop.orders, shop.updates).checkpoint()
    for day in (dt.date(2026, 2, 10), dt.date(2030, 1, 1)):
        known = shop.replacing(updates=shop.updates.where(F.to_date("ingested_at") <= F.lit(day)), orders=shop.orders)
        winners = quality.O.latest_updates(quality.O.unique_updates(known.updates))
        want = quality.O.apply_updates(shop.orders, winners).select("order_id", "status", "delivered_at", "returned_at")
        got = orders_known_on(versions, day).select(*want.columns)
        assert got.exceptAll(want).isEmpty() and got.count() == want.count()


def test_figures_of_past_days_from_tables_too_large_to_broadcast(spark, tmp_path):
    """All rows are made up for the test."""
    jan, feb, mar = (lambda d, m=m: dt.datetime(2025, m, d) for m in (1, 2, 3))
    tables = {
        "products": [{"id": 1, "category": "H", "cost": Decimal(20), "retail_price": Decimal(50)}],
        "shop_orders": [{"order_id": 10, "delivered_at": jan(5)}, {"order_id": 11, "delivered_at": jan(15)}, {"order_id": 12}],
        "order_items": [{"id": i, "order_id": o, "product_id": 1, "status": s, "sale_price": Decimal(50)}
                        for i, o, s in ((1, 10, "Complete"), (2, 11, "Returned"), (3, 12, "Complete"))],
        "order_updates": [{"update_id": u, "order_id": o, "changed_at": c, "delivered_at": d, "ingested_at": a} for u, o, c, d, a in (
            (1, 12, feb(11), feb(10), mar(1)), (1, 12, feb(11), feb(10), mar(3)),       # sent again
            (2, 10, feb(20), feb(2), mar(2)), (3, 10, feb(19), jan(20), mar(3)),        # an older change arrives later
            (4, 99, feb(20), feb(2), mar(2)))]}                                         # of an unknown order
    for name, rows in tables.items():
        rows = [tuple(map(r.get, SCHEMAS[name].names)) for r in rows]
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    scope = AuditScope(category="H", start=dt.date(2025, 1, 10), end=dt.date(2025, 2, 28))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known = history.returns_impact_as_known(spark, str(tmp_path), scope).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r.known_on.day, r.month, r.items, r.return_rate_pct, r.net_margin_pct) for r in known) == [
        (1, "01", 1, 100.0, 45.0), (1, "02", 1, 0.0, 60.0), (2, "01", 1, 100.0, 45.0), (2, "02", 2, 0.0, 60.0),
        (3, "01", 1, 100.0, 45.0), (3, "02", 2, 0.0, 60.0)]


def test_rows_are_numbered_across_ranges(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), "id").repartition(5)
    got = sorted((r.n, r.k, r.id) for r in numbered(df, [F.desc("k"), F.col("id")], "n").collect())
    want = sorted(((i % 7, i) for i in range(1000)), key=lambda r: (-r[0], r[1]))
    assert got == [(n, *r) for n, r in enumerate(want, 1)]


def test_spellings_of_a_market():
    assert len({coverage.market_key(x) for x in ("Brasil", " brazil ", "BRÁSIL", "brásil", "Brazil ")}) == 1
    assert coverage.market_key("  ") is None and coverage.market_key("España") == coverage.market_key("ESPANA")


def test_matched_customers_have_equal_chances(spark, sf001):
    rows = {r.measure: r for r in matching.january_email_matched_returns(spark, sf001).collect()}
    assert rows["customers"].matched_email == rows["customers"].matched_others > 0
    assert abs(rows["chance"].matched_email - rows["chance"].matched_others) < matching.STRATUM
    assert 0 <= rows["return_rate_pct"].matched_email <= 100
