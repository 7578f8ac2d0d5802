"""Hand-checked results on a tiny shop built by the test.

All rows are made up for the test.  They cover: a cancelled item (counted on the item
clock only), an item delivered in February whose order was delivered in January, an
unknown product and an unknown customer, a NULL cost, a zero price, an undelivered order,
an order crossing midnight (0 elapsed days, 1 calendar day), a session crossing a month
end, a session with two purchases, and events without a session.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopaudit.params import AuditScope
from shopaudit.plans import customers, markets, returns, scorecards, segments, site

SCOPE = AuditScope(category="H", start=dt.date(2025, 1, 1), end=dt.date(2025, 2, 28))


def ts(text):
    if text is None:
        return None
    day, _, clock = text.partition(" ")
    m, d = map(int, day.split("-"))
    parts = [int(x) for x in clock.split(":")]
    return dt.datetime(2025, m, d, *parts)


def money(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"))


MONEY = pa.decimal128(18, 2)
TS = pa.timestamp("us")


def _write(base, name, schema, rows):
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(base, f"{name}.parquet"))


@pytest.fixture(scope="module")
def shop_dir():
    base = tempfile.mkdtemp(prefix="golden-")
    _write(base, "products", pa.schema([
        ("id", pa.int64()), ("cost", MONEY), ("category", pa.string()), ("name", pa.string()),
        ("brand", pa.string()), ("retail_price", MONEY), ("department", pa.string()),
        ("sku", pa.string())]), [
        {"id": 1, "category": "H", "brand": "b1", "cost": money("20"), "retail_price": money("50")},
        {"id": 2, "category": "H", "brand": "b2", "cost": money("30"), "retail_price": money("60")},
        {"id": 3, "category": "X", "brand": "b1", "cost": money("5"), "retail_price": money("10")},
        {"id": 4, "category": "H", "brand": "b2", "cost": None, "retail_price": money("80")}])
    _write(base, "users", pa.schema([
        ("id", pa.int64()), ("first_name", pa.string()), ("last_name", pa.string()),
        ("email", pa.string()), ("age", pa.int32()), ("gender", pa.string()),
        ("country", pa.string()), ("traffic_source", pa.string()), ("created_at", TS)]), [
        {"id": 1, "country": "China", "gender": "F", "traffic_source": "Email", "created_at": ts("01-01 00:00")},
        {"id": 2, "country": "China", "gender": "M", "traffic_source": "Search", "created_at": ts("01-01 00:00")},
        {"id": 3, "country": "Japan", "gender": "M", "traffic_source": "Search", "created_at": ts("01-01 00:00")},
        {"id": 4, "country": "Brasil", "gender": "F", "traffic_source": "Email", "created_at": ts("01-01 00:00")}])
    order_rows = [
        (10, 1, "Complete", "01-01 23:00", "01-02 01:00", "01-05 10:00"),
        (11, 1, "Returned", "01-10 08:00", "01-11 08:00", "01-15 10:00"),
        (12, 3, "Complete", "01-20 08:00", "01-22 09:00", "01-31 23:00"),
        (13, 99, "Complete", "02-01 08:00", "02-02 08:00", "02-05 10:00"),
        (14, 4, "Complete", "02-20 08:00", "02-23 08:00", "02-28 23:59:59"),
        (15, 2, "Shipped", "02-25 08:00", "02-27 08:00", None)]
    _write(base, "shop_orders", pa.schema([
        ("order_id", pa.int64()), ("user_id", pa.int64()), ("status", pa.string()),
        ("created_at", TS), ("shipped_at", TS), ("delivered_at", TS), ("returned_at", TS)]), [
        {"order_id": o, "user_id": u, "status": s, "created_at": ts(c), "shipped_at": ts(sh),
         "delivered_at": ts(d)} for o, u, s, c, sh, d in order_rows])
    item_rows = [
        (10, 1, "50.00", "Complete", "01-05 10:00"), (10, 2, "60.00", "Complete", "01-05 10:00"),
        (10, 1, "30.00", "Cancelled", "01-05 10:00"), (10, 3, "10.00", "Complete", "01-05 10:00"),
        (11, 2, "100.00", "Returned", "01-15 10:00"), (12, 1, "40.00", "Complete", "02-01 01:00"),
        (12, 77, "25.00", "Complete", "02-01 01:00"), (13, 4, "80.00", "Complete", "02-05 10:00"),
        (14, 1, "0.00", "Complete", "02-28 23:59:59"), (15, 1, "45.00", "Shipped", None)]
    users = {o: u for o, u, *_ in order_rows}
    items = [{"id": 100 + i, "order_id": o, "user_id": users[o], "product_id": p,
              "sale_price": money(price), "status": s, "created_at": ts("01-01 00:00"),
              "delivered_at": ts(d)} for i, (o, p, price, s, d) in enumerate(item_rows)]
    items.append(dict(items[0]))  # a replayed copy of the first item
    _write(base, "order_items", pa.schema([
        ("id", pa.int64()), ("order_id", pa.int64()), ("user_id", pa.int64()),
        ("product_id", pa.int64()), ("status", pa.string()), ("created_at", TS),
        ("shipped_at", TS), ("delivered_at", TS), ("returned_at", TS), ("sale_price", MONEY)]), items)
    event_rows = [("s1", "view", "01-03 10:00"), ("s1", "purchase", "01-03 10:05"),
                  ("s1", "purchase", "01-03 10:06"), ("s2", "view", "01-31 23:59"),
                  ("s2", "view", "02-01 00:01"), ("s3", "view", "01-15 09:00"),
                  ("s3", "view", "01-15 09:01"), (None, "view", "02-10 10:00"),
                  (None, "purchase", "02-11 10:00")]
    events = [{"id": 500 + i, "session_id": s, "event_type": e, "created_at": ts(c),
               "ingested_at": ts(c)} for i, (s, e, c) in enumerate(event_rows)]
    events.append(dict(events[1], ingested_at=ts("01-03 10:30")))  # re-delivered copy
    _write(base, "web_events", pa.schema([
        ("id", pa.int64()), ("user_id", pa.int64()), ("sequence_number", pa.int32()),
        ("session_id", pa.string()), ("created_at", TS), ("ingested_at", TS),
        ("ip_address", pa.string()), ("browser", pa.string()), ("traffic_source", pa.string()),
        ("uri", pa.string()), ("event_type", pa.string())]), events)
    _write(base, "order_updates", pa.schema([
        ("update_id", pa.int64()), ("order_id", pa.int64()), ("status", pa.string()),
        ("changed_at", TS), ("shipped_at", TS), ("delivered_at", TS), ("returned_at", TS),
        ("ingested_at", TS)]), [])
    return base


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_item_clock_scorecard(spark, shop_dir):
    got = rows(scorecards.monthly_country_scorecard(spark, shop_dir, SCOPE))
    assert got == [
        (2025, 1, "H", "China", 2, 4, 240.0, 100.0, 140.0, 120.0, 58.33, 54.58, 25.0, 66.67, 33.33, 1.0, 50.0),
        (2025, 2, "H", None, 1, 1, 80.0, None, None, 80.0, None, None, 0.0, 100.0, 50.0, 2.0, 0.0),
        (2025, 2, "H", "Brasil", 1, 1, 0.0, 20.0, -20.0, 0.0, None, None, 0.0, 100.0, 50.0, 2.0, 0.0),
        (2025, 2, "H", "Japan", 1, 1, 40.0, 20.0, 20.0, 40.0, 50.0, 50.0, 0.0, 100.0, 50.0, 2.0, 0.0)]


def test_settled_scorecard(spark, shop_dir):
    got = rows(scorecards.settled_monthly_scorecard(spark, shop_dir, SCOPE))
    assert got == [
        (2025, 1, "China", 2, 3, 210.0, 61.9, 56.9, 33.33, 105.0, 66.67, 33.33),
        (2025, 1, "Japan", 1, 1, 40.0, 50.0, 50.0, 0.0, 40.0, 66.67, 33.33),
        (2025, 2, None, 1, 1, 80.0, None, None, 0.0, 80.0, 100.0, 0.0),
        (2025, 2, "Brasil", 1, 1, 0.0, None, None, 0.0, 0.0, 100.0, 0.0)]


def test_returns_impact_and_seasonality(spark, shop_dir):
    assert rows(returns.returns_impact_monthly(spark, shop_dir, SCOPE)) == [
        ("2025", "01", 4, 60.0, 25.0, 9.38, 56.25), ("2025", "02", 2, -25.0, 0.0, 0.0, -25.0)]
    assert rows(returns.return_seasonality(spark, shop_dir, SCOPE)) == [
        ("2025-01", 25.0, 60.0, 56.25), ("2025-02", 0.0, -25.0, -25.0)]


def test_gender_share_and_channels(spark, shop_dir):
    assert rows(segments.gender_margin_share(spark, shop_dir, SCOPE)) == [
        ("F", 210.0, 84.0, 52.38, 3), ("M", 40.0, 16.0, 50.0, 1)]
    assert rows(segments.january_channel_returns(spark, shop_dir, SCOPE)) == [
        (2025, 1, "Email", 3, 33.33), (2025, 1, "Search", 1, 0.0)]


def test_markets(spark, shop_dir):
    focus = [r[:1] + r[2:] for r in rows(markets.china_delivery_focus(spark, shop_dir, SCOPE))]
    assert sorted(focus) == sorted([("2025-01", 1, 110.0, 0.0, 52.38), ("2025-01", 1, 100.0, 100.0, 47.62)])
    assert rows(markets.japan_brasil_comparison(spark, shop_dir, SCOPE)) == [
        ("Brasil", "2025-02", 1, 0.0, None), ("Japan", "2025-01", 1, 0.0, 50.0)]
    share = rows(markets.market_share_monthly(spark, shop_dir, SCOPE))
    assert sorted(share)[0] == ("2025-01", 2, 210.0, 250.0, 84.0)


def test_lead_time_days(spark, shop_dir):
    assert rows(site.monthly_lead_time(spark, shop_dir, SCOPE)) in (
        [(2025, 1, 2, 1.0, 1.5), (2025, 2, 3, 2.0, 2.0)],
        [(2025, 2, 3, 2.0, 2.0), (2025, 1, 2, 1.0, 1.5)])


def by_text(df):
    return sorted(rows(df), key=str)


def test_volume_without_profit_flags_large_segments_below_the_overall_margin(spark, shop_dir):
    # At a return-cost rate of 2 the one return costs 110 overall: (130 - 110) / 330 = 6.06 %.
    costly = AuditScope(category="H", start=SCOPE.start, end=SCOPE.end, return_cost_rate=2.0)
    found = {r[:2]: r[2:] for r in rows(segments.volume_without_profit(spark, shop_dir, costly))}
    assert {k for k, v in found.items() if v[-1]} == {("country", "China"), ("gender", "F"), ("traffic_source", "Email")}
    assert found["country", "China"] == (210.0, -4.76, 82.5, 6.06, True)
    assert found["gender", "F"] == (210.0, 2.38, 110.0, 6.06, True)


def test_streaks_and_gender_mix(spark, shop_dir):
    assert by_text(markets.low_return_streaks(spark, shop_dir, SCOPE)) == [
        ("Brasil", 1, "2025-02", "2025-02"), ("China", 0, None, None), ("Japan", 1, "2025-01", "2025-01"),
        (None, 1, "2025-02", "2025-02")]
    # Half of revenue at 110/210, the other half at the others' 20/120.
    assert rows(segments.gender_mix_what_if(spark, shop_dir, SCOPE)) == [(63.64, 39.39, 50.0, 34.52, -4.87)]
    assert rows(segments.gender_gap(spark, shop_dir, SCOPE)) == [(52.38, 50.0, 2.38, 25.0, 0.0, 25.0)]


def test_return_costs_growth_and_trend(spark, shop_dir):
    assert by_text(returns.return_cost_sensitivity(spark, shop_dir, SCOPE)) == [
        (0.1, 39.39, 5.5, 37.73, 1.67), (0.15, 39.39, 8.25, 36.89, 2.5), (0.2, 39.39, 11.0, 36.06, 3.33)]
    assert rows(returns.revenue_order_growth(spark, shop_dir, SCOPE)) == [
        ("2025-01", "2025-02", 250.0, 80.0, -68.0, 3, 2, -33.33)]
    assert rows(returns.return_rate_variability(spark, shop_dir, SCOPE)) == [
        (2, "2025-02", 0.0, "2025-01", 25.0, 12.5, 0)]
    assert rows(returns.return_rate_trend(spark, shop_dir, SCOPE)) == [(2, -25.0, 25.0)]


def test_products_behind_returns(spark, shop_dir):
    assert rows(returns.top_returned_products(spark, shop_dir, SCOPE)) == [
        (1, 2, 2, 1, 50.0), (2, 1, 3, 0, 0.0), (3, 4, 1, 0, 0.0)]
    assert rows(returns.product_return_alerts(spark, shop_dir, SCOPE)) == [(2, 2, 1, 50.0)]
    # From 10 January one of two items came back, which makes the month an alert.
    late = AuditScope(category="H", start=dt.date(2025, 1, 10), end=dt.date(2025, 1, 31))
    assert rows(returns.alert_month_drilldown(spark, shop_dir, late)) == [(2025, 1, 50.0, 2, 1, 1, 100.0)]


def test_channels_and_markets_beside_the_whole(spark, shop_dir):
    assert by_text(segments.channel_vs_all_returns(spark, shop_dir, SCOPE)) == [
        ("2025-01", "Email", 3, 1, 33.33, 25.0, 8.33), ("2025-01", "Search", 1, 0, 0.0, 25.0, -25.0),
        ("2025-02", "Email", 1, 0, 0.0, 0.0, 0.0), ("2025-02", None, 1, 0, 0.0, 0.0, 0.0)]
    assert by_text(markets.market_concentration(spark, shop_dir, SCOPE)) == [
        ("Brasil", 0.0, 0.0, 1, 0.0, 16.67, -16.67), ("China", 210.0, 63.64, 3, 33.33, 16.67, 16.67),
        ("Japan", 40.0, 12.12, 1, 0.0, 16.67, -16.67), (None, 80.0, 24.24, 1, 0.0, 16.67, -16.67)]
    fifth = AuditScope(category="H", start=SCOPE.start, end=SCOPE.end, return_cost_rate=0.2)
    assert by_text(markets.return_savings_per_point(spark, shop_dir, fifth)) == [
        ("Brasil", 1, 0.0, 0.0), ("China", 1, 210.0, 0.42), ("Japan", 1, 40.0, 0.08), (None, 1, 80.0, 0.16)]


def test_customers_without_returns(spark, shop_dir):
    # The item of an unknown product counts too; the buyer of order 13 is no known customer.
    assert by_text(customers.no_return_customers(spark, shop_dir, SCOPE)) == [
        (3, 2, ts("01-31 23:00"), ts("01-31 23:00")), (4, 1, ts("02-28 23:59:59"), ts("02-28 23:59:59"))]
