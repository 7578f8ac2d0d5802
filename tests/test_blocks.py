"""Building blocks agree with the reports they compose and with brute-force SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from shopaudit.plans import blocks, returns, site

BLOCK_NAMES = sorted(n for n in dir(blocks) if not n.startswith("_") and callable(getattr(blocks, n))
                     and getattr(blocks, n).__module__ == blocks.__name__)


@pytest.mark.parametrize("name", BLOCK_NAMES)
def test_block_runs_on_the_tables(spark, sf001, name):
    df = getattr(blocks, name)(spark, sf001)
    assert df.limit(1).count() == 1


def test_order_sequence_matches_row_number(spark, duck, sf001):
    got = blocks.window_order_sequence(spark, sf001).select("order_id", "order_seq").collect()
    want = duck.execute("""
        SELECT order_id, row_number() OVER (PARTITION BY user_id ORDER BY delivered_at, order_id)
        FROM shop_orders
        WHERE CAST(delivered_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2026-02-28'""").fetchall()
    assert_same_rows(got, want)


def test_monthly_measures_equal_report_columns(spark, sf001):
    report = {(int(r.year), int(r.month)): r for r in returns.returns_impact_monthly(spark, sf001).collect()}
    for name, col in (("kpi_item_count", "items"), ("kpi_gross_margin_pct", "gross_margin_pct"),
                      ("kpi_return_rate_pct", "return_rate_pct"), ("kpi_return_cost", "return_cost"),
                      ("kpi_net_margin_pct", "net_margin_pct")):
        rows = getattr(blocks, name)(spark, sf001).collect()
        assert len(rows) == len(report)
        for r in rows:
            assert r[2] == report[(r.year, r.month)][col], name


def test_net_margin_rebuilt_from_blocks(spark, sf001):
    """net = (margin - returned x mean price x 0.15) / revenue, from the separate blocks."""
    sums = {(r.year, r.month): r for r in blocks.agg_sum(spark, sf001).collect()}
    returned = {(r.year, r.month): r.returned for r in blocks.agg_count_if(spark, sf001).collect()}
    mean = {(r.year, r.month): r.mean_price for r in blocks.agg_avg(spark, sf001).collect()}
    report = returns.returns_impact_monthly(spark, sf001).collect()
    assert report
    for r in report:
        key = (int(r.year), int(r.month))
        s = sums[key]
        net = (float(s.margin) - returned[key] * mean[key] * 0.15) / float(s.revenue) * 100
        assert abs(r.net_margin_pct - net) <= 0.005 + 1e-9


def test_site_measures_equal_funnel(spark, sf001):
    funnel = {(r.year, r.month): r for r in site.monthly_web_funnel(spark, sf001).collect()}
    for r in blocks.kpi_bounce_rate(spark, sf001).collect():
        assert r.bounce_rate_pct == funnel[(r.year, r.month)].bounce_rate_pct
