"""Year-over-year comparison in an unfinished month, on the shared test tables."""

from __future__ import annotations

import datetime as dt

from shopaudit.operators.sales import settled_items
from shopaudit.params import AuditScope
from shopaudit.plans.trends import year_over_year_to_date
from shopaudit.sources.tables import Shop


def test_unfinished_month_is_compared_with_the_same_days(spark, sf001):
    end = dt.date(2026, 2, 10)
    january, february = year_over_year_to_date(spark, sf001, end).collect()
    days = items_by_day(spark, sf001)

    def items(first, last):
        return sum(n for day, n in days.items() if first <= day <= last)

    assert (january.month, february.month) == (1, 2)
    assert january.items_before == items(dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    assert february.items == items(dt.date(2026, 2, 1), end)
    assert february.items_before == items(dt.date(2025, 2, 1), dt.date(2025, 2, 10)) < items(
        dt.date(2025, 2, 1), dt.date(2025, 2, 28))


def items_by_day(spark, base_dir):
    rows = settled_items(Shop.load(spark, base_dir), AuditScope()).selectExpr("date(delivered_at) AS day")
    return {r.day: r["count"] for r in rows.groupBy("day").count().collect()}
