"""How return figures develop: as a month's returns come in, and against the year before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import elapsed_days, pct, period_label, r2
from shopaudit.operators.ranking import sort_small
from shopaudit.operators.sales import settled_items
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.sources.tables import Shop


def return_maturity_curve(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE,
                          last_day: int = 30) -> DataFrame:
    """Share of each delivery month's items returned within 0 to ``last_day`` days.

    A young month looks good only because its returns are still to come.  ``mature`` tells
    whether every item of the month has had the time by the end of the window.  Items returned
    without a date count as items only.
    """
    delay = F.when(F.col("is_returned"), F.greatest(elapsed_days("delivered_at", "item_returned_at"), F.lit(0)))
    per_delay = (settled_items(Shop.load(spark, base_dir), scope)
                 .select(period_label("delivered_at").alias("cohort"),
                         # A missing return date must not turn into a delay of 0.
                         F.when(F.col("item_returned_at").isNotNull(), delay).alias("delay"))
                 .groupBy("cohort", F.when(F.col("delay") <= last_day, F.col("delay")).alias("delay"))
                 .agg(F.count(F.lit(1)).alias("n")))
    curves = (per_delay.groupBy("cohort")
              .agg(F.sum("n").alias("items"), F.collect_list(F.struct("delay", "n")).alias("delays"))
              .withColumn("days", F.explode(F.sequence(F.lit(0), F.lit(last_day)))))
    within = F.filter("delays", lambda d: d["delay"] <= F.col("days"))
    curves = curves.withColumn("returned_by", F.aggregate(within, F.lit(0).cast("long"), lambda n, d: n + d["n"]))
    month_end = F.last_day(F.to_date(F.concat("cohort", F.lit("-01"))))
    return sort_small(curves.select(
        "cohort", "days", "items", "returned_by", r2(pct("returned_by", "items")).alias("returned_pct"),
        (F.date_add(month_end, F.col("days") + 1) <= F.lit(scope.end)).alias("mature")), "cohort", "days")


RETURN_MATURITY_CURVE_SQL = f"""
WITH {S.SETTLED},
d AS (SELECT strftime(delivered_at, '%Y-%m') AS cohort, last_day(CAST(delivered_at AS DATE)) AS month_end,
        CASE WHEN is_returned THEN date_sub('day', delivered_at, item_returned_at) END AS delay FROM settled)
SELECT cohort, days::INT AS days, count(*) AS items, count(*) FILTER (WHERE delay <= days) AS returned_by,
  {S.r(S.pct('count(*) FILTER (WHERE delay <= days)', 'count(*)'))} AS returned_pct,
  month_end + (days + 1)::INT <= DATE '{S.END}' AS mature
FROM d, range(31) r(days) GROUP BY cohort, month_end, days
"""


def year_over_year_to_date(spark: SparkSession, base_dir: str, end: dt.date | None = None,
                           scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Every month up to ``end`` (today if not given) beside the same month a year earlier.

    The month that ``end`` lies in has not finished, so it is compared with the same days of
    the year before.  The first row is a year after the window's start.
    """
    scope = AuditScope(scope.category, scope.start, end, scope.return_cost_rate)
    sums = ("items", "returned", "revenue", "margin")
    end = scope.end
    # Each month's sums serve twice: as its own figures, and as "before" of the next year.
    cells = (settled_items(Shop.load(spark, base_dir), scope)
             .groupBy(F.year("delivered_at").alias("sold"), F.month("delivered_at").alias("month"),
                      (F.day("delivered_at") <= end.day).alias("to_date"))
             .agg(*M.sales_sums())
             .withColumn("ago", F.explode(F.array(F.lit(0), F.lit(1))))
             .withColumn("year", F.col("sold") + F.col("ago")))
    unfinished = (F.col("year") == end.year) & (F.col("month") == end.month)
    now = F.col("ago") == 0
    m = (cells.where(now | F.col("to_date") | ~unfinished).groupBy("year", "month").agg(
        *(F.sum(F.when(now, F.col(c))).alias(c) for c in sums),
        *(F.sum(F.when(~now, F.col(c))).alias(f"{c}_before") for c in sums))
        .where((F.col("items") > 0) & (F.col("year") * 12 + F.col("month") >= scope.start.year * 12 + scope.start.month + 12)))
    m = m.withColumns({f"{name}{when}": pct(f"{part}{when}", f"{whole}{when}") for when in ("", "_before")
                       for name, part, whole in (("rate", "returned", "items"), ("gross", "margin", "revenue"))})
    return sort_small(m.select(
        "year", "month", "items", F.coalesce("items_before", F.lit(0)).alias("items_before"),
        r2("revenue").alias("revenue"), r2("revenue_before").alias("revenue_before"),
        r2(pct(F.col("revenue") - F.col("revenue_before"), "revenue_before")).alias("revenue_growth_pct"),
        r2("rate").alias("return_rate_pct"), r2("rate_before").alias("return_rate_before_pct"),
        r2(F.col("rate") - F.col("rate_before")).alias("return_rate_change_pts"),
        r2("gross").alias("gross_margin_pct"), r2("gross_before").alias("gross_margin_before_pct"),
        r2(F.col("gross") - F.col("gross_before")).alias("gross_margin_change_pts")), "year", "month")


YEAR_OVER_YEAR_TO_DATE_SQL = f"""
WITH {S.ITEMS},
s AS (SELECT CAST(o.delivered_at AS DATE) AS d, i.sale_price AS price, p.cost, i.status = 'Returned' AS is_returned
      FROM items i JOIN shop_orders o ON o.order_id = i.order_id JOIN products p ON p.id = i.product_id
      WHERE p.category = '{S.CATEGORY}' AND i.status IN ('Complete', 'Returned')
        AND CAST(o.delivered_at AS DATE) BETWEEN DATE '{S.START}' AND current_date),
n AS (SELECT year(d) AS y, month(d) AS m, {S.SUMS} FROM s GROUP BY 1, 2),
b AS (SELECT year(d) + 1 AS y, month(d) AS m, {S.SUMS} FROM s
      WHERE (year(d) + 1, month(d)) != (year(current_date), month(current_date)) OR day(d) <= day(current_date)
      GROUP BY 1, 2),
x AS (SELECT n.y, n.m, n.items, coalesce(b.items, 0) AS items_before, n.revenue, b.revenue AS revenue_before,
        {S.pct('n.returned', 'n.items')} AS rr, {S.pct('b.returned', 'b.items')} AS rb,
        {S.pct('n.margin', 'n.revenue')} AS gm, {S.pct('b.margin', 'b.revenue')} AS gb
      FROM n LEFT JOIN b ON b.y = n.y AND b.m = n.m WHERE n.y >= 2026)
SELECT y::INT AS year, m::INT AS month, items, items_before, {S.r('revenue')} AS revenue, {S.r('revenue_before')} AS revenue_before,
  {S.r(S.pct('revenue - revenue_before', 'revenue_before'))} AS revenue_growth_pct,
  {S.r('rr')} AS return_rate_pct, {S.r('rb')} AS return_rate_before_pct, {S.r('rr - rb')} AS return_rate_change_pts,
  {S.r('gm')} AS gross_margin_pct, {S.r('gb')} AS gross_margin_before_pct, {S.r('gm - gb')} AS gross_margin_change_pts
FROM x ORDER BY 1, 2
"""
