"""Monthly scorecards by country, the clock reconciliation between them, and KPI bands.

Two scorecards exist because the audit computes "monthly finance" two ways:

* :func:`monthly_country_scorecard` uses the **item** delivery clock and every item status.
* :func:`settled_monthly_scorecard` uses the **order** delivery clock and settled items.

The site-wide columns (conversion, bounce, lead time, repeat rates) ignore category and
country and repeat on every country row of a month, so they must never be summed.  They
are month-level frames, at most one row per month of the window, so joining them onto
the finance rows is a broadcast of a bounded frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import band, in_window, pct, r2
from shopaudit.operators import orders as O
from shopaudit.operators import web as W
from shopaudit.operators.ranking import sort_small
from shopaudit.operators.sales import item_clock_items, settled_items
from shopaudit.params import DEFAULT_SCOPE, SETTLED_STATUSES, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.plans.returns import margin_band, return_band
from shopaudit.plans.site import EVENTS_SQL, LEAD_TIME_SQL, REPEAT_BUYERS_SQL, REPEAT_ORDERS_SQL
from shopaudit.sources.tables import Shop

MONTH = ["year", "month"]


def _finance(base: DataFrame, rate: float, *keys: str) -> DataFrame:
    sums = base.groupBy(F.year("delivered_at").alias("year"), F.month("delivered_at").alias("month"),
                        *keys).agg(*M.sales_sums(with_orders=True), M.cost_sum())
    return M.with_sales_rates(sums, rate).withColumn("aov", M.safe_div("revenue", "orders"))


def monthly_country_scorecard(spark: SparkSession, base_dir: str,
                              scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly finance by country on the item delivery clock, any item status, beside
    site-wide conversion, bounce, lead time and repeat-buyer rates."""
    shop = Shop.load(spark, base_dir)
    fin = _finance(item_clock_items(shop, scope), scope.return_cost_rate, "category", "country")
    funnel = W.monthly_funnel(shop, scope).select(*MONTH, "conversion_rate_pct", "bounce_rate_pct")
    activity = O.monthly_order_activity(shop, scope).select(*MONTH, "avg_elapsed_days",
                                                            "repeat_buyer_pct")
    card = (fin.join(F.broadcast(funnel), MONTH, "left")
            .join(F.broadcast(activity), MONTH, "left"))
    card = card.select(
        "year", "month", "category", "country", "orders", "items",
        r2("revenue").alias("revenue"), r2("cost_sum").alias("total_cost"),
        r2("margin").alias("margin"), r2("aov").alias("aov"),
        r2("gross_margin_pct").alias("gross_margin_pct"),
        r2("net_margin_pct").alias("net_margin_pct"),
        r2("return_rate_pct").alias("return_rate_pct"),
        r2("conversion_rate_pct").alias("conversion_rate_pct"),
        r2("bounce_rate_pct").alias("bounce_rate_pct"),
        r2("avg_elapsed_days").alias("avg_lead_time_days"),
        r2("repeat_buyer_pct").alias("repeat_buyer_pct"))
    return sort_small(card, "year", "month", "country")


MONTHLY_COUNTRY_SCORECARD_SQL = f"""
WITH {S.ITEMS},
b AS (
  SELECT i.order_id, i.sale_price AS price, p.cost, (i.status = 'Returned') AS is_returned,
         i.delivered_at, p.category, u.country
  FROM items i
  LEFT JOIN products p ON p.id = i.product_id
  LEFT JOIN shop_orders o ON o.order_id = i.order_id
  LEFT JOIN users u ON u.id = o.user_id
  WHERE {S.in_window('i.delivered_at')} AND p.category = '{S.CATEGORY}'
),
f AS (SELECT year(delivered_at) AS y, month(delivered_at) AS m, category, country, {S.SUMS},
        count(DISTINCT order_id) AS orders, sum(cost) AS cost_sum FROM b GROUP BY 1, 2, 3, 4),
{EVENTS_SQL},
{LEAD_TIME_SQL},
{REPEAT_BUYERS_SQL}
SELECT f.y::INT AS year, f.m::INT AS month, category, country, f.orders, items,
  {S.r('revenue')} AS revenue, {S.r('cost_sum')} AS total_cost, {S.r('margin')} AS margin,
  {S.r(S.div('revenue', 'f.orders'))} AS aov,
  {S.r(S.pct('margin', 'revenue'))} AS gross_margin_pct,
  {S.r(S.net_pct())} AS net_margin_pct,
  {S.r(S.pct('returned', 'items'))} AS return_rate_pct,
  {S.r('funnel.conv')} AS conversion_rate_pct, {S.r('funnel.bounce')} AS bounce_rate_pct,
  {S.r('lead.elapsed')} AS avg_lead_time_days, {S.r('rb.pct')} AS repeat_buyer_pct
FROM f
LEFT JOIN funnel ON funnel.y = f.y AND funnel.m = f.m
LEFT JOIN lead ON lead.y = f.y AND lead.m = f.m
LEFT JOIN rb ON rb.y = f.y AND rb.m = f.m
ORDER BY 1, 2, 4
"""


def settled_monthly_scorecard(spark: SparkSession, base_dir: str,
                              scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly finance by country for settled items on the order delivery clock, with
    site-wide conversion and repeat-order rates."""
    shop = Shop.load(spark, base_dir)
    fin = _finance(settled_items(shop, scope, users="left"), scope.return_cost_rate, "country")
    funnel = W.monthly_funnel(shop, scope).select(*MONTH, "conversion_rate_pct")
    repeat = O.monthly_repeat_orders(shop, scope).select(*MONTH, "repeat_order_pct")
    card = (fin.join(F.broadcast(funnel), MONTH, "left")
            .join(F.broadcast(repeat), MONTH, "left"))
    card = card.select(
        "year", "month", "country", "orders", "items", r2("revenue").alias("revenue"),
        r2("gross_margin_pct").alias("gross_margin_pct"),
        r2("net_margin_pct").alias("net_margin_pct"),
        r2("return_rate_pct").alias("return_rate_pct"), r2("aov").alias("aov"),
        r2("conversion_rate_pct").alias("conversion_rate_pct"),
        r2("repeat_order_pct").alias("repeat_order_pct"))
    return sort_small(card, "year", "month", "country")


SETTLED_MONTHLY_SCORECARD_SQL = f"""
WITH {S.SETTLED_USERS},
f AS (SELECT year(delivered_at) AS y, month(delivered_at) AS m, country, {S.SUMS},
        count(DISTINCT order_id) AS orders FROM settled_u GROUP BY 1, 2, 3),
{EVENTS_SQL},
{REPEAT_ORDERS_SQL}
SELECT f.y::INT AS year, f.m::INT AS month, country, f.orders, items,
  {S.r('revenue')} AS revenue, {S.r(S.pct('margin', 'revenue'))} AS gross_margin_pct,
  {S.r(S.net_pct())} AS net_margin_pct, {S.r(S.pct('returned', 'items'))} AS return_rate_pct,
  {S.r(S.div('revenue', 'f.orders'))} AS aov, {S.r('funnel.conv')} AS conversion_rate_pct,
  {S.r('ro.pct')} AS repeat_order_pct
FROM f
LEFT JOIN funnel ON funnel.y = f.y AND funnel.m = f.m
LEFT JOIN ro ON ro.y = f.y AND ro.m = f.m
ORDER BY 1, 2, 3
"""


def scorecard_clock_reconciliation(spark: SparkSession, base_dir: str,
                                   scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Per month, item-clock revenue (any status) against order-clock settled revenue.

    Each distinct item of the category contributes up to two rows: one to the month of its
    own delivery (item clock) and one to the month of its order's delivery if it is settled
    and its order is known (order clock).  ``unsettled_revenue`` is the item-clock part from
    other statuses; ``moved_items`` counts, in the item-clock month, items on both sides
    whose two months differ.  One pass, one grouping.
    """
    shop = Shop.load(spark, base_dir)
    items = (shop.raw_items.select(F.col("id").alias("item_id"), "order_id", "product_id",
                                   "status", F.col("sale_price").alias("price"),
                                   F.col("delivered_at").alias("item_at"))
             .join(shop.products.where(F.col("category") == scope.category)
                   .select(F.col("id").alias("product_id")), "product_id"))
    orders = shop.orders.select("order_id", F.col("delivered_at").alias("order_at"))
    items = items.join(orders, "order_id", "left").dropDuplicates(["order_id", "item_id"])
    on_item = in_window("item_at", scope.start, scope.end)
    on_order = (F.col("status").isin(*SETTLED_STATUSES)
                & in_window("order_at", scope.start, scope.end))

    def ym(c):
        return F.struct(F.year(c).alias("y"), F.month(c).alias("m"))

    moved = on_item & on_order & ((F.year("item_at") != F.year("order_at"))
                                  | (F.month("item_at") != F.month("order_at")))
    zero = F.lit(0).cast("decimal(18,2)")
    sides = F.array(
        F.when(on_item, F.struct(ym("item_at").alias("k"), F.col("price").alias("item_rev"),
                                 zero.alias("order_rev"),
                                 F.when(~F.col("status").isin(*SETTLED_STATUSES), F.col("price"))
                                 .otherwise(zero).alias("unsettled"),
                                 moved.cast("int").alias("moved"))),
        F.when(on_order, F.struct(ym("order_at").alias("k"), zero.alias("item_rev"),
                                  F.col("price").alias("order_rev"), zero.alias("unsettled"),
                                  F.lit(0).alias("moved"))))
    rows = (items.where(on_item | on_order).select(F.explode(sides).alias("r"))
            .where(F.col("r").isNotNull()).select("r.*"))
    g = rows.groupBy(F.col("k.y").alias("year"), F.col("k.m").alias("month")).agg(
        F.coalesce(F.sum("item_rev"), zero).alias("item_rev"),
        F.coalesce(F.sum("order_rev"), zero).alias("order_rev"),
        F.coalesce(F.sum("unsettled"), zero).alias("unsettled"),
        F.sum("moved").cast("long").alias("moved_items"))
    return g.select("year", "month", r2("item_rev").alias("item_clock_revenue"),
                    r2("order_rev").alias("order_clock_revenue"),
                    r2("unsettled").alias("unsettled_revenue"), "moved_items",
                    r2(F.col("item_rev") - F.col("order_rev")).alias("gap"))


SCORECARD_CLOCK_RECONCILIATION_SQL = f"""
WITH {S.ITEMS},
b AS (
  SELECT i.sale_price AS price, i.status, i.delivered_at AS item_at, o.delivered_at AS order_at,
    {S.in_window('i.delivered_at')} AS on_item,
    coalesce(i.status IN ('Complete', 'Returned') AND {S.in_window('o.delivered_at')}, false) AS on_order
  FROM items i JOIN products p ON p.id = i.product_id
  LEFT JOIN shop_orders o ON o.order_id = i.order_id
  WHERE p.category = '{S.CATEGORY}'
),
r AS (
  SELECT year(item_at) AS y, month(item_at) AS m, price AS item_rev, 0 AS order_rev,
    CASE WHEN status NOT IN ('Complete', 'Returned') THEN price ELSE 0 END AS unsettled,
    CASE WHEN on_order AND (year(item_at) <> year(order_at) OR month(item_at) <> month(order_at)) THEN 1 ELSE 0 END AS moved
  FROM b WHERE on_item
  UNION ALL
  SELECT year(order_at), month(order_at), 0, price, 0, 0 FROM b WHERE on_order
)
SELECT y::INT AS year, m::INT AS month, {S.r('coalesce(sum(item_rev), 0)')} AS item_clock_revenue,
  {S.r('coalesce(sum(order_rev), 0)')} AS order_clock_revenue,
  {S.r('coalesce(sum(unsettled), 0)')} AS unsettled_revenue, sum(moved)::BIGINT AS moved_items,
  {S.r('coalesce(sum(item_rev), 0) - coalesce(sum(order_rev), 0)')} AS gap
FROM r GROUP BY 1, 2
"""

# Grading bands of the audit's health metrics, in percent.  Return rate and gross margin
# share their bands with the per-category grading; bounce rate: below 20, 20 to 35, above
# 35 to 50, above 50.
def bounce_band(x):
    return band(x, [(x < 20, "Excellent"), (x <= 35, "Acceptable"), (x <= 50, "Concerning"),
                    (x > 50, "Critical")])


def kpi_health_bands(spark: SparkSession, base_dir: str,
                     scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Grade each month's return rate, gross margin and bounce rate into four bands.

    Grades use unrounded values; a NULL metric gets a NULL band.
    """
    shop = Shop.load(spark, base_dir)
    fin = M.with_sales_rates(
        settled_items(shop, scope).groupBy(F.year("delivered_at").alias("year"),
                                           F.month("delivered_at").alias("month"))
        .agg(*M.sales_sums()), scope.return_cost_rate)
    bounce = W.monthly_funnel(shop, scope).select(*MONTH, "bounce_rate_pct")
    g = fin.join(F.broadcast(bounce), MONTH, "left")
    rr, gm, br = F.col("return_rate_pct"), F.col("gross_margin_pct"), F.col("bounce_rate_pct")
    return g.select("year", "month", r2(rr).alias("return_rate_pct"), return_band(rr).alias("return_band"),
                    r2(gm).alias("gross_margin_pct"), margin_band(gm).alias("margin_band"),
                    r2(br).alias("bounce_rate_pct"), bounce_band(br).alias("bounce_band"))


KPI_HEALTH_BANDS_SQL = f"""
WITH {S.SETTLED},
f AS (SELECT year(delivered_at) AS y, month(delivered_at) AS m, {S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)')} AS rr,
        {S.pct('sum(price - cost)', 'sum(price)')} AS gm FROM settled GROUP BY 1, 2),
{EVENTS_SQL}
SELECT f.y::INT AS year, f.m::INT AS month,
  {S.r('rr')} AS return_rate_pct,
  CASE WHEN rr < 15 THEN 'Excellent' WHEN rr <= 25 THEN 'Acceptable' WHEN rr <= 35 THEN 'Concerning' WHEN rr > 35 THEN 'Critical' END AS return_band,
  {S.r('gm')} AS gross_margin_pct,
  CASE WHEN gm > 55 THEN 'Excellent' WHEN gm >= 45 THEN 'Acceptable' WHEN gm >= 35 THEN 'Concerning' WHEN gm < 35 THEN 'Critical' END AS margin_band,
  {S.r('funnel.bounce')} AS bounce_rate_pct,
  CASE WHEN bounce < 20 THEN 'Excellent' WHEN bounce <= 35 THEN 'Acceptable' WHEN bounce <= 50 THEN 'Concerning' WHEN bounce > 50 THEN 'Critical' END AS bounce_band
FROM f LEFT JOIN funnel ON funnel.y = f.y AND funnel.m = f.m
"""
