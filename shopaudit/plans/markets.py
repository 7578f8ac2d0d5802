"""Markets: single-country focus, country comparisons, shares, gaps, savings and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import pct, r2, safe_div
from shopaudit.operators.ranking import longest_runs, sort_small
from shopaudit.operators.sales import settled_items
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.session import storage_root
from shopaudit.sources.tables import Shop


def all_rows():
    """A window over every row of a frame; used only on aggregated, bounded frames."""
    return Window.partitionBy()


FOCUS_COUNTRY = "China"
COMPARED_COUNTRIES = ("Japan", "Brasil")


def _period(ts: str = "delivered_at"):
    return F.date_format(ts, "yyyy-MM").alias("period")


def china_delivery_focus(spark: SparkSession, base_dir: str,
                         scope: AuditScope = DEFAULT_SCOPE,
                         country: str = FOCUS_COUNTRY) -> DataFrame:
    """One country's sales per order delivery instant, with that instant's share of its month.

    The share is within the country's own month.  Month totals (one row per month) are
    aggregated separately and broadcast back, rather than a window holding a whole month
    of delivery instants in one task.  The instants are written once and used for both.
    """
    storage_root(spark)
    base = (settled_items(Shop.load(spark, base_dir), scope, users="inner")
            .where(F.col("country") == country))
    per_instant = (base.groupBy(_period(), "delivered_at")
                   .agg(M.orders(), M.revenue(), M.items(), M.returned()).checkpoint())
    months = per_instant.groupBy("period").agg(F.sum("revenue").alias("month_revenue"))
    return (per_instant.join(F.broadcast(months), "period")
            .select("period", "delivered_at", "orders", r2("revenue").alias("revenue"),
                    r2(M.return_rate_pct()).alias("return_rate_pct"),
                    r2(pct("revenue", "month_revenue")).alias("month_share_pct"))
            .orderBy("period", "delivered_at"))


CHINA_DELIVERY_FOCUS_SQL = f"""
WITH {S.SETTLED_USERS},
g AS (SELECT strftime(delivered_at, '%Y-%m') AS period, delivered_at, count(DISTINCT order_id) AS orders,
        sum(price) AS revenue, count(*) AS items, count(*) FILTER (WHERE is_returned) AS returned
      FROM settled_u WHERE country = 'China' GROUP BY 1, 2)
SELECT period, delivered_at, orders, {S.r('revenue')} AS revenue,
  {S.r(S.pct('returned', 'items'))} AS return_rate_pct,
  {S.r(S.pct('revenue', 'sum(revenue) OVER (PARTITION BY period)'))} AS month_share_pct
FROM g ORDER BY 1
"""


def japan_brasil_comparison(spark: SparkSession, base_dir: str,
                            scope: AuditScope = DEFAULT_SCOPE,
                            countries: tuple[str, ...] = COMPARED_COUNTRIES) -> DataFrame:
    """Monthly items, return rate and gross margin of the compared countries (exact names)."""
    base = (settled_items(Shop.load(spark, base_dir), scope, users="inner")
            .where(F.col("country").isin(*countries)))
    g = (base.groupBy("country", _period()).agg(*M.sales_sums())
         .select("country", "period", "items",
                 r2(M.return_rate_pct()).alias("return_rate_pct"),
                 r2(M.gross_margin_pct()).alias("gross_margin_pct")))
    return sort_small(g, "country", "period")


JAPAN_BRASIL_COMPARISON_SQL = f"""
WITH {S.SETTLED_USERS}
SELECT country, strftime(delivered_at, '%Y-%m') AS period, count(*) AS items,
  {S.r(S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)'))} AS return_rate_pct,
  {S.r(S.pct('sum(price - cost)', 'sum(price)'))} AS gross_margin_pct
FROM settled_u WHERE country IN ('Japan', 'Brasil') AND user_id IN (SELECT id FROM users)
GROUP BY 1, 2 ORDER BY 1, 2
"""


def market_concentration(spark: SparkSession, base_dir: str,
                         scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Each country's revenue share and return rate beside the overall return rate."""
    base = settled_items(Shop.load(spark, base_dir), scope, users="left")
    g = base.groupBy("country").agg(*M.sales_sums())
    g = g.withColumns({
        "rate": M.return_rate_pct(),
        "overall": pct(F.sum("returned").over(all_rows()), F.sum("items").over(all_rows())),
        "share": pct("revenue", F.sum("revenue").over(all_rows()))})
    return g.select("country", r2("revenue").alias("revenue"),
                    r2("share").alias("revenue_share_pct"), "items",
                    r2("rate").alias("return_rate_pct"), r2("overall").alias("overall_rate_pct"),
                    r2(F.col("rate") - F.col("overall")).alias("gap_pts"))


MARKET_CONCENTRATION_SQL = f"""
WITH {S.SETTLED_USERS},
g AS (SELECT country, count(*) AS items, count(*) FILTER (WHERE is_returned) AS returned,
        sum(price) AS revenue FROM settled_u GROUP BY 1),
x AS (SELECT *, {S.pct('returned', 'items')} AS rate,
        {S.pct('sum(returned) OVER ()', 'sum(items) OVER ()')} AS overall,
        {S.pct('revenue', 'sum(revenue) OVER ()')} AS share FROM g)
SELECT country, {S.r('revenue')} AS revenue, {S.r('share')} AS revenue_share_pct, items,
  {S.r('rate')} AS return_rate_pct, {S.r('overall')} AS overall_rate_pct,
  {S.r('rate - overall')} AS gap_pts
FROM x
"""


def market_share_monthly(spark: SparkSession, base_dir: str,
                         scope: AuditScope = DEFAULT_SCOPE,
                         country: str = FOCUS_COUNTRY) -> DataFrame:
    """A country's share of each month's revenue across all countries.

    Month totals include every item, whatever its customer; the country's part is taken
    with conditional aggregates in the same pass.
    """
    base = settled_items(Shop.load(spark, base_dir), scope, users="left")
    in_market = F.col("country") == country
    g = base.groupBy(_period()).agg(
        F.count_distinct(F.when(in_market, F.col("order_id"))).alias("market_orders"),
        F.coalesce(F.sum(F.when(in_market, F.col("price"))), F.lit(0)).alias("market_revenue"),
        F.sum("price").alias("month_revenue"))
    return g.select("period", "market_orders", r2("market_revenue").alias("market_revenue"),
                    r2("month_revenue").alias("month_revenue"),
                    r2(pct("market_revenue", "month_revenue")).alias("market_share_pct"))


MARKET_SHARE_MONTHLY_SQL = f"""
WITH {S.SETTLED_USERS},
g AS (SELECT strftime(delivered_at, '%Y-%m') AS period,
        count(DISTINCT order_id) FILTER (WHERE country = 'China') AS market_orders,
        coalesce(sum(price) FILTER (WHERE country = 'China'), 0) AS market_revenue,
        sum(price) AS month_revenue FROM settled_u GROUP BY 1)
SELECT period, market_orders, {S.r('market_revenue')} AS market_revenue,
  {S.r('month_revenue')} AS month_revenue,
  {S.r(S.pct('market_revenue', 'month_revenue'))} AS market_share_pct
FROM g
"""


def market_gap_vs_overall(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Each country-month's return rate minus the whole-window overall return rate."""
    base = settled_items(Shop.load(spark, base_dir), scope, users="left")
    g = base.groupBy("country", _period()).agg(M.items(), M.returned())
    g = g.withColumns({
        "rate": M.return_rate_pct(),
        "overall": pct(F.sum("returned").over(all_rows()), F.sum("items").over(all_rows()))})
    return g.select("country", "period", "items", r2("rate").alias("return_rate_pct"),
                    r2("overall").alias("overall_rate_pct"),
                    r2(F.col("rate") - F.col("overall")).alias("gap_pts"))


MARKET_GAP_VS_OVERALL_SQL = f"""
WITH {S.SETTLED_USERS},
g AS (SELECT country, strftime(delivered_at, '%Y-%m') AS period, count(*) AS items,
        count(*) FILTER (WHERE is_returned) AS returned FROM settled_u GROUP BY 1, 2),
x AS (SELECT *, {S.pct('returned', 'items')} AS rate,
        {S.pct('sum(returned) OVER ()', 'sum(items) OVER ()')} AS overall FROM g)
SELECT country, period, items, {S.r('rate')} AS return_rate_pct,
  {S.r('overall')} AS overall_rate_pct, {S.r('rate - overall')} AS gap_pts
FROM x
"""


def return_savings_per_point(spark: SparkSession, base_dir: str,
                             scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Per country, the monthly saving from one point less of return rate.

    saving = mean monthly revenue x 0.01 x return-cost rate.
    """
    base = settled_items(Shop.load(spark, base_dir), scope, users="left")
    monthly = base.groupBy("country", _period()).agg(M.revenue())
    g = monthly.groupBy("country").agg(
        F.count(F.lit(1)).alias("months"),
        safe_div(F.sum("revenue"), F.count("revenue")).alias("mean_rev"))
    return g.select("country", "months", r2("mean_rev").alias("mean_monthly_revenue"),
                    r2(F.col("mean_rev") * 0.01 * scope.return_cost_rate).alias("saving_per_point"))


RETURN_SAVINGS_PER_POINT_SQL = f"""
WITH {S.SETTLED_USERS},
m AS (SELECT country, strftime(delivered_at, '%Y-%m') AS period, sum(price) AS revenue
      FROM settled_u GROUP BY 1, 2),
g AS (SELECT country, count(*) AS months, {S.div('sum(revenue)', 'count(revenue)')} AS mean_rev
      FROM m GROUP BY 1)
SELECT country, months, {S.r('mean_rev')} AS mean_monthly_revenue,
  {S.r('mean_rev * 0.01 * 0.15')} AS saving_per_point
FROM g
"""


def low_return_streaks(spark: SparkSession, base_dir: str,
                       scope: AuditScope = DEFAULT_SCOPE, target: float = 25.0) -> DataFrame:
    """Per country, the longest run of consecutive months with return rate under ``target``.

    A month without items, or at or above the target, ends a run; ties go to the earliest
    run.  Runs are found over country-month rows, at most one per month per country.
    """
    base = settled_items(Shop.load(spark, base_dir), scope, users="left")
    start_year = scope.start.year
    m = (base.groupBy("country", F.year("delivered_at").alias("year"),
                      F.month("delivered_at").alias("month"))
         .agg(M.items(), M.returned())
         .withColumn("t", (F.col("year") - start_year) * 12 + F.col("month") - 1)
         .withColumn("ok", M.return_rate_pct() < target))
    best = longest_runs(m, "country", "t", "ok")

    def label(t):
        return F.format_string("%04d-%02d", F.floor(t / 12) + start_year, t % 12 + 1)

    return best.select(
        "country", F.col("run_length").alias("longest_streak"),
        F.when(F.col("run_length") > 0, label(F.col("run_start"))).alias("streak_start"),
        F.when(F.col("run_length") > 0, label(F.col("run_end"))).alias("streak_end"))


LOW_RETURN_STREAKS_SQL = f"""
WITH {S.SETTLED_USERS},
m AS (SELECT country, (year(delivered_at) - 2025) * 12 + month(delivered_at) - 1 AS t,
        {S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)')} < 25 AS ok
      FROM settled_u GROUP BY 1, 2),
k AS (SELECT country, t, t - row_number() OVER (PARTITION BY country ORDER BY t) AS grp FROM m WHERE ok),
runs AS (SELECT country, count(*) AS len, min(t) AS s, max(t) AS e FROM k GROUP BY country, grp),
best AS (SELECT country, arg_max(len, (len, -s)) AS len, arg_max(s, (len, -s)) AS s,
           arg_max(e, (len, -s)) AS e FROM runs GROUP BY 1),
c AS (SELECT DISTINCT country FROM m)
SELECT c.country, coalesce(best.len, 0)::BIGINT AS longest_streak,
  CASE WHEN best.len > 0 THEN printf('%04d-%02d', 2025 + best.s // 12, best.s % 12 + 1) END AS streak_start,
  CASE WHEN best.len > 0 THEN printf('%04d-%02d', 2025 + best.e // 12, best.e % 12 + 1) END AS streak_end
FROM c LEFT JOIN best ON c.country IS NOT DISTINCT FROM best.country
"""


def market_return_stability(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE,
                            threshold: float = 25.0) -> DataFrame:
    """Each market's best and worst month, mean and trend of the monthly return rate.

    Shows which markets are under control.  Every month with items weighs the same, ties go
    to the earliest month, and the trend is a least-squares slope in points per calendar
    month (NULL with fewer than two months).
    """
    months = (settled_items(Shop.load(spark, base_dir), scope, users="left")
              .groupBy("country", _period(), ((F.year("delivered_at") - scope.start.year) * 12
                                              + F.month("delivered_at")).alias("t"))
              .agg(M.items(), M.returned()).withColumn("rate", M.return_rate_pct()))
    found = F.struct("period", "rate")
    g = months.groupBy("country").agg(
        F.sum("items").alias("items"), F.count(F.lit(1)).alias("months"),
        F.min_by(found, F.struct("rate", "t")).alias("best"),
        F.max_by(found, F.struct(F.col("rate"), -F.col("t"))).alias("worst"),
        F.avg("rate").alias("mean_rate"), F.count_if(F.col("rate") > threshold).alias("months_above"),
        F.regr_slope("rate", F.col("t").cast("double")).alias("slope"))
    return g.select(
        "country", "items", "months", F.col("best.period").alias("best_period"), r2("best.rate").alias("best_rate_pct"),
        F.col("worst.period").alias("worst_period"), r2("worst.rate").alias("worst_rate_pct"),
        r2("mean_rate").alias("mean_rate_pct"), "months_above",
        F.when(F.col("months") > 1, r2("slope", 4)).alias("slope_pts_per_month"))


MARKET_RETURN_STABILITY_SQL = f"""
WITH {S.SETTLED_USERS},
m AS (SELECT country, strftime(delivered_at, '%Y-%m') AS period, count(*) AS items,
        year(delivered_at) * 12 + month(delivered_at) AS t,
        {S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)')} AS rate
      FROM settled_u GROUP BY 1, 2, 4)
SELECT country, sum(items)::BIGINT AS items, count(*) AS months,
  arg_min(period, (rate, t)) AS best_period, {S.r('min(rate)')} AS best_rate_pct,
  arg_min(period, (-rate, t)) AS worst_period, {S.r('max(rate)')} AS worst_rate_pct,
  {S.r('avg(rate)')} AS mean_rate_pct, count(*) FILTER (WHERE rate > 25) AS months_above,
  CASE WHEN count(*) > 1 THEN {S.r('regr_slope(rate, t::DOUBLE)', 4)} END AS slope_pts_per_month
FROM m GROUP BY 1
"""
