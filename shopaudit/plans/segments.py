"""Customer segments: gender, acquisition channel, and volume-without-profit flags.

Segment frames are aggregated first; shares, means and overall figures are then taken with
windows over the aggregated rows, whose number is bounded by the number of segments, not
by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import pct, r2
from shopaudit.operators.ranking import sort_small
from shopaudit.operators.sales import settled_items
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.sources.tables import Shop


def all_rows():
    """A window over every row of a frame; used only on aggregated, bounded frames."""
    return Window.partitionBy()



def _segment_sums(shop: Shop, scope: AuditScope, users: str, *keys, with_orders=False):
    base = settled_items(shop, scope, users=users)
    return base.groupBy(*keys).agg(*M.sales_sums(with_orders))


def gender_margin_share(spark: SparkSession, base_dir: str,
                        scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Revenue, revenue share, gross margin and orders per gender (known customers only)."""
    g = _segment_sums(Shop.load(spark, base_dir), scope, "inner", "gender", with_orders=True)
    g = g.withColumn("share", pct("revenue", F.sum("revenue").over(all_rows())))
    g = sort_small(g, F.col("revenue").desc_nulls_last(), F.col("gender").asc_nulls_first())
    return g.select("gender", r2("revenue").alias("revenue"),
                    r2("share").alias("revenue_share_pct"),
                    r2(M.gross_margin_pct()).alias("gross_margin_pct"), "orders")


GENDER_MARGIN_SHARE_SQL = f"""
WITH {S.SETTLED},
g AS (SELECT u.gender, {S.SUMS}, count(DISTINCT order_id) AS orders
      FROM settled s JOIN users u ON u.id = s.user_id GROUP BY 1)
SELECT gender, {S.r('revenue')} AS revenue,
  {S.r(S.pct('revenue', 'sum(revenue) OVER ()'))} AS revenue_share_pct,
  {S.r(S.pct('margin', 'revenue'))} AS gross_margin_pct, orders
FROM g ORDER BY revenue DESC
"""


def gender_segment_profile(spark: SparkSession, base_dir: str,
                           scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Per gender: margin, revenue share, return rate and first-to-last-month revenue growth."""
    shop = Shop.load(spark, base_dir)
    monthly = (settled_items(shop, scope, users="left")
               .groupBy("gender", F.date_format("delivered_at", "yyyy-MM").alias("period"))
               .agg(*M.sales_sums()))
    g = monthly.groupBy("gender").agg(
        *M.resum(),
        F.min_by("revenue", "period").alias("first_rev"),
        F.max_by("revenue", "period").alias("last_rev"))
    return g.select(
        "gender", r2("revenue").alias("revenue"),
        r2(pct("revenue", F.sum("revenue").over(all_rows()))).alias("revenue_share_pct"),
        r2(M.gross_margin_pct()).alias("gross_margin_pct"),
        r2(M.return_rate_pct()).alias("return_rate_pct"),
        r2(pct(F.col("last_rev") - F.col("first_rev"), "first_rev")).alias("revenue_growth_pct"))


GENDER_SEGMENT_PROFILE_SQL = f"""
WITH {S.SETTLED_USERS},
m AS (SELECT gender, strftime(delivered_at, '%Y-%m') AS period, {S.SUMS} FROM settled_u GROUP BY 1, 2),
g AS (SELECT gender, sum(items) AS items, sum(returned) AS returned, sum(revenue) AS revenue,
        sum(margin) AS margin, arg_min(revenue, period) AS first_rev, arg_max(revenue, period) AS last_rev
      FROM m GROUP BY 1)
SELECT gender, {S.r('revenue')} AS revenue,
  {S.r(S.pct('revenue', 'sum(revenue) OVER ()'))} AS revenue_share_pct,
  {S.r(S.pct('margin', 'revenue'))} AS gross_margin_pct,
  {S.r(S.pct('returned', 'items'))} AS return_rate_pct,
  {S.r(S.pct('last_rev - first_rev', 'first_rev'))} AS revenue_growth_pct
FROM g
"""


def segment_gap(sums: DataFrame, by: str, a: str, b: str) -> DataFrame:
    """Margin and return-rate gaps, in points, between segments ``a`` and ``b`` of ``by``."""
    rates = sums.select(by, M.gross_margin_pct().alias("m"), M.return_rate_pct().alias("r"))

    def pick(value, c):
        return F.max(F.when(F.col(by) == value, F.col(c)))

    g = rates.agg(pick(a, "m").alias("ma"), pick(b, "m").alias("mb"),
                  pick(a, "r").alias("ra"), pick(b, "r").alias("rb"))
    return g.select(
        r2("ma").alias("margin_a_pct"), r2("mb").alias("margin_b_pct"),
        r2(F.col("ma") - F.col("mb")).alias("margin_gap_pts"),
        r2("ra").alias("return_a_pct"), r2("rb").alias("return_b_pct"),
        r2(F.col("ra") - F.col("rb")).alias("return_gap_pts"))


def gender_gap(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE,
               a: str = "F", b: str = "M") -> DataFrame:
    """Gross-margin and return-rate gap between female and male customers."""
    sums = _segment_sums(Shop.load(spark, base_dir), scope, "left", "gender")
    return segment_gap(sums, "gender", a, b)


GENDER_GAP_SQL = f"""
WITH {S.SETTLED_USERS},
g AS (SELECT gender, {S.pct('sum(price - cost)', 'sum(price)')} AS m,
        {S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)')} AS r
      FROM settled_u GROUP BY 1),
p AS (SELECT max(m) FILTER (WHERE gender = 'F') AS ma, max(m) FILTER (WHERE gender = 'M') AS mb,
        max(r) FILTER (WHERE gender = 'F') AS ra, max(r) FILTER (WHERE gender = 'M') AS rb FROM g)
SELECT {S.r('ma')} AS margin_a_pct, {S.r('mb')} AS margin_b_pct, {S.r('ma - mb')} AS margin_gap_pts,
  {S.r('ra')} AS return_a_pct, {S.r('rb')} AS return_b_pct, {S.r('ra - rb')} AS return_gap_pts
FROM p
"""


def gender_mix_what_if(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE,
                       segment: str = "F", target_share: float = 0.5) -> DataFrame:
    """Overall gross margin if ``segment`` made up ``target_share`` of revenue.

    Each segment keeps its own margin; the other segments' shares are scaled pro rata so
    the shares still sum to one.
    """
    g = _segment_sums(Shop.load(spark, base_dir), scope, "left", "gender")
    is_target = F.col("gender").eqNullSafe(F.lit(segment))
    g = g.select(
        is_target.alias("is_target"),
        M.safe_div("revenue", F.sum("revenue").over(all_rows())).alias("s"),
        M.safe_div("margin", "revenue").alias("m"))
    g = g.withColumn("s_target", F.sum(F.when(F.col("is_target"), F.col("s")).otherwise(0.0))
                     .over(all_rows()))
    new_share = F.when(F.col("is_target"), F.lit(float(target_share))).otherwise(
        F.col("s") * ((1.0 - target_share) / (1.0 - F.col("s_target"))))
    agg = g.agg(F.max("s_target").alias("s_target"),
                (F.sum(F.col("s") * F.col("m")) * 100.0).alias("current"),
                (F.sum(new_share * F.col("m")) * 100.0).alias("new"))
    return agg.select(
        r2(F.col("s_target") * 100.0).alias("current_share_pct"),
        r2("current").alias("current_margin_pct"),
        r2(F.lit(float(target_share)) * 100.0).alias("target_share_pct"),
        r2("new").alias("new_margin_pct"),
        r2(F.col("new") - F.col("current")).alias("change_pts"))


GENDER_MIX_WHAT_IF_SQL = f"""
WITH {S.SETTLED_USERS},
g AS (SELECT gender IS NOT DISTINCT FROM 'F' AS is_target, sum(price) AS revenue,
        sum(price - cost) AS margin FROM settled_u GROUP BY gender),
s AS (SELECT is_target, {S.div('revenue', 'sum(revenue) OVER ()')} AS s, {S.div('margin', 'revenue')} AS m FROM g),
t AS (SELECT *, sum(CASE WHEN is_target THEN s ELSE 0.0 END) OVER () AS s_target FROM s),
a AS (SELECT max(s_target) AS s_target, sum(s * m) * 100.0 AS cur,
        sum(CASE WHEN is_target THEN 0.5 ELSE s * ((1.0 - 0.5) / (1.0 - s_target)) END * m) * 100.0 AS new
      FROM t)
SELECT {S.r('s_target * 100.0')} AS current_share_pct, {S.r('cur')} AS current_margin_pct,
  {S.r('0.5 * 100.0')} AS target_share_pct, {S.r('new')} AS new_margin_pct,
  {S.r('new - cur')} AS change_pts
FROM a
"""


def january_channel_returns(spark: SparkSession, base_dir: str,
                            scope: AuditScope = DEFAULT_SCOPE, month: int = 1) -> DataFrame:
    """Return rate of each customer acquisition channel in one calendar month of every year.

    The channel is the customer's, and no channel is filtered out.
    """
    base = (settled_items(Shop.load(spark, base_dir), scope, users="inner")
            .where(F.month("delivered_at") == month))
    g = (base.groupBy(F.year("delivered_at").alias("year"), F.month("delivered_at").alias("month"),
                      "traffic_source")
         .agg(M.items(), M.returned())
         .select("year", "month", "traffic_source", "items",
                 r2(M.return_rate_pct()).alias("return_rate_pct")))
    return sort_small(g, "year", F.col("return_rate_pct").desc(), "traffic_source")


JANUARY_CHANNEL_RETURNS_SQL = f"""
WITH {S.SETTLED}
SELECT year(delivered_at)::INT AS year, month(delivered_at)::INT AS month, u.traffic_source,
  count(*) AS items,
  {S.r(S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)'))} AS return_rate_pct
FROM settled s JOIN users u ON u.id = s.user_id
WHERE month(delivered_at) = 1
GROUP BY 1, 2, 3 ORDER BY 1, 5 DESC
"""


def channel_vs_all_returns(spark: SparkSession, base_dir: str,
                           scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Each channel's monthly return rate beside the pooled rate of all channels that month."""
    base = settled_items(Shop.load(spark, base_dir), scope, users="left")
    g = (base.groupBy(F.date_format("delivered_at", "yyyy-MM").alias("period"), "traffic_source")
         .agg(M.items(), M.returned()))
    month = Window.partitionBy("period")
    g = g.withColumns({
        "rate": M.return_rate_pct(),
        "all_rate": pct(F.sum("returned").over(month), F.sum("items").over(month))})
    return g.select("period", "traffic_source", "items", "returned",
                    r2("rate").alias("return_rate_pct"), r2("all_rate").alias("all_rate_pct"),
                    r2(F.col("rate") - F.col("all_rate")).alias("gap_pts"))


CHANNEL_VS_ALL_RETURNS_SQL = f"""
WITH {S.SETTLED_USERS},
g AS (SELECT strftime(delivered_at, '%Y-%m') AS period, traffic_source, count(*) AS items,
        count(*) FILTER (WHERE is_returned) AS returned FROM settled_u GROUP BY 1, 2),
x AS (SELECT *, {S.pct('returned', 'items')} AS rate,
        {S.pct('sum(returned) OVER (PARTITION BY period)', 'sum(items) OVER (PARTITION BY period)')} AS all_rate
      FROM g)
SELECT period, traffic_source, items, returned, {S.r('rate')} AS return_rate_pct,
  {S.r('all_rate')} AS all_rate_pct, {S.r('rate - all_rate')} AS gap_pts
FROM x
"""


def country_channel_returns(spark: SparkSession, base_dir: str,
                            scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Return rate and items for every country and acquisition channel pair present."""
    g = _segment_sums(Shop.load(spark, base_dir), scope, "left", "country", "traffic_source")
    return g.select("country", "traffic_source", "items", "returned",
                    r2(M.return_rate_pct()).alias("return_rate_pct"))


COUNTRY_CHANNEL_RETURNS_SQL = f"""
WITH {S.SETTLED_USERS}
SELECT country, traffic_source, count(*) AS items, count(*) FILTER (WHERE is_returned) AS returned,
  {S.r(S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)'))} AS return_rate_pct
FROM settled_u GROUP BY 1, 2
"""

SEGMENT_DIMENSIONS = ("country", "gender", "traffic_source")


def volume_without_profit(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE,
                          dimensions: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Flag segments selling above their dimension's mean revenue at a below-overall net margin.

    One grouping-sets aggregation computes every dimension's segments and the overall row
    in a single pass over the items.
    """
    base = settled_items(Shop.load(spark, base_dir), scope, users="left")
    sets = [[F.col(d)] for d in dimensions] + [[]]
    g = base.groupingSets(sets, *dimensions).agg(*M.sales_sums(), F.grouping_id().alias("gid"))
    g = M.with_sales_rates(g, scope.return_cost_rate)
    full = (1 << len(dimensions)) - 1
    dim_name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dimensions):
        gid = full ^ (1 << (len(dimensions) - 1 - i))
        dim_name = F.when(F.col("gid") == gid, F.lit(d)).otherwise(dim_name)
        value = F.when(F.col("gid") == gid, F.col(d)).otherwise(value)
    overall = F.max(F.when(F.col("gid") == full, F.col("net_margin_pct"))).over(all_rows())
    g = g.withColumns({"dimension": dim_name, "value": value, "overall": overall})
    g = (g.where(F.col("gid") != full)
         .withColumn("mean_revenue", F.avg(F.col("revenue").cast("double"))
                     .over(Window.partitionBy("dimension"))))
    flagged = F.coalesce((F.col("revenue") > F.col("mean_revenue"))
                         & (F.col("net_margin_pct") < F.col("overall")), F.lit(False))
    return g.select("dimension", "value", r2("revenue").alias("revenue"),
                    r2("net_margin_pct").alias("net_margin_pct"),
                    r2("mean_revenue").alias("mean_revenue"),
                    r2("overall").alias("overall_net_pct"), flagged.alias("flagged"))


VOLUME_WITHOUT_PROFIT_SQL = f"""
WITH {S.SETTLED_USERS},
seg AS (
  SELECT 'country' AS dimension, country AS value, {S.SUMS} FROM settled_u GROUP BY 2
  UNION ALL SELECT 'gender', gender, {S.SUMS} FROM settled_u GROUP BY 2
  UNION ALL SELECT 'traffic_source', traffic_source, {S.SUMS} FROM settled_u GROUP BY 2
),
ov AS (SELECT {S.net_pct()} AS overall FROM (SELECT {S.SUMS} FROM settled_u)),
x AS (SELECT seg.*, {S.net_pct()} AS net, avg(revenue::DOUBLE) OVER (PARTITION BY dimension) AS mean_rev,
        ov.overall FROM seg, ov)
SELECT dimension, value, {S.r('revenue')} AS revenue, {S.r('net')} AS net_margin_pct,
  {S.r('mean_rev')} AS mean_revenue, {S.r('overall')} AS overall_net_pct,
  coalesce(revenue > mean_rev AND net < overall, false) AS flagged
FROM x
"""
