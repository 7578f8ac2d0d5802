"""Which customer groups, products and markets return more than others, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import pct, period_label, r2, safe_div
from shopaudit.operators.sales import USER_ATTRIBUTES, settled_items
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.plans.returns import price_kind
from shopaudit.session import storage_root
from shopaudit.sources.tables import Shop


def by_dimension(**values: Column) -> Column:
    """Repeats a row once for each named dimension, as struct ``(dimension, value)``."""
    return F.explode(F.array(*(F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("value"))
                               for name, value in values.items())))


def return_rate_confidence(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE,
                           z: float = 1.96) -> DataFrame:
    """Monthly return rate of each country, gender and channel with its confidence interval.

    ``verdict`` is ``higher`` or ``lower`` only where the whole Wilson score interval lies on
    one side of the overall rate; anything else may be chance.
    """
    groups = (settled_items(Shop.load(spark, base_dir), scope, users="left")
              .select("is_returned", period_label("delivered_at").alias("period"),
                      by_dimension(**{c: F.col(c) for c in USER_ATTRIBUTES}).alias("d"))
              .groupBy("d.dimension", "d.value", "period").agg(M.items(), M.returned()))
    everyone = Window.partitionBy("dimension")      # segments x months; every dimension holds all items
    n, p, zz = F.col("items").cast("double"), F.col("p"), z * z
    middle = p + zz / (2 * n)
    reach = z * F.sqrt(p * (1 - p) / n + zz / (4 * n * n))
    g = groups.withColumn("p", safe_div("returned", "items")).withColumns({
        "low": F.when(p == 0, 0.0).otherwise((middle - reach) / (1 + zz / n) * 100),
        "high": F.when(p == 1, 100.0).otherwise((middle + reach) / (1 + zz / n) * 100),
        "overall": pct(F.sum("returned").over(everyone), F.sum("items").over(everyone))})
    return g.select(
        "dimension", "value", "period", "items", "returned", r2(p * 100).alias("return_rate_pct"),
        r2("low").alias("low_pct"), r2("high").alias("high_pct"), r2("overall").alias("overall_rate_pct"),
        F.when(F.col("low") > F.col("overall"), "higher").when(F.col("high") < F.col("overall"), "lower")
        .otherwise("unclear").alias("verdict"))


RETURN_RATE_CONFIDENCE_SQL = f"""
WITH {S.SETTLED_USERS},
d AS (SELECT 'country' AS dimension, country AS value, delivered_at, is_returned FROM settled_u
      UNION ALL SELECT 'gender', gender, delivered_at, is_returned FROM settled_u
      UNION ALL SELECT 'traffic_source', traffic_source, delivered_at, is_returned FROM settled_u),
g AS (SELECT dimension, value, strftime(delivered_at, '%Y-%m') AS period, count(*) AS items,
        count(*) FILTER (WHERE is_returned) AS returned FROM d GROUP BY 1, 2, 3),
p AS (SELECT *, returned::DOUBLE / items AS p, items::DOUBLE AS n,
        (SELECT {S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)')} FROM settled) AS overall FROM g),
w AS (SELECT *,
        CASE WHEN p = 0 THEN 0 ELSE 100 * (p + 3.8416 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 3.8416 / (4 * n * n))) / (1 + 3.8416 / n) END AS low,
        CASE WHEN p = 1 THEN 100 ELSE 100 * (p + 3.8416 / (2 * n) + 1.96 * sqrt(p * (1 - p) / n + 3.8416 / (4 * n * n))) / (1 + 3.8416 / n) END AS high
      FROM p)
SELECT dimension, value, period, items, returned, {S.r('p * 100.0')} AS return_rate_pct, {S.r('low')} AS low_pct,
  {S.r('high')} AS high_pct, {S.r('overall')} AS overall_rate_pct,
  CASE WHEN low > overall THEN 'higher' WHEN high < overall THEN 'lower' ELSE 'unclear' END AS verdict
FROM w
"""


def brasil_low_return_drivers(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE,
                              country: str = "Brasil",
                              focus: tuple[str, ...] = ("2025-11", "2025-12")) -> DataFrame:
    """What set a market's returns apart in the ``focus`` months from its other months.

    One row for each product, brand, gender, channel and price kind.  Contributions of a
    dimension add up to the difference between the two return rates, so the largest ones name
    what drove it.
    """
    shop = Shop.load(spark, base_dir)
    # Customers are filtered in their scan, before any item is joined.
    shop = shop.replacing(users=shop.users.where(F.col("country") == country))
    in_focus = period_label("delivered_at").isin(*focus)
    groups = (settled_items(shop, scope, users="inner")
              .select("is_returned", in_focus.alias("focus"),
                      by_dimension(product=F.col("product_id"), brand=F.col("brand"), gender=F.col("gender"),
                                   traffic_source=F.col("traffic_source"), price_kind=price_kind()).alias("d"))
              .groupBy("d.dimension", "d.value").agg(
                  F.count_if("focus").alias("items_focus"),
                  F.count_if(F.col("focus") & F.col("is_returned")).alias("returned_focus"),
                  F.count_if(~F.col("focus")).alias("items_other"),
                  F.count_if(~F.col("focus") & F.col("is_returned")).alias("returned_other")))
    storage_root(spark)
    groups = groups.checkpoint()                    # read twice
    totals = groups.groupBy("dimension").agg(*[F.sum(f"items_{p}").alias(f"all_{p}") for p in ("focus", "other")])
    return groups.join(F.broadcast(totals), "dimension").select(            # one row per dimension
        "dimension", "value", "items_focus", "returned_focus", "items_other", "returned_other",
        r2(pct("items_focus", "all_focus")).alias("share_focus_pct"),
        r2(pct("items_other", "all_other")).alias("share_other_pct"),
        r2((safe_div("returned_focus", "all_focus") - safe_div("returned_other", "all_other")) * 100)
        .alias("contribution_pts"))


BRASIL_LOW_RETURN_DRIVERS_SQL = f"""
WITH {S.SETTLED_USERS},
s AS (SELECT *, strftime(delivered_at, '%Y-%m') IN ('2025-11', '2025-12') AS focus,
        CASE WHEN price IS NULL OR retail_price IS NULL THEN 'unknown' WHEN price = 0 THEN 'free'
             WHEN price < retail_price THEN 'discounted' WHEN price = retail_price THEN 'full'
             ELSE 'above_list' END AS price_kind
      FROM settled_u WHERE country = 'Brasil'),
d AS (SELECT 'product' AS dimension, product_id::VARCHAR AS value, focus, is_returned FROM s
      UNION ALL SELECT 'brand', brand, focus, is_returned FROM s
      UNION ALL SELECT 'gender', gender, focus, is_returned FROM s
      UNION ALL SELECT 'traffic_source', traffic_source, focus, is_returned FROM s
      UNION ALL SELECT 'price_kind', price_kind, focus, is_returned FROM s),
t AS (SELECT count(*) FILTER (WHERE focus) AS f, count(*) FILTER (WHERE NOT focus) AS o FROM s),
g AS (SELECT dimension, value, count(*) FILTER (WHERE focus) AS items_focus,
        count(*) FILTER (WHERE focus AND is_returned) AS returned_focus,
        count(*) FILTER (WHERE NOT focus) AS items_other,
        count(*) FILTER (WHERE NOT focus AND is_returned) AS returned_other FROM d GROUP BY 1, 2)
SELECT g.*, {S.r(S.pct('items_focus', 'f'))} AS share_focus_pct, {S.r(S.pct('items_other', 'o'))} AS share_other_pct,
  {S.r(f"({S.div('returned_focus', 'f')} - {S.div('returned_other', 'o')}) * 100")} AS contribution_pts
FROM g, t
"""
