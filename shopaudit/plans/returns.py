"""What returns cost: monthly, seasonal and per-category returns-impact reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import band, elapsed_days, pct, r2
from shopaudit.operators.ranking import sort_small, top_k_per_group
from shopaudit.operators.sales import settled_items
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.sources.tables import Shop


def monthly_sales(base: DataFrame, rate: float, *keys: str, with_orders: bool = False,
                  ts: str = "delivered_at") -> DataFrame:
    """Sales sums and unrounded rates per calendar month of ``ts`` (plus ``keys``)."""
    sums = (base.groupBy(*keys, F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(*M.sales_sums(with_orders)))
    return M.with_sales_rates(sums, rate)


def _label(df: DataFrame) -> DataFrame:
    return df.withColumn("period", F.format_string("%04d-%02d", "year", "month"))


IMPACT_RATES = ("gross_margin_pct", "return_rate_pct", "return_cost", "net_margin_pct")


def impact_of(base: DataFrame, scope: AuditScope) -> DataFrame:
    """The monthly returns impact of a settled base, however it was read."""
    m = monthly_sales(base, scope.return_cost_rate)
    return sort_small(m.select(
        F.format_string("%04d", "year").alias("year"), F.format_string("%02d", "month").alias("month"),
        "items", *[r2(c).alias(c) for c in IMPACT_RATES]), "year", "month")


def returns_impact(shop: Shop, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    return impact_of(settled_items(shop, scope), scope)


def returns_impact_monthly(spark: SparkSession, base_dir: str,
                           scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Per month of order delivery: items, gross margin, return rate, return cost, net margin.

    Year and month are text (``2025``, ``01``).  Return cost is returned items times the mean
    price of all the month's items times the return-cost rate.
    """
    return returns_impact(Shop.load(spark, base_dir), scope)


RETURNS_IMPACT_MONTHLY_SQL = f"""
WITH {S.SETTLED},
m AS (
  SELECT year(delivered_at) AS y, month(delivered_at) AS mo, {S.SUMS}
  FROM settled GROUP BY 1, 2
)
SELECT printf('%04d', y) AS year, printf('%02d', mo) AS month, items,
  {S.r(S.pct('margin', 'revenue'))} AS gross_margin_pct,
  {S.r(S.pct('returned', 'items'))} AS return_rate_pct,
  {S.r(S.return_cost())} AS return_cost,
  {S.r(S.net_pct())} AS net_margin_pct
FROM m ORDER BY 1, 2
"""


def return_seasonality(spark: SparkSession, base_dir: str,
                       scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly return rate, gross margin and net margin, labelled ``yyyy-MM``."""
    m = monthly_sales(settled_items(Shop.load(spark, base_dir), scope), scope.return_cost_rate)
    return sort_small(_label(m).select(
        "period",
        r2("return_rate_pct").alias("return_rate_pct"),
        r2("gross_margin_pct").alias("gross_margin_pct"),
        r2("net_margin_pct").alias("net_margin_pct")), "period")


RETURN_SEASONALITY_SQL = f"""
WITH {S.SETTLED},
m AS (SELECT strftime(delivered_at, '%Y-%m') AS period, {S.SUMS} FROM settled GROUP BY 1)
SELECT period,
  {S.r(S.pct('returned', 'items'))} AS return_rate_pct,
  {S.r(S.pct('margin', 'revenue'))} AS gross_margin_pct,
  {S.r(S.net_pct())} AS net_margin_pct
FROM m ORDER BY 1
"""


def returns_impact_by_category(spark: SparkSession, base_dir: str,
                               scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """The monthly returns-impact figures for every product category in one pass."""
    scope = scope.with_category(None)
    base = settled_items(Shop.load(spark, base_dir), scope)
    m = monthly_sales(base, scope.return_cost_rate, "category")
    return m.select(
        "category", "year", "month", "items",
        r2("gross_margin_pct").alias("gross_margin_pct"),
        r2("return_rate_pct").alias("return_rate_pct"),
        r2("return_cost").alias("return_cost"),
        r2("net_margin_pct").alias("net_margin_pct"))


RETURNS_IMPACT_BY_CATEGORY_SQL = f"""
WITH {S.ITEMS},
b AS (
  SELECT i.sale_price AS price, p.cost, (i.status = 'Returned') AS is_returned,
         p.category, o.delivered_at
  FROM items i JOIN shop_orders o ON o.order_id = i.order_id
  JOIN products p ON p.id = i.product_id
  WHERE i.status IN ('Complete', 'Returned') AND {S.in_window('o.delivered_at')}
),
m AS (SELECT category, year(delivered_at)::INT AS year, month(delivered_at)::INT AS month, {S.SUMS}
      FROM b GROUP BY 1, 2, 3)
SELECT category, year, month, items,
  {S.r(S.pct('margin', 'revenue'))} AS gross_margin_pct,
  {S.r(S.pct('returned', 'items'))} AS return_rate_pct,
  {S.r(S.return_cost())} AS return_cost,
  {S.r(S.net_pct())} AS net_margin_pct
FROM m
"""


def returns_period_rollup(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Return figures at month, year and whole-window level.

    Rates are pooled over each row's items.  The return cost of a year or of the window
    is the sum of its months' costs (each month priced at its own mean), because the cost
    is not additive; the mean monthly cost divides that by the months with items.
    """
    m = monthly_sales(settled_items(Shop.load(spark, base_dir), scope), scope.return_cost_rate)
    rolled = (m.rollup("year", "month")
              .agg(*M.resum(), F.sum("return_cost").alias("total_return_cost"),
                   F.count(F.lit(1)).alias("months"),
                   F.grouping_id().alias("gid")))
    return rolled.select(
        F.when(F.col("gid") == 0, "month").when(F.col("gid") == 1, "year")
        .otherwise("all").alias("level"),
        "year", "month", "items", "returned",
        r2(M.return_rate_pct()).alias("return_rate_pct"),
        r2(M.gross_margin_pct()).alias("gross_margin_pct"),
        r2("total_return_cost").alias("total_return_cost"),
        r2(F.col("total_return_cost") / F.col("months")).alias("mean_monthly_return_cost"))


RETURNS_PERIOD_ROLLUP_SQL = f"""
WITH {S.SETTLED},
m AS (SELECT year(delivered_at)::INT AS year, month(delivered_at)::INT AS month, {S.SUMS}
      FROM settled GROUP BY 1, 2),
mc AS (SELECT *, {S.return_cost()} AS rc FROM m),
g AS (
  SELECT 'month' AS level, year, month, items, returned, revenue, margin, rc AS trc, 1 AS months FROM mc
  UNION ALL
  SELECT 'year', year, NULL, sum(items), sum(returned), sum(revenue), sum(margin), sum(rc), count(*) FROM mc GROUP BY year
  UNION ALL
  SELECT 'all', NULL, NULL, sum(items), sum(returned), sum(revenue), sum(margin), sum(rc), count(*) FROM mc
)
SELECT level, year, month, items::BIGINT AS items, returned::BIGINT AS returned,
  {S.r(S.pct('returned', 'items'))} AS return_rate_pct,
  {S.r(S.pct('margin', 'revenue'))} AS gross_margin_pct,
  {S.r('trc')} AS total_return_cost,
  {S.r('trc / months')} AS mean_monthly_return_cost
FROM g
"""

SENSITIVITY_RATES = (0.10, 0.15, 0.20)


def return_cost_sensitivity(spark: SparkSession, base_dir: str,
                            scope: AuditScope = DEFAULT_SCOPE,
                            rates: tuple[float, ...] = SENSITIVITY_RATES) -> DataFrame:
    """Whole-window net margin and margin points lost under several return-cost rates."""
    base = settled_items(Shop.load(spark, base_dir), scope)
    total = base.agg(*M.sales_sums())
    per_rate = total.withColumn("rate", F.explode(F.array(*[F.lit(float(x)) for x in rates])))
    cost = F.col("returned").cast("double") * M.mean_price() * F.col("rate")
    net = M.pct(F.col("margin").cast("double") - cost, F.col("revenue"))
    gross = M.gross_margin_pct()
    return per_rate.select(
        "rate", r2(gross).alias("gross_margin_pct"), r2(cost).alias("return_cost"),
        r2(net).alias("net_margin_pct"), r2(gross - net).alias("points_lost"))


RETURN_COST_SENSITIVITY_SQL = f"""
WITH {S.SETTLED},
t AS (SELECT {S.SUMS} FROM settled),
r AS (SELECT unnest([0.10, 0.15, 0.20])::DOUBLE AS rate),
x AS (SELECT rate, {S.pct('margin', 'revenue')} AS g,
        returned::DOUBLE * {S.div('revenue', 'priced')} * rate AS c,
        {S.pct('margin::DOUBLE - returned::DOUBLE * ' + S.div('revenue', 'priced') + ' * rate', 'revenue')} AS n
      FROM t, r)
SELECT rate, {S.r('g')} AS gross_margin_pct, {S.r('c')} AS return_cost,
  {S.r('n')} AS net_margin_pct, {S.r('g - n')} AS points_lost
FROM x
"""


def break_even_return_cost(spark: SparkSession, base_dir: str,
                           scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Per month, the return-cost rate at which the estimated net margin reaches zero."""
    m = monthly_sales(settled_items(Shop.load(spark, base_dir), scope), scope.return_cost_rate)
    denominator = F.col("returned").cast("double") * M.mean_price()
    return m.select(
        "year", "month", r2("margin").alias("gross_margin"), "returned",
        r2(F.when(denominator != 0, F.col("margin").cast("double") / denominator), 4)
        .alias("break_even_rate"))


BREAK_EVEN_RETURN_COST_SQL = f"""
WITH {S.SETTLED},
m AS (SELECT year(delivered_at)::INT AS year, month(delivered_at)::INT AS month, {S.SUMS}
      FROM settled GROUP BY 1, 2)
SELECT year, month, {S.r('margin')} AS gross_margin, returned::BIGINT AS returned,
  {S.r(S.div('margin', 'returned::DOUBLE * ' + S.div('revenue', 'priced')), 4)} AS break_even_rate
FROM m
"""


def monthly_return_rates(shop: Shop, scope: AuditScope) -> DataFrame:
    """Unrounded monthly return rates with their month index and label."""
    m = monthly_sales(settled_items(shop, scope), scope.return_cost_rate)
    return _label(m).withColumn("t", (F.col("year") - scope.start.year) * 12 + F.col("month") - 1)


def return_rate_variability(spark: SparkSession, base_dir: str,
                            scope: AuditScope = DEFAULT_SCOPE,
                            threshold: float = 25.0) -> DataFrame:
    """Best, worst and mean monthly return rate, and months above a threshold.

    Ties on a rate go to the earliest month.
    """
    m = monthly_return_rates(Shop.load(spark, base_dir), scope)
    rate = F.col("return_rate_pct")
    agg = m.agg(
        F.count(F.lit(1)).alias("months"),
        F.min_by(F.struct("period", rate.alias("r")), F.struct(rate, F.col("t"))).alias("best"),
        F.min_by(F.struct("period", rate.alias("r")), F.struct(-rate, F.col("t"))).alias("worst"),
        F.avg(rate).alias("mean_rate"),
        F.count_if(rate > threshold).alias("months_above"))
    return agg.select(
        "months", F.col("best.period").alias("best_period"),
        r2("best.r").alias("best_rate_pct"), F.col("worst.period").alias("worst_period"),
        r2("worst.r").alias("worst_rate_pct"), r2("mean_rate").alias("mean_rate_pct"),
        "months_above")


RETURN_RATE_VARIABILITY_SQL = f"""
WITH {S.SETTLED},
m AS (SELECT strftime(delivered_at, '%Y-%m') AS period, {S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)')} AS rate
      FROM settled GROUP BY 1)
SELECT count(*) AS months,
  arg_min(period, (rate, period)) AS best_period, {S.r('min(rate)')} AS best_rate_pct,
  arg_min(period, (-rate, period)) AS worst_period, {S.r('max(rate)')} AS worst_rate_pct,
  {S.r('avg(rate)')} AS mean_rate_pct,
  count(*) FILTER (WHERE rate > 25) AS months_above
FROM m
"""


def return_rate_trend(spark: SparkSession, base_dir: str,
                      scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Least-squares slope of the monthly return rate, in points per month.

    The month index counts calendar months from January of the window's first year, so a
    month without sales keeps its distance; the intercept is the fitted rate at index 0.
    """
    m = monthly_return_rates(Shop.load(spark, base_dir), scope)
    agg = m.agg(F.count(F.lit(1)).alias("months"),
                F.regr_slope("return_rate_pct", F.col("t").cast("double")).alias("slope"),
                F.regr_intercept("return_rate_pct", F.col("t").cast("double")).alias("icpt"))
    return agg.select("months", r2("slope", 4).alias("slope_pts_per_month"),
                      r2("icpt", 4).alias("intercept_pct"))


RETURN_RATE_TREND_SQL = f"""
WITH {S.SETTLED},
m AS (SELECT (year(delivered_at) - 2025) * 12 + month(delivered_at) - 1 AS t,
        {S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)')} AS rate
      FROM settled GROUP BY 1)
SELECT count(*) AS months, {S.r('regr_slope(rate, t::DOUBLE)', 4)} AS slope_pts_per_month,
  {S.r('regr_intercept(rate, t::DOUBLE)', 4)} AS intercept_pct
FROM m
"""


def product_month_sales(base: DataFrame, rate: float) -> DataFrame:
    return monthly_sales(base, rate, "product_id")


def alert_month_drilldown(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE,
                          threshold: float = 35.0) -> DataFrame:
    """Months whose return rate is above ``threshold``, with the products returned in them.

    Month totals are summed from the product-month sums (the shared aggregate is reused,
    not recomputed), and the flagged months, at most one row per month of the window, are
    broadcast back onto the product-month rows.
    """
    pm = (settled_items(Shop.load(spark, base_dir), scope)
          .groupBy("product_id", F.year("delivered_at").alias("year"),
                   F.month("delivered_at").alias("month"))
          .agg(M.items(), M.returned()))
    months = (pm.groupBy("year", "month")
              .agg(F.sum("items").alias("m_items"), F.sum("returned").alias("m_returned"))
              .withColumn("month_rate", M.pct("m_returned", "m_items"))
              .where(F.col("month_rate") > threshold))
    return (pm.where(F.col("returned") > 0)
            .join(F.broadcast(months), ["year", "month"])
            .select("year", "month", r2("month_rate").alias("month_rate_pct"), "product_id",
                    "items", "returned",
                    r2(M.return_rate_pct()).alias("product_rate_pct")))


ALERT_MONTH_DRILLDOWN_SQL = f"""
WITH {S.SETTLED},
pm AS (SELECT product_id, year(delivered_at)::INT AS year, month(delivered_at)::INT AS month,
         count(*) AS items, count(*) FILTER (WHERE is_returned) AS returned
       FROM settled GROUP BY 1, 2, 3),
mo AS (SELECT year, month, {S.pct('sum(returned)', 'sum(items)')} AS rate FROM pm GROUP BY 1, 2)
SELECT pm.year, pm.month, {S.r('mo.rate')} AS month_rate_pct, product_id, items, returned,
  {S.r(S.pct('returned', 'items'))} AS product_rate_pct
FROM pm JOIN mo ON pm.year = mo.year AND pm.month = mo.month
WHERE mo.rate > 35 AND returned > 0
"""


def product_returns(shop: Shop, scope: AuditScope) -> DataFrame:
    return (settled_items(shop, scope, products=True)
            .groupBy("product_id").agg(M.items(), M.returned())
            .withColumn("rate", M.return_rate_pct()))


def top_returned_products(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE, k: int = 3,
                          min_items: int = 1) -> DataFrame:
    """The ``k`` products with the highest return rate (ties: more items, then lower id)."""
    order = [F.col("rate").desc(), F.col("items").desc(), F.col("product_id").asc()]
    top = (product_returns(Shop.load(spark, base_dir), scope)
           .where(F.col("items") >= min_items).orderBy(*order).limit(k))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "items", "returned", r2("rate").alias("return_rate_pct"))


TOP_RETURNED_PRODUCTS_SQL = f"""
WITH {S.SETTLED},
p AS (SELECT product_id, count(*) AS items, count(*) FILTER (WHERE is_returned) AS returned,
        {S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)')} AS rate
      FROM settled GROUP BY 1)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY rate DESC, items DESC, product_id))::INT AS rank,
    product_id, items, returned, {S.r('rate')} AS return_rate_pct
  FROM p WHERE items >= 1) WHERE rank <= 3
"""


def product_return_alerts(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE,
                          threshold: float = 35.0) -> DataFrame:
    """Every product whose whole-window return rate is strictly above ``threshold``."""
    return (product_returns(Shop.load(spark, base_dir), scope)
            .where(F.col("rate") > threshold)
            .select("product_id", "items", "returned", r2("rate").alias("return_rate_pct")))


PRODUCT_RETURN_ALERTS_SQL = f"""
WITH {S.SETTLED},
p AS (SELECT product_id, count(*) AS items, count(*) FILTER (WHERE is_returned) AS returned,
        {S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)')} AS rate
      FROM settled GROUP BY 1)
SELECT product_id, items, returned, {S.r('rate')} AS return_rate_pct FROM p WHERE rate > 35
"""


def product_month_facts(spark: SparkSession, base_dir: str,
                        scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Product-by-month facts of settled items of every category, with exact decimal sums."""
    base = settled_items(Shop.load(spark, base_dir), scope.with_category(None))
    money = "decimal(28,2)"
    return (base.groupBy("product_id", F.year("delivered_at").alias("year"),
                         F.month("delivered_at").alias("month"), "category")
            .agg(M.items(), M.returned(), F.sum("price").cast(money).alias("revenue"),
                 F.sum("cost").cast(money).alias("cost_sum"),
                 F.sum(F.col("price") - F.col("cost")).cast(money).alias("margin")))


PRODUCT_MONTH_FACTS_SQL = f"""
WITH {S.ITEMS},
b AS (
  SELECT i.product_id, i.sale_price AS price, p.cost, i.status, p.category, o.delivered_at
  FROM items i JOIN shop_orders o ON o.order_id = i.order_id
  JOIN products p ON p.id = i.product_id
  WHERE i.status IN ('Complete', 'Returned') AND {S.in_window('o.delivered_at')}
)
SELECT product_id, year(delivered_at)::INT AS year, month(delivered_at)::INT AS month, category,
  count(*) AS items, count(*) FILTER (WHERE status = 'Returned') AS returned,
  sum(price)::DECIMAL(28,2) AS revenue, sum(cost)::DECIMAL(28,2) AS cost_sum,
  sum(price - cost)::DECIMAL(28,2) AS margin
FROM b GROUP BY 1, 2, 3, 4
"""


def write_product_month_facts(facts: DataFrame, path: str) -> None:
    """Write the facts partitioned by month, replacing only the months present in ``facts``."""
    (facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))


def return_delay_monthly(spark: SparkSession, base_dir: str,
                         scope: AuditScope = DEFAULT_SCOPE,
                         late_after_days: int = 30) -> DataFrame:
    """Days from order delivery to item return, per order delivery month."""
    base = (settled_items(Shop.load(spark, base_dir), scope, statuses=("Returned",))
            .where(F.col("item_returned_at").isNotNull())
            .withColumn("delay", elapsed_days("delivered_at", "item_returned_at")))
    return (base.groupBy(F.year("delivered_at").alias("year"),
                         F.month("delivered_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("returns"), F.avg("delay").alias("mean_delay"),
                 F.max("delay").alias("max_delay_days"),
                 F.count_if(F.col("delay") > late_after_days).alias("late_returns"))
            .select("year", "month", "returns", r2("mean_delay").alias("mean_delay_days"),
                    "max_delay_days", "late_returns"))


RETURN_DELAY_MONTHLY_SQL = f"""
WITH {S.SETTLED},
d AS (SELECT delivered_at, date_sub('day', delivered_at, item_returned_at) AS delay
      FROM settled WHERE status = 'Returned' AND item_returned_at IS NOT NULL)
SELECT year(delivered_at)::INT AS year, month(delivered_at)::INT AS month, count(*) AS returns,
  {S.r('avg(delay)')} AS mean_delay_days, max(delay)::BIGINT AS max_delay_days,
  count(*) FILTER (WHERE delay > 30) AS late_returns
FROM d GROUP BY 1, 2
"""


def delivery_time_returns(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Return rate by whole days from order creation to delivery (negative days kept)."""
    base = settled_items(Shop.load(spark, base_dir), scope)
    return (base.groupBy(elapsed_days("order_created_at", "delivered_at").alias("days"))
            .agg(M.items(), M.returned())
            .select("days", "items", "returned", r2(M.return_rate_pct()).alias("return_rate_pct")))


DELIVERY_TIME_RETURNS_SQL = f"""
WITH {S.SETTLED}
SELECT date_sub('day', order_created_at, delivered_at) AS days, count(*) AS items,
  count(*) FILTER (WHERE is_returned) AS returned,
  {S.r(S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)'))} AS return_rate_pct
FROM settled GROUP BY 1
"""


def price_kind(price: str = "price", list_price: str = "retail_price"):
    p, lp = F.col(price), F.col(list_price)
    return (F.when(p.isNull() | lp.isNull(), "unknown").when(p == 0, "free")
            .when(p < lp, "discounted").when(p == lp, "full").otherwise("above_list"))


def price_kind_returns(spark: SparkSession, base_dir: str,
                       scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Return rate of items sold at full list price, discounted, free or above list."""
    base = settled_items(Shop.load(spark, base_dir), scope)
    return (base.groupBy(price_kind().alias("price_kind"))
            .agg(M.items(), M.returned(), M.revenue())
            .select("price_kind", "items", "returned",
                    r2(M.return_rate_pct()).alias("return_rate_pct"), r2("revenue").alias("revenue")))


PRICE_KIND_RETURNS_SQL = f"""
WITH {S.SETTLED}
SELECT CASE WHEN price IS NULL OR retail_price IS NULL THEN 'unknown' WHEN price = 0 THEN 'free'
            WHEN price < retail_price THEN 'discounted' WHEN price = retail_price THEN 'full'
            ELSE 'above_list' END AS price_kind,
  count(*) AS items, count(*) FILTER (WHERE is_returned) AS returned,
  {S.r(S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)'))} AS return_rate_pct,
  {S.r('sum(price)')} AS revenue
FROM settled GROUP BY 1
"""


def delay_band(days: str = "days"):
    """Whole days from order creation to delivery, in the bands the returns review uses."""
    d = F.col(days)
    return (F.when(d.isNull(), "unknown").when(d < 0, "negative").when(d <= 2, "0-2 days")
            .when(d <= 5, "3-5 days").when(d <= 9, "6-9 days").otherwise("10+ days"))


def return_reason_mix(spark: SparkSession, base_dir: str,
                      scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Where each month's returns come from: delivery delay band by price kind.

    One row per (delivery month, delay band, price kind) holding settled items, with the
    cell's return rate and its share of the month's returned items (NULL in a month
    without returns).  The aggregated frame is bounded by months x bands x kinds, so the
    month total is a window over it, not a second pass over the items.
    """
    base = settled_items(Shop.load(spark, base_dir), scope)
    cells = (base.withColumn("days", elapsed_days("order_created_at", "delivered_at"))
             .groupBy(F.year("delivered_at").alias("year"), F.month("delivered_at").alias("month"),
                      delay_band().alias("delay_band"), price_kind().alias("price_kind"))
             .agg(M.items(), M.returned()))
    month_returns = F.sum("returned").over(Window.partitionBy("year", "month"))
    return cells.select("year", "month", "delay_band", "price_kind", "items", "returned",
                        r2(M.return_rate_pct()).alias("return_rate_pct"),
                        r2(pct(F.col("returned"), month_returns)).alias("share_of_month_returns_pct"))


RETURN_REASON_MIX_SQL = f"""
WITH {S.SETTLED},
c AS (
  SELECT year(delivered_at) AS year, month(delivered_at) AS month,
    CASE WHEN d IS NULL THEN 'unknown' WHEN d < 0 THEN 'negative' WHEN d <= 2 THEN '0-2 days'
         WHEN d <= 5 THEN '3-5 days' WHEN d <= 9 THEN '6-9 days' ELSE '10+ days' END AS delay_band,
    CASE WHEN price IS NULL OR retail_price IS NULL THEN 'unknown' WHEN price = 0 THEN 'free'
         WHEN price < retail_price THEN 'discounted' WHEN price = retail_price THEN 'full'
         ELSE 'above_list' END AS price_kind,
    count(*) AS items, count(*) FILTER (WHERE is_returned) AS returned
  FROM (SELECT *, date_sub('day', order_created_at, delivered_at) AS d FROM settled)
  GROUP BY 1, 2, 3, 4
)
SELECT year, month, delay_band, price_kind, items, returned,
  {S.r(S.pct('returned', 'items'))} AS return_rate_pct,
  {S.r(S.pct('returned', 'sum(returned) OVER (PARTITION BY year, month)'))} AS share_of_month_returns_pct
FROM c
"""


def brand_profitability(spark: SparkSession, base_dir: str,
                        scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Revenue, margins and return rate per brand within the category."""
    base = settled_items(Shop.load(spark, base_dir), scope)
    sums = M.with_sales_rates(base.groupBy("brand").agg(*M.sales_sums()), scope.return_cost_rate)
    return sums.select("brand", "items", r2("revenue").alias("revenue"),
                       r2("gross_margin_pct").alias("gross_margin_pct"),
                       r2("return_rate_pct").alias("return_rate_pct"),
                       r2("net_margin_pct").alias("net_margin_pct"))


BRAND_PROFITABILITY_SQL = f"""
WITH {S.SETTLED},
b AS (SELECT brand, {S.SUMS} FROM settled GROUP BY 1)
SELECT brand, items, {S.r('revenue')} AS revenue,
  {S.r(S.pct('margin', 'revenue'))} AS gross_margin_pct,
  {S.r(S.pct('returned', 'items'))} AS return_rate_pct,
  {S.r(S.net_pct())} AS net_margin_pct
FROM b
"""


def revenue_order_growth(spark: SparkSession, base_dir: str,
                         scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Revenue and order growth from the first month with settled sales to the last."""
    m = _label(monthly_sales(settled_items(Shop.load(spark, base_dir), scope),
                             scope.return_cost_rate, with_orders=True))
    pair = F.struct("period", "revenue", "orders")
    g = m.agg(F.min_by(pair, "period").alias("first"), F.max_by(pair, "period").alias("last"))
    return g.select(
        F.col("first.period").alias("first_period"), F.col("last.period").alias("last_period"),
        r2("first.revenue").alias("first_revenue"), r2("last.revenue").alias("last_revenue"),
        r2(M.pct(F.col("last.revenue") - F.col("first.revenue"), F.col("first.revenue")))
        .alias("revenue_growth_pct"),
        F.col("first.orders").alias("first_orders"), F.col("last.orders").alias("last_orders"),
        r2(M.pct(F.col("last.orders") - F.col("first.orders"), F.col("first.orders")))
        .alias("order_growth_pct"))


REVENUE_ORDER_GROWTH_SQL = f"""
WITH {S.SETTLED},
m AS (SELECT strftime(delivered_at, '%Y-%m') AS period, sum(price) AS revenue,
        count(DISTINCT order_id) AS orders FROM settled GROUP BY 1),
f AS (SELECT * FROM m ORDER BY period LIMIT 1),
l AS (SELECT * FROM m ORDER BY period DESC LIMIT 1)
SELECT f.period AS first_period, l.period AS last_period,
  {S.r('f.revenue')} AS first_revenue, {S.r('l.revenue')} AS last_revenue,
  {S.r(S.pct('l.revenue - f.revenue', 'f.revenue'))} AS revenue_growth_pct,
  f.orders AS first_orders, l.orders AS last_orders,
  {S.r(S.pct('l.orders - f.orders', 'f.orders'))} AS order_growth_pct
FROM f, l
"""


def top_margin_products_by_category(spark: SparkSession, base_dir: str,
                                    scope: AuditScope = DEFAULT_SCOPE, k: int = 5) -> DataFrame:
    """The ``k`` products with the largest gross margin in every category.

    Ranks run per category over product totals (one row per product), and Spark applies
    the rank limit per partition before the final ranking.
    """
    base = settled_items(Shop.load(spark, base_dir), scope.with_category(None))
    per_product = base.groupBy("category", "product_id").agg(M.items(), M.margin())
    order = [F.col("margin").desc_nulls_last(), F.col("product_id").asc()]
    top = top_k_per_group(per_product, ["category"], order, k)
    return top.select("category", "rank", "product_id", "items", r2("margin").alias("margin"))


TOP_MARGIN_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH {S.ITEMS},
b AS (
  SELECT p.category, i.product_id, i.sale_price - p.cost AS m
  FROM items i JOIN shop_orders o ON o.order_id = i.order_id JOIN products p ON p.id = i.product_id
  WHERE i.status IN ('Complete', 'Returned') AND {S.in_window('o.delivered_at')}
),
g AS (SELECT category, product_id, count(*) AS items, sum(m) AS margin FROM b GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY margin DESC NULLS LAST, product_id) AS rk FROM g)
SELECT category, rk::INT AS rank, product_id, items, {S.r('margin')} AS margin FROM r WHERE rk <= 5
"""


def category_health_bands(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Return-rate and gross-margin bands for every category and month in one pass.

    The same four bands as the monthly health grading (Excellent, Acceptable, Concerning,
    Critical), graded on unrounded rates, so categories can be compared side by side.
    """
    base = settled_items(Shop.load(spark, base_dir), scope.with_category(None))
    m = monthly_sales(base, scope.return_cost_rate, "category")
    rr, gm = F.col("return_rate_pct"), F.col("gross_margin_pct")
    return m.select("category", "year", "month", "items", r2(rr).alias("return_rate_pct"),
                    return_band(rr).alias("return_band"), r2(gm).alias("gross_margin_pct"),
                    margin_band(gm).alias("margin_band"))


def return_band(x):
    """Return rate in percent: below 15, 15 to 25, above 25 to 35, above 35."""
    return band(x, [(x < 15, "Excellent"), (x <= 25, "Acceptable"), (x <= 35, "Concerning"),
                    (x > 35, "Critical")])


def margin_band(x):
    """Gross margin in percent: above 55, 45 to 55, 35 to below 45, below 35."""
    return band(x, [(x > 55, "Excellent"), (x >= 45, "Acceptable"), (x >= 35, "Concerning"),
                    (x < 35, "Critical")])


CATEGORY_HEALTH_BANDS_SQL = f"""
WITH {S.ITEMS},
b AS (
  SELECT p.category, i.sale_price AS price, p.cost, (i.status = 'Returned') AS is_returned, o.delivered_at
  FROM items i JOIN shop_orders o ON o.order_id = i.order_id JOIN products p ON p.id = i.product_id
  WHERE i.status IN ('Complete', 'Returned') AND {S.in_window('o.delivered_at')}
),
m AS (SELECT category, year(delivered_at)::INT AS year, month(delivered_at)::INT AS month, count(*) AS items,
        {S.pct('count(*) FILTER (WHERE is_returned)', 'count(*)')} AS rr,
        {S.pct('sum(price - cost)', 'sum(price)')} AS gm
      FROM b GROUP BY 1, 2, 3)
SELECT category, year, month, items, {S.r('rr')} AS return_rate_pct,
  CASE WHEN rr < 15 THEN 'Excellent' WHEN rr <= 25 THEN 'Acceptable' WHEN rr <= 35 THEN 'Concerning' WHEN rr > 35 THEN 'Critical' END AS return_band,
  {S.r('gm')} AS gross_margin_pct,
  CASE WHEN gm > 55 THEN 'Excellent' WHEN gm >= 45 THEN 'Acceptable' WHEN gm >= 35 THEN 'Concerning' WHEN gm < 35 THEN 'Critical' END AS margin_band
FROM m
"""


def refund_adjusted_margin(spark: SparkSession, base_dir: str,
                           scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly margin if returned items were refunded, beside the estimated net margin.

    The audit's net margin keeps returned items' revenue and charges an estimated handling
    cost.  Here returned items' prices are refunded and their goods restocked at cost, so
    only kept items earn margin: kept_revenue = revenue of items not returned, kept_margin =
    their summed margins, and refund_adjusted_pct = 100 x (kept_margin - return cost) /
    kept_revenue.  The gap to ``net_margin_pct`` is what counting refunded revenue hides.
    """
    base = settled_items(Shop.load(spark, base_dir), scope)
    kept = ~F.col("is_returned")
    m = (base.groupBy(F.year("delivered_at").alias("year"), F.month("delivered_at").alias("month"))
         .agg(*M.sales_sums(),
              F.sum(F.when(kept, F.col("price"))).alias("kept_revenue"),
              F.sum(F.when(kept, F.col("price") - F.col("cost"))).alias("kept_margin")))
    m = M.with_sales_rates(m, scope.return_cost_rate)
    adjusted = M.pct(F.col("kept_margin").cast("double") - F.col("return_cost"), "kept_revenue")
    return m.select("year", "month", "items", "returned", r2("revenue").alias("revenue"),
                    r2("kept_revenue").alias("kept_revenue"),
                    r2("net_margin_pct").alias("net_margin_pct"),
                    r2(adjusted).alias("refund_adjusted_pct"),
                    r2(F.col("net_margin_pct") - adjusted).alias("hidden_pts"))


REFUND_ADJUSTED_MARGIN_SQL = f"""
WITH {S.SETTLED},
m AS (SELECT year(delivered_at)::INT AS year, month(delivered_at)::INT AS month, {S.SUMS},
        sum(price) FILTER (WHERE NOT is_returned) AS kept_revenue,
        sum(price - cost) FILTER (WHERE NOT is_returned) AS kept_margin
      FROM settled GROUP BY 1, 2),
x AS (SELECT *, {S.net_pct()} AS net, {S.pct('kept_margin::DOUBLE - ' + S.return_cost(), 'kept_revenue')} AS adj FROM m)
SELECT year, month, items, returned::BIGINT AS returned, {S.r('revenue')} AS revenue,
  {S.r('kept_revenue')} AS kept_revenue, {S.r('net')} AS net_margin_pct,
  {S.r('adj')} AS refund_adjusted_pct, {S.r('net - adj')} AS hidden_pts
FROM x
"""
