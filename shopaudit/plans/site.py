"""Site-wide monthly measures: web funnel, step funnel, lead time, repeat buying, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.functions.expressions import in_window, pct, r2
from shopaudit.operators import orders as O
from shopaudit.operators import web as W
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.sources.tables import Shop


def monthly_web_funnel(spark: SparkSession, base_dir: str,
                       scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Sessions, purchase events, conversion and bounce rates per month of event time.

    Conversion is purchase events over sessions, so it may exceed 100.
    """
    f = W.monthly_funnel(Shop.load(spark, base_dir), scope)
    return f.select("year", "month", "sessions", "purchases",
                    r2("conversion_rate_pct").alias("conversion_rate_pct"),
                    r2("bounce_rate_pct").alias("bounce_rate_pct"))


EVENTS_SQL = f"""{S.FIRST_EVENTS},
ev AS (
  SELECT id, session_id, event_type, created_at FROM ev1
  WHERE {S.in_window('created_at')}
),
ps AS (SELECT year(created_at) AS y, month(created_at) AS m, session_id, count(*) AS n,
         count(*) FILTER (WHERE event_type = 'purchase') AS p FROM ev GROUP BY 1, 2, 3),
funnel AS (SELECT y, m, count(session_id) AS sessions, sum(p)::BIGINT AS purchases,
             {S.pct('sum(p)', 'count(session_id)')} AS conv,
             {S.pct('count(*) FILTER (WHERE n = 1)', 'count(*)')} AS bounce
           FROM ps GROUP BY 1, 2)"""

MONTHLY_WEB_FUNNEL_SQL = f"""
WITH {EVENTS_SQL}
SELECT y::INT AS year, m::INT AS month, sessions, purchases,
  {S.r('conv')} AS conversion_rate_pct, {S.r('bounce')} AS bounce_rate_pct
FROM funnel
"""


def monthly_lead_time(spark: SparkSession, base_dir: str,
                      scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Mean elapsed and calendar days from order creation to shipment, per creation month."""
    lt = O.monthly_lead_time(Shop.load(spark, base_dir), scope)
    return lt.select("year", "month", "orders", r2("avg_elapsed_days").alias("avg_elapsed_days"),
                     r2("avg_calendar_days").alias("avg_calendar_days"))


LEAD_TIME_SQL = f"""lead AS (
  SELECT year(created_at) AS y, month(created_at) AS m, count(*) AS orders,
    avg(date_sub('day', created_at, shipped_at)) AS elapsed,
    avg(date_diff('day', created_at::DATE, shipped_at::DATE)) AS calendar
  FROM shop_orders
  WHERE status IN ('Shipped', 'Complete') AND {S.in_window('created_at')}
  GROUP BY 1, 2)"""

MONTHLY_LEAD_TIME_SQL = f"""
WITH {LEAD_TIME_SQL}
SELECT y::INT AS year, m::INT AS month, orders, {S.r('elapsed')} AS avg_elapsed_days,
  {S.r('calendar')} AS avg_calendar_days
FROM lead
"""


def monthly_repeat_buyers(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Share of each month's buyers who created two or more orders in that month."""
    rb = O.monthly_repeat_buyers(Shop.load(spark, base_dir), scope)
    return rb.select("year", "month", "buyers", "repeat_buyers",
                     r2("repeat_buyer_pct").alias("repeat_buyer_pct"))


REPEAT_BUYERS_SQL = f"""rb AS (
  SELECT y, m, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
    {S.pct('count(*) FILTER (WHERE n >= 2)', 'count(*)')} AS pct
  FROM (SELECT year(created_at) AS y, month(created_at) AS m, user_id, count(*) AS n
        FROM shop_orders WHERE {S.in_window('created_at')} GROUP BY 1, 2, 3)
  GROUP BY 1, 2)"""

MONTHLY_REPEAT_BUYERS_SQL = f"""
WITH {REPEAT_BUYERS_SQL}
SELECT y::INT AS year, m::INT AS month, buyers, repeat_buyers, {S.r('pct')} AS repeat_buyer_pct
FROM rb
"""


def monthly_repeat_orders(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Share of each month's delivered orders that are not the customer's first in the window."""
    ro = O.monthly_repeat_orders(Shop.load(spark, base_dir), scope)
    return ro.select("year", "month", "orders", "repeat_orders",
                     r2("repeat_order_pct").alias("repeat_order_pct"))


REPEAT_ORDERS_SQL = f"""ro AS (
  SELECT y, m, count(*) AS orders, count(*) FILTER (WHERE rn > 1) AS repeat_orders,
    {S.pct('count(*) FILTER (WHERE rn > 1)', 'count(*)')} AS pct
  FROM (SELECT year(delivered_at) AS y, month(delivered_at) AS m,
          row_number() OVER (PARTITION BY user_id ORDER BY delivered_at, order_id) AS rn
        FROM shop_orders WHERE {S.in_window('delivered_at')})
  GROUP BY 1, 2)"""

MONTHLY_REPEAT_ORDERS_SQL = f"""
WITH {REPEAT_ORDERS_SQL}
SELECT y::INT AS year, m::INT AS month, orders, repeat_orders, {S.r('pct')} AS repeat_order_pct
FROM ro
"""


def monthly_cohort_retention(spark: SparkSession, base_dir: str,
                             scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Share of each first-order-month cohort that orders again in each later month."""
    c = O.cohort_activity(Shop.load(spark, base_dir), scope)
    return c.select("cohort", F.col("months_since").cast("int").alias("months_since"),
                    "cohort_size", "active",
                    r2(pct("active", "cohort_size")).alias("retention_pct"))


MONTHLY_COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT user_id, (year(created_at) - 2025) * 12 + month(created_at) - 1 AS t
  FROM shop_orders WHERE user_id IS NOT NULL AND {S.in_window('created_at')}),
c AS (SELECT user_id, t, min(t) OVER (PARTITION BY user_id) AS c FROM a),
g AS (SELECT c, t - c AS k, count(*) AS active FROM c GROUP BY 1, 2),
s AS (SELECT *, max(active) FILTER (WHERE k = 0) OVER (PARTITION BY c) AS size FROM g)
SELECT printf('%04d-%02d', 2025 + c // 12, c % 12 + 1) AS cohort, k::INT AS months_since,
  size AS cohort_size, active, {S.r(S.pct('active', 'size'))} AS retention_pct
FROM s
"""


def session_step_funnel(spark: SparkSession, base_dir: str,
                        scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Per month of a session's first event: sessions reaching product, cart, then purchase."""
    shop = Shop.load(spark, base_dir)
    events = (W.unique_events(shop, "session_id", "event_type", "created_at", "sequence_number")
              .where(F.col("session_id").isNotNull()))
    steps = (W.session_steps(events)
             .where(in_window("first_at", scope.start, scope.end)))
    g = steps.groupBy(F.year("first_at").alias("year"), F.month("first_at").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("with_product").alias("with_product"),
        F.count_if("with_cart").alias("with_cart"),
        F.count_if("with_purchase").alias("with_purchase"))
    return g.select("year", "month", "sessions", "with_product", "with_cart", "with_purchase",
                    r2(pct("with_cart", "with_product")).alias("cart_pct"),
                    r2(pct("with_purchase", "with_cart")).alias("purchase_pct"))


SESSION_STEP_FUNNEL_SQL = f"""
WITH {S.FIRST_EVENTS},
ev AS (SELECT id, session_id, event_type, created_at, sequence_number
       FROM ev1 WHERE session_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY created_at, sequence_number, id) AS pos FROM ev),
s AS (SELECT session_id, min(created_at) AS first_at,
        min(pos) FILTER (WHERE event_type = 'product') AS fp FROM o GROUP BY 1),
c AS (SELECT o.session_id, min(o.pos) AS fc FROM o JOIN s USING (session_id)
      WHERE o.event_type = 'cart' AND o.pos > s.fp GROUP BY 1),
p AS (SELECT o.session_id, max(o.pos) AS lp FROM o WHERE o.event_type = 'purchase' GROUP BY 1),
x AS (SELECT s.first_at, s.fp IS NOT NULL AS wp, c.fc IS NOT NULL AS wc,
        coalesce(p.lp > c.fc, false) AS wpu
      FROM s LEFT JOIN c USING (session_id) LEFT JOIN p USING (session_id)
      WHERE {S.in_window('s.first_at')})
SELECT year(first_at)::INT AS year, month(first_at)::INT AS month, count(*) AS sessions,
  count(*) FILTER (WHERE wp) AS with_product, count(*) FILTER (WHERE wc) AS with_cart,
  count(*) FILTER (WHERE wpu) AS with_purchase,
  {S.r(S.pct('count(*) FILTER (WHERE wc)', 'count(*) FILTER (WHERE wp)'))} AS cart_pct,
  {S.r(S.pct('count(*) FILTER (WHERE wpu)', 'count(*) FILTER (WHERE wc)'))} AS purchase_pct
FROM x GROUP BY 1, 2
"""
