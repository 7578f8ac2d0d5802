"""What acquisition channels and campaigns bring: value of new customers, last-touch credit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import in_window, pct, r2, safe_div
from shopaudit.operators.sales import dedupe_items, settled_items
from shopaudit.operators.web import last_touches, unique_events
from shopaudit.params import DEFAULT_SCOPE, RETURNED, SETTLED_STATUSES, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.sources.tables import Shop

# Customers who signed up in this period have had 90 days to buy by the end of the audit.
SIGNED_UP = (dt.date(2025, 1, 1), dt.date(2025, 11, 30))


def channel_customer_value(spark: SparkSession, base_dir: str, signed_up: tuple[dt.date, dt.date] = SIGNED_UP,
                           days: int = 90, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """What a new customer of each channel earns within ``days`` of sign-up, returns deducted.

    Counts settled items of any category; customers who never bought lower the mean.
    """
    shop = Shop.load(spark, base_dir)
    users = (shop.users.where(in_window("created_at", *signed_up))
             .select(F.col("id").alias("user_id"), "traffic_source", F.col("created_at").alias("joined_at")))
    placed = F.col("created_at")
    orders = (shop.orders.select("order_id", "user_id", "created_at").join(users.drop("traffic_source"), "user_id")
              .where((placed >= F.col("joined_at")) & (placed < F.col("joined_at") + F.expr(f"INTERVAL {int(days)} DAYS")))
              .select("order_id", "user_id"))
    items = shop.raw_items.where(F.col("status").isin(*SETTLED_STATUSES)).select(
        F.col("id").alias("item_id"), "order_id", "product_id", (F.col("status") == RETURNED).alias("is_returned"),
        F.col("sale_price").alias("price"))
    costs = shop.products.select(F.col("id").alias("product_id"), "cost")
    per_user = (dedupe_items(items.join(orders, "order_id")).join(costs, "product_id", "left")
                .groupBy("user_id").agg(*M.sales_sums()))
    g = (users.join(per_user, "user_id", "left").groupBy("traffic_source")
         .agg(F.count(F.lit(1)).alias("customers"), F.count("items").alias("buyers"), *M.resum()))
    sums = {c: F.coalesce(c, F.lit(0)) for c in ("items", "returned", "revenue", "margin")}
    g = g.withColumn("cost_of_returns", F.coalesce(M.return_cost(scope.return_cost_rate), F.lit(0.0))).withColumns(sums)
    g = g.withColumn("net", F.col("margin").cast("double") - F.col("cost_of_returns"))
    return g.select("traffic_source", "customers", "buyers", r2(pct("buyers", "customers")).alias("buyer_pct"),
                    "items", "returned", r2("revenue").alias("revenue"), r2("net").alias("net_margin"),
                    r2(safe_div("net", "customers")).alias("value_per_customer"))


CHANNEL_CUSTOMER_VALUE_SQL = f"""
WITH {S.ITEMS},
u AS (SELECT * FROM users WHERE CAST(created_at AS DATE) BETWEEN DATE '{SIGNED_UP[0]}' AND DATE '{SIGNED_UP[1]}'),
b AS (SELECT u.traffic_source, u.id AS user_id, i.sale_price AS price, p.cost, i.status = 'Returned' AS is_returned
      FROM items i JOIN shop_orders o ON o.order_id = i.order_id JOIN u ON u.id = o.user_id
      LEFT JOIN products p ON p.id = i.product_id
      WHERE i.status IN ('Complete', 'Returned') AND o.created_at >= u.created_at
        AND o.created_at < u.created_at + INTERVAL 2160 HOUR),
s AS (SELECT traffic_source, count(DISTINCT user_id) AS buyers, {S.SUMS} FROM b GROUP BY 1),
c AS (SELECT traffic_source, count(*) AS customers FROM u GROUP BY 1),
x AS (SELECT c.*, coalesce(buyers, 0) AS buyers, coalesce(items, 0) AS items, coalesce(returned, 0) AS returned,
        coalesce(revenue, 0) AS revenue, coalesce(margin, 0)::DOUBLE - coalesce({S.return_cost()}, 0) AS net
      FROM c LEFT JOIN s ON s.traffic_source IS NOT DISTINCT FROM c.traffic_source)
SELECT traffic_source, customers, buyers, {S.r(S.pct('buyers', 'customers'))} AS buyer_pct, items, returned,
  {S.r('revenue')} AS revenue, {S.r('net')} AS net_margin, {S.r('net / customers')} AS value_per_customer
FROM x
"""


def last_touch_channel_returns(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE,
                               days: int = 30) -> DataFrame:
    """Delivered orders and their returns by the channel of the customer's last site visit.

    Every order counts once: under the channel of the last event in the ``days`` before it, or
    under NULL.  ``signup_matches`` counts orders whose channel also brought the customer.
    """
    shop = Shop.load(spark, base_dir)
    orders = (settled_items(shop, scope, users="left", products=False)
              .groupBy("order_id", "user_id", "order_created_at", "delivered_at",
                       F.col("traffic_source").alias("signup_source"))
              .agg(M.items(), M.returned(), M.revenue()))
    # Only visits between the first order (less the days before it) and the last one are read.
    first, last = (shop.orders.where(in_window("delivered_at", scope.start, scope.end))
                   .agg(F.to_date(F.min("created_at")), F.to_date(F.max("created_at"))).first())
    seen = AuditScope(start=(first or scope.start) - dt.timedelta(days=days), end=last or scope.end)
    events = (unique_events(shop, "user_id", "created_at", "sequence_number", "traffic_source", scope=seen)
              .drop("ingested_at"))
    g = (last_touches(orders, events, days)
         .groupBy(F.year("delivered_at").alias("year"), F.month("delivered_at").alias("month"),
                  F.col("touch.traffic_source").alias("touch_source"))
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"), F.sum("returned").alias("returned"),
              F.sum("revenue").alias("revenue"),
              F.count_if(F.col("touch.traffic_source") == F.col("signup_source")).alias("signup_matches")))
    return g.select("year", "month", "touch_source", "orders", "items", "returned", r2("revenue").alias("revenue"),
                    r2(M.return_rate_pct()).alias("return_rate_pct"), "signup_matches")


LAST_TOUCH_CHANNEL_RETURNS_SQL = f"""
WITH {S.ITEMS}, {S.FIRST_EVENTS},
o AS (SELECT o.order_id, o.user_id, o.created_at, o.delivered_at, count(*) AS items,
        count(*) FILTER (WHERE i.status = 'Returned') AS returned, sum(i.sale_price) AS revenue
      FROM items i JOIN shop_orders o ON o.order_id = i.order_id
      WHERE i.status IN ('Complete', 'Returned') AND {S.in_window('o.delivered_at')} GROUP BY 1, 2, 3, 4),
t AS (SELECT o.order_id, e.traffic_source AS touch_source FROM o JOIN ev1 e ON e.user_id = o.user_id
        AND e.created_at <= o.created_at AND e.created_at >= o.created_at - INTERVAL 720 HOUR
      QUALIFY row_number() OVER (PARTITION BY o.order_id
        ORDER BY e.created_at DESC, e.sequence_number DESC NULLS LAST, e.id DESC) = 1)
SELECT year(delivered_at)::INT AS year, month(delivered_at)::INT AS month, touch_source, count(*) AS orders,
  sum(items)::BIGINT AS items, sum(returned)::BIGINT AS returned, {S.r('sum(revenue)')} AS revenue,
  {S.r(S.pct('sum(returned)', 'sum(items)'))} AS return_rate_pct,
  count(*) FILTER (WHERE touch_source = u.traffic_source) AS signup_matches
FROM o LEFT JOIN t USING (order_id) LEFT JOIN users u ON u.id = o.user_id
GROUP BY 1, 2, 3
"""
