"""Fast approximate dashboards, market-basket pairs and shared-IP customer groups.

The approximate reports use Spark's mergeable sketches: HyperLogLog++ for distinct counts
(``approx_count_distinct``) and the Greenwald-Khanna summary behind ``percentile_approx``.
Both are partial aggregates, so each task sends a fixed-size sketch per group instead of
its rows; the error bounds hold whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.functions.expressions import elapsed_hours, in_window, r2
from shopaudit.operators.basket import co_purchase
from shopaudit.operators.graph import connected_components
from shopaudit.operators.sales import settled_items
from shopaudit.operators.web import unique_events
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.sources.tables import Shop

# Relative standard deviation asked of the distinct-count sketch (1%, so a 5% bound holds
# with a wide margin), and the accuracy of the quantile summary (rank error <= n / 10000).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_monthly_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact events and estimated distinct sessions and logged-in visitors per month."""
    ev = unique_events(Shop.load(spark, base_dir), "session_id", "user_id", "created_at")
    return ev.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("session_id", DISTINCT_RSD).cast("double").alias("sessions_est"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users_est"))


def approx_lead_time_quantiles(spark: SparkSession, base_dir: str,
                               scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hours from creation to shipment."""
    orders = Shop.load(spark, base_dir).orders.where(
        F.col("shipped_at").isNotNull() & in_window("created_at", scope.start, scope.end))
    hours = elapsed_hours("created_at", "shipped_at")
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = orders.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return g.select("year", "month", "orders", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p90_hours"), F.col("q")[2].alias("p99_hours"))


def approx_price_quantiles_by_category(spark: SparkSession, base_dir: str,
                                       scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Approximate quartiles (exact min and max) of settled sale prices per category."""
    base = (settled_items(Shop.load(spark, base_dir), scope.with_category(None))
            .where(F.col("price").isNotNull()))
    price = F.col("price").cast("double")
    q = F.percentile_approx(price, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    g = base.groupBy("category").agg(F.count(F.lit(1)).alias("items"), F.min(price).alias("min_price"),
                                     q.alias("q"), F.max(price).alias("max_price"))
    return g.select("category", "items", "min_price", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max_price")


def approx_heavy_hitter_products(spark: SparkSession, base_dir: str,
                                 share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of all distinct order items.

    Per-product counts are an aggregation with map-side combining, so a best seller costs
    one partial count per task.  The total is a scalar subquery, not a join.
    """
    items = Shop.load(spark, base_dir).raw_items.select("id", "order_id", "product_id").distinct()
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = items.agg(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("n") > total * share)
            .select("product_id", F.col("n").cast("double").alias("items_est")))


def approx_country_buyers(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Settled items and distinct buyers per country and month, all categories.

    A country-month may hold only a dozen buyers, where one sketch-register collision is
    already an 8% error, so the buyer count here is exact: items are first reduced to one
    row per (country, month, buyer) with their item count - map-side, so a heavy buyer
    costs one row per task - and buyers are then counted per country and month.
    """
    base = settled_items(Shop.load(spark, base_dir), scope, users="left", products=False)
    per_buyer = base.groupBy("country", F.year("delivered_at").alias("year"),
                             F.month("delivered_at").alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_buyer.groupBy("country", "year", "month").agg(
        F.sum("n").alias("items"), F.count("user_id").cast("double").alias("buyers_est"))


def co_purchase_pairs(spark: SparkSession, base_dir: str, min_support: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_support`` orders, with lift."""
    items = Shop.load(spark, base_dir).raw_items.select("order_id", "product_id")
    pairs = co_purchase(items, min_support)
    return pairs.select("product_a", "product_b", "support", "orders_a", "orders_b",
                        r2("lift", 4).alias("lift"))


CO_PURCHASE_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
o AS (SELECT count(DISTINCT order_id) AS total FROM b),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS support
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT a AS product_a, p.b AS product_b, support, na.n AS orders_a, nb.n AS orders_b,
  {S.r('support::DOUBLE * o.total / (na.n::DOUBLE * nb.n)', 4)} AS lift
FROM p JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = p.b, o
"""


def shared_ip_user_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers linked, directly or through others, by sharing an IP address.

    Groups are connected components of the customer-to-IP graph; ``group_id`` is the
    smallest customer id of the group.
    """
    events = unique_events(Shop.load(spark, base_dir), "user_id", "ip_address")
    edges = (events.where(F.col("user_id").isNotNull() & F.col("ip_address").isNotNull())
             .select("user_id", "ip_address").distinct())
    comps = connected_components(edges, "user_id", "ip_address")
    ips = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("ips"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component").join(ips, "user_id")
            .select("user_id", F.col("component").alias("group_id"), "group_size", "ips"))


APPROX_COUNTRY_BUYERS_SQL = f"""
WITH {S.ITEMS}
SELECT u.country, year(o.delivered_at)::INT AS year, month(o.delivered_at)::INT AS month,
  count(*) AS items, count(DISTINCT o.user_id)::DOUBLE AS buyers_est
FROM items i JOIN shop_orders o ON o.order_id = i.order_id LEFT JOIN users u ON u.id = o.user_id
WHERE i.status IN ('Complete', 'Returned') AND {S.in_window('o.delivered_at')}
GROUP BY 1, 2, 3
"""
