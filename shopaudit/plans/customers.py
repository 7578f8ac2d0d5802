"""Customer-level reports: customers who never return, and per-customer return profiles.

Both aggregate items per customer first and only then keep known customers with a semi
join, so the join sees one row per customer rather than one per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import r2
from shopaudit.operators.basket import recommend
from shopaudit.operators.sales import settled_items
from shopaudit.params import COMPLETE, DEFAULT_SCOPE, RETURNED, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.sources.tables import Shop


def _known(df: DataFrame, shop: Shop) -> DataFrame:
    return df.join(shop.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")


def no_return_customers(spark: SparkSession, base_dir: str,
                        scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Customers with a completed item and no returned item, any category, up to the end date.

    Statuses compare exactly: ``returned`` or ``COMPLETE`` count as neither.
    """
    shop = Shop.load(spark, base_dir)
    base = settled_items(shop, scope, products=False, until_only=True)
    done = F.col("status") == COMPLETE
    g = (base.groupBy("user_id").agg(
        F.count_if(done).alias("completed_items"),
        F.count_if(F.col("status") == RETURNED).alias("returned"),
        F.min(F.when(done, F.col("delivered_at"))).alias("first_delivered"),
        F.max(F.when(done, F.col("delivered_at"))).alias("last_delivered"))
        .where((F.col("completed_items") > 0) & (F.col("returned") == 0)))
    return _known(g, shop).select("user_id", "completed_items", "first_delivered", "last_delivered")


NO_RETURN_CUSTOMERS_SQL = f"""
WITH {S.ITEMS},
b AS (SELECT o.user_id, i.status, o.delivered_at FROM items i JOIN shop_orders o ON o.order_id = i.order_id
      WHERE CAST(o.delivered_at AS DATE) <= DATE '{S.END}' AND o.user_id IN (SELECT id FROM users))
SELECT user_id, count(*) FILTER (WHERE status = 'Complete') AS completed_items,
  min(delivered_at) FILTER (WHERE status = 'Complete') AS first_delivered,
  max(delivered_at) FILTER (WHERE status = 'Complete') AS last_delivered
FROM b GROUP BY 1
HAVING count(*) FILTER (WHERE status = 'Complete') > 0 AND count(*) FILTER (WHERE status = 'Returned') = 0
"""


def customer_return_profile(spark: SparkSession, base_dir: str,
                            scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Per known customer: settled orders, items, returns, revenue and return rate in the
    window, all categories, for spotting serial returners."""
    shop = Shop.load(spark, base_dir)
    base = settled_items(shop, scope, products=False)
    g = base.groupBy("user_id").agg(
        M.orders(), M.items(), M.returned(), M.revenue(),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"))
    return _known(g, shop).select(
        "user_id", "orders", "items", "returned", r2("revenue").alias("revenue"),
        r2(M.return_rate_pct()).alias("return_rate_pct"), "first_delivered", "last_delivered")


CUSTOMER_RETURN_PROFILE_SQL = f"""
WITH {S.ITEMS},
b AS (SELECT o.user_id, i.order_id, i.status, i.sale_price, o.delivered_at
      FROM items i JOIN shop_orders o ON o.order_id = i.order_id
      WHERE i.status IN ('Complete', 'Returned') AND {S.in_window('o.delivered_at')}
        AND o.user_id IN (SELECT id FROM users))
SELECT user_id, count(DISTINCT order_id) AS orders, count(*) AS items,
  count(*) FILTER (WHERE status = 'Returned') AS returned, {S.r('sum(sale_price)')} AS revenue,
  {S.r(S.pct("count(*) FILTER (WHERE status = 'Returned')", 'count(*)'))} AS return_rate_pct,
  min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM b GROUP BY 1
"""


def retention_email_recommendations(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE,
                                    k: int = 5) -> DataFrame:
    """Up to ``k`` products to offer by email to each customer who never returned an item.

    They are the products most often bought together with one of the customer's own, which
    ``because_of`` names; products that the customer has ordered are left out.
    """
    shop = Shop.load(spark, base_dir)
    baskets = shop.raw_items.select("order_id", "product_id").distinct()
    loyal = no_return_customers(spark, base_dir, scope).select("user_id")
    owned = (baskets.join(shop.orders.select("order_id", "user_id").join(loyal, "user_id", "left_semi"), "order_id")
             .select("user_id", "product_id").distinct())
    return recommend(owned, baskets, shop.products.select(F.col("id").alias("product_id")), k)


RETENTION_EMAIL_RECOMMENDATIONS_SQL = f"""
WITH loyal AS ({NO_RETURN_CUSTOMERS_SQL}),
bk AS (SELECT DISTINCT order_id, product_id FROM order_items),
own AS (SELECT DISTINCT o.user_id, bk.product_id FROM bk JOIN shop_orders o USING (order_id)
        WHERE o.user_id IN (SELECT user_id FROM loyal)),
pair AS (SELECT x.product_id AS own, y.product_id AS other, count(*) AS n
         FROM bk x JOIN bk y ON x.order_id = y.order_id AND x.product_id != y.product_id
         WHERE y.product_id IN (SELECT id FROM products) GROUP BY 1, 2),
c AS (SELECT user_id, other AS product_id, max(n) AS score, arg_max(pair.own, (n, -pair.own)) AS because_of
      FROM own JOIN pair ON pair.own = own.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rk
      FROM c ANTI JOIN own USING (user_id, product_id))
SELECT user_id, rk::INT AS rank, product_id, score, because_of FROM r WHERE rk <= 5
"""
