"""Returns figures as they were known on past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import in_window, r2
from shopaudit.operators.orders import order_versions
from shopaudit.operators.sales import products_in_scope
from shopaudit.params import DEFAULT_SCOPE, RETURNED, SETTLED_STATUSES, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.plans.returns import IMPACT_RATES
from shopaudit.sources.tables import Shop


def write_order_versions(spark: SparkSession, base_dir: str, path: str) -> None:
    """Keep every order's earlier states; see :func:`shopaudit.operators.orders.orders_known_on`."""
    shop = Shop.load(spark, base_dir)
    order_versions(shop.orders, shop.updates).write.mode("overwrite").parquet(path)


def known_changes(shop: Shop, versions: DataFrame, scope: AuditScope) -> DataFrame:
    """Per day and delivery month, what the orders' new states added and their old ones took off.

    The day is NULL for orders as stored.  An item counts once for each state of its order that
    lies in the window, so the work grows with the changes and not with days times items.
    """
    items = (shop.raw_items.where(F.col("status").isin(*SETTLED_STATUSES))
             .select(F.col("id").alias("item_id"), "order_id", "product_id", F.col("sale_price").alias("price"),
                     (F.col("status") == RETURNED).alias("is_returned"))
             .join(products_in_scope(shop, scope.category), "product_id"))
    states = versions.where(in_window("delivered_at", scope.start, scope.end)).select(
        "order_id", F.date_trunc("month", "delivered_at").cast("date").alias("month"), "known_from", "known_to")
    sold = items.join(states, "order_id").dropDuplicates(["order_id", "item_id", "known_from"])
    steps = F.filter(F.array(F.struct(F.col("known_from").alias("day"), F.lit(1).alias("sign")),
                             F.struct(F.col("known_to").alias("day"), F.lit(-1).alias("sign"))),
                     lambda s: (s["sign"] == 1) | s["day"].isNotNull())
    return (sold.withColumn("step", F.explode(steps)).groupBy(F.col("step.day").alias("day"), "month")
            .agg(*M.signed_sums(F.col("step.sign"))))


def returns_impact_as_known(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """The monthly returns impact as it was known at the end of every day with order updates.

    Each day's figures are those of all updates that had first arrived by then, so later arrivals
    never change the rows of earlier days.  The changes of all days are summed once; a running
    total over days and months, a short table, gives every day's figures.
    """
    shop = Shop.load(spark, base_dir)
    changes = known_changes(shop, order_versions(shop.orders, shop.updates), scope)
    days = shop.updates.select(F.to_date("ingested_at").alias("day")).distinct()
    first_day = F.lit("0001-01-01").cast("date")
    changes = changes.withColumn("day", F.coalesce("day", first_day))
    months = F.sequence(F.lit(scope.start.replace(day=1)), F.lit(max(scope.start, scope.end)), F.expr("INTERVAL 1 MONTH"))
    asked = days.withColumn("month", F.explode(months))
    so_far = Window.partitionBy("month").orderBy("day")
    known = (changes.unionByName(asked, allowMissingColumns=True).groupBy("day", "month")
             .agg(*[F.sum(c).alias(c) for c in M.CHANGES])
             .withColumns({c: F.sum(c).over(so_far) for c in M.CHANGES})
             .where((F.col("items") > 0) & (F.col("day") > first_day)))
    return M.with_sales_rates(M.from_changes(known), scope.return_cost_rate).select(
        F.col("day").alias("known_on"), F.date_format("month", "yyyy").alias("year"),
        F.date_format("month", "MM").alias("month"), "items", *[r2(c).alias(c) for c in IMPACT_RATES])


# Every order's delivery as known at the end of every day on which updates arrived.
KNOWN_ORDERS = f"""{S.FIRST_UPDATES},
days AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS day FROM order_updates),
latest AS (SELECT day, order_id, arg_max(update_id, (changed_at, ingested_at, update_id)) AS update_id
           FROM days JOIN up1 ON CAST(ingested_at AS DATE) <= day GROUP BY 1, 2),
known AS (SELECT d.day, o.order_id, CASE WHEN l.update_id IS NULL THEN o.delivered_at ELSE u.delivered_at END AS delivered_at
          FROM days d CROSS JOIN shop_orders o LEFT JOIN latest l ON l.day = d.day AND l.order_id = o.order_id
          LEFT JOIN up1 u ON u.update_id = l.update_id)"""

RETURNS_IMPACT_AS_KNOWN_SQL = f"""
WITH {S.ITEMS}, {KNOWN_ORDERS},
m AS (SELECT day, strftime(k.delivered_at, '%Y') AS year, strftime(k.delivered_at, '%m') AS month, {S.SUMS}
      FROM (SELECT id, order_id, product_id, sale_price AS price, status = 'Returned' AS is_returned FROM items
            WHERE status IN ('Complete', 'Returned')) i
      JOIN products p ON p.id = i.product_id AND p.category = '{S.CATEGORY}'
      JOIN known k ON k.order_id = i.order_id AND {S.in_window('k.delivered_at')}
      GROUP BY 1, 2, 3)
SELECT day AS known_on, year, month, items, {S.r(S.pct('margin', 'revenue'))} AS gross_margin_pct,
  {S.r(S.pct('returned', 'items'))} AS return_rate_pct, {S.r(S.return_cost())} AS return_cost,
  {S.r(S.net_pct())} AS net_margin_pct
FROM m
"""
