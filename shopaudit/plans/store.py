"""The stored sales fact, refreshed from the order change feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.operators.store import SalesStore
from shopaudit.plans.quality import ORDERS_SNAPSHOT_MERGE_SQL, SETTLED_SALES_FACT_SQL, settled_sales_fact
from shopaudit.session import scratch_path
from shopaudit.sources.tables import Shop


def fill_sales_store(spark: SparkSession, base_dir: str, table: str, path: str) -> SalesStore:
    """Create the stored sales fact as ``table``; see :class:`shopaudit.operators.store.SalesStore`."""
    store = SalesStore(spark, table)
    store.fill(settled_sales_fact(spark, base_dir), path)
    return store


def sales_store_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the sales fact, apply the order updates, and report what happened to each month.

    Months that no changed order touches are not written again.
    """
    store = fill_sales_store(spark, base_dir, f"sales_store_{uuid.uuid4().hex[:12]}", scratch_path(spark, "sales-store"))
    shop = Shop.load(spark, base_dir)
    effects = store.refresh(shop.orders, shop.updates)
    after = store.read().groupBy("period").agg(F.count(F.lit(1)).alias("items_after"), F.sum("sale_price").alias("revenue"))
    rows = (after.unionByName(effects, True).groupBy("period")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("items_after", "entered", "dropped", "changed")],
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue_after")))
    # A refresh only moves items, so a month's earlier count follows from its later one.
    before = (F.col("items_after") - F.col("entered") + F.col("dropped")).alias("items_before")
    return rows.select("period", before, "items_after", "entered", "dropped", "changed",
                       (F.col("entered") + F.col("dropped") + F.col("changed") > 0).alias("rewritten"), "revenue_after")


SALES_STORE_REFRESH_SQL = f"""
WITH merged AS ({ORDERS_SNAPSHOT_MERGE_SQL}),
before AS (SELECT *, strftime(order_delivered_at, '%Y-%m') AS period FROM ({SETTLED_SALES_FACT_SQL})),
after AS (SELECT *, strftime(order_delivered_at, '%Y-%m') AS period
          FROM ({SETTLED_SALES_FACT_SQL.replace('JOIN shop_orders o', 'JOIN merged o')})),
pairs AS (SELECT coalesce(b.period, a.period) AS period, b.id AS old, a.id AS new, a.sale_price, b IS DISTINCT FROM a AS differs
          FROM before b FULL JOIN after a ON a.id = b.id AND a.period IS NOT DISTINCT FROM b.period)
SELECT period, count(old) AS items_before, count(new) AS items_after, count(*) FILTER (WHERE old IS NULL) AS entered,
  count(*) FILTER (WHERE new IS NULL) AS dropped, count(*) FILTER (WHERE old = new AND differs) AS changed,
  bool_or(differs) AS rewritten, coalesce(sum(sale_price), 0) AS revenue_after
FROM pairs GROUP BY 1
"""
