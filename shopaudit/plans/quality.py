"""Clean tables, the quality report, the enriched sales fact and the current-orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.operators import orders as O
from shopaudit.operators.sales import enriched_items
from shopaudit.plans import _sql as S
from shopaudit.sources import cleaning as C
from shopaudit.sources.tables import Shop


def clean_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order items once per id, without rows naming an unknown order or product.

    See :func:`quarantined_order_items` for the rows set apart, and
    :func:`write_clean_order_items` to write both tables.
    """
    return C.clean_items(Shop.load(spark, base_dir))


def quarantined_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct items naming an unknown order (checked first) or product, with the reason."""
    return C.quarantined_items(Shop.load(spark, base_dir))


def write_clean_order_items(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write ``clean_order_items`` and ``order_items_quarantine`` under ``out_dir``."""
    shop = Shop.load(spark, base_dir)
    C.clean_items(shop).write.mode("overwrite").parquet(f"{out_dir}/clean_order_items")
    C.quarantined_items(shop).write.mode("overwrite").parquet(f"{out_dir}/order_items_quarantine")


CLEAN_ORDER_ITEMS_SQL = f"""
WITH {S.ITEMS}
SELECT i.*, i.status = 'Returned' AS is_returned FROM items i
WHERE i.order_id IN (SELECT order_id FROM shop_orders) AND i.product_id IN (SELECT id FROM products)
"""


def clean_web_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site events once per id, first arrival kept, with event date and lateness."""
    return C.clean_events(Shop.load(spark, base_dir))


def write_clean_web_events(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the clean events partitioned by event date.

    Only the dates present are replaced, so a rerun over the same input leaves the table
    unchanged and a run over new days leaves older days alone.
    """
    (clean_web_events(spark, base_dir).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date")
     .parquet(f"{out_dir}/clean_web_events"))


CLEAN_WEB_EVENTS_SQL = f"""
WITH {S.FIRST_EVENTS}
SELECT id, user_id, sequence_number, session_id, created_at, ingested_at,
  ip_address, browser, traffic_source, uri, event_type, CAST(created_at AS DATE) AS event_date,
  date_sub('second', created_at, ingested_at) AS lateness_seconds
FROM ev1
"""


def input_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct keys, extra copies, dangling references, odd statuses and NULL keys
    of the six raw tables.  A table that does not match its declared schema fails the run."""
    return C.quality_report(Shop.load(spark, base_dir))


def write_input_quality_report(spark: SparkSession, base_dir: str, path: str) -> None:
    input_quality_report(spark, base_dir).write.mode("overwrite").parquet(path)


INPUT_QUALITY_REPORT_SQL = """
WITH odd AS (SELECT 'x')
SELECT 'products' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_keys,
  count(*) - count(DISTINCT id) AS extra_copies, 0::BIGINT AS dangling_refs, 0::BIGINT AS odd_status,
  count(*) FILTER (WHERE id IS NULL) AS null_first FROM products
UNION ALL
SELECT 'users', count(*), count(DISTINCT id), count(*) - count(DISTINCT id), 0, 0,
  count(*) FILTER (WHERE id IS NULL) FROM users
UNION ALL
SELECT 'shop_orders', count(*), count(DISTINCT order_id), count(*) - count(DISTINCT order_id),
  count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)),
  count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Processing','Shipped','Complete','Cancelled','Returned')),
  count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL
SELECT 'order_items', count(*), count(DISTINCT id), count(*) - count(DISTINCT id),
  count(*) FILTER (WHERE (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders))
                      OR (product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products))),
  count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Processing','Shipped','Complete','Cancelled','Returned')),
  count(*) FILTER (WHERE id IS NULL) FROM order_items
UNION ALL
SELECT 'web_events', count(*), count(DISTINCT id), count(*) - count(DISTINCT id),
  count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)), 0,
  count(*) FILTER (WHERE id IS NULL) FROM web_events
UNION ALL
SELECT 'order_updates', count(*), count(DISTINCT update_id), count(*) - count(DISTINCT update_id),
  count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)),
  count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Processing','Shipped','Complete','Cancelled','Returned')),
  count(*) FILTER (WHERE update_id IS NULL) FROM order_updates
"""


def settled_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct item with its product, order clocks and customer; no item is lost."""
    fact = enriched_items(Shop.load(spark, base_dir))
    return fact.select(
        F.col("item_id").alias("id"), "order_id", "product_id", "sale_price", "status",
        "item_delivered_at", "category", "brand", "cost",
        (F.col("sale_price") - F.col("cost")).alias("margin"), "user_id", "order_created_at",
        "order_delivered_at", "country", "gender", "traffic_source")


def write_settled_sales_fact(spark: SparkSession, base_dir: str, path: str) -> None:
    settled_sales_fact(spark, base_dir).write.mode("overwrite").parquet(path)


SETTLED_SALES_FACT_SQL = f"""
WITH {S.ITEMS}
SELECT i.id, i.order_id, i.product_id, i.sale_price, i.status, i.delivered_at AS item_delivered_at,
  p.category, p.brand, p.cost, i.sale_price - p.cost AS margin, o.user_id,
  o.created_at AS order_created_at, o.delivered_at AS order_delivered_at,
  u.country, u.gender, u.traffic_source
FROM items i LEFT JOIN products p ON p.id = i.product_id
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN users u ON u.id = o.user_id
"""


def orders_snapshot_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every order after applying the change feed.

    Per order, the update with the latest ``changed_at`` wins (ties: earlier-arrived copy's
    later first arrival, then larger update id) and replaces status and clocks.  Updates
    for unknown orders never reach the result; see :func:`unmatched_order_updates`.
    """
    shop = Shop.load(spark, base_dir)
    winners = O.latest_updates(O.unique_updates(shop.updates))
    return O.apply_updates(shop.orders, winners)


def unmatched_order_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates (once per id) naming an order that does not exist, set aside for review."""
    shop = Shop.load(spark, base_dir)
    return O.unique_updates(shop.updates).join(shop.orders.select("order_id"), "order_id",
                                               "left_anti")


ORDERS_SNAPSHOT_MERGE_SQL = f"""
WITH {S.FIRST_UPDATES},
u AS (SELECT update_id, order_id, status, changed_at, shipped_at, delivered_at, returned_at,
        ingested_at AS ing FROM up1),
w AS (SELECT order_id, arg_max(update_id, (changed_at, ing, update_id)) AS win FROM u GROUP BY 1),
x AS (SELECT u.* FROM u JOIN w ON u.order_id = w.order_id AND u.update_id = w.win)
SELECT o.order_id, o.user_id,
  CASE WHEN x.update_id IS NULL THEN o.status ELSE x.status END AS status, o.created_at,
  CASE WHEN x.update_id IS NULL THEN o.shipped_at ELSE x.shipped_at END AS shipped_at,
  CASE WHEN x.update_id IS NULL THEN o.delivered_at ELSE x.delivered_at END AS delivered_at,
  CASE WHEN x.update_id IS NULL THEN o.returned_at ELSE x.returned_at END AS returned_at,
  x.changed_at AS last_changed_at
FROM shop_orders o LEFT JOIN x ON x.order_id = o.order_id
"""


def order_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which status each order held from when to when, to find where orders get stuck."""
    shop = Shop.load(spark, base_dir)
    return O.status_periods(shop.orders, O.unique_updates(shop.updates))


ORDER_STATUS_HISTORY_SQL = f"""
WITH {S.FIRST_UPDATES},
u AS (SELECT order_id, changed_at, status FROM up1 WHERE order_id IN (SELECT order_id FROM shop_orders)
      QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY ingested_at DESC, update_id DESC) = 1),
e AS (SELECT order_id, NULL AS changed_at, status FROM shop_orders UNION ALL SELECT * FROM u),
c AS (SELECT * FROM e QUALIFY changed_at IS NULL OR status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)),
p AS (SELECT order_id, row_number() OVER w AS period_no, status, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
      FROM c WINDOW w AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST))
SELECT order_id, period_no::INT AS period_no, status, valid_from, valid_to,
  date_sub('second', valid_from, valid_to) AS held_seconds, valid_to IS NULL AS is_current
FROM p
"""
