"""Which items the returns audit counts, and one name for each market."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.functions.expressions import in_window, period_label
from shopaudit.operators.sales import dedupe_items
from shopaudit.params import DEFAULT_SCOPE, SETTLED_STATUSES, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.sources.tables import Shop

# English names of markets that the shop names otherwise, without case and accents.
OTHER_NAMES = {"brazil": "brasil"}


def audit_coverage_waterfall(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Every item sold, by month of sale and by whether the returns audit counts it or why not."""
    shop = Shop.load(spark, base_dir)
    orders = shop.orders.select("order_id", "delivered_at", F.lit(True).alias("known_order"))
    items = dedupe_items(shop.raw_items.select(F.col("id").alias("item_id"), "order_id", "product_id", "status", "created_at", "sale_price")
                         .join(orders, "order_id", "left"))
    products = shop.products.select(F.col("id").alias("product_id"), "category", "cost", F.lit(True).alias("known_product"))
    exact = F.coalesce(F.col("status").isin(*SETTLED_STATUSES), F.lit(False))
    meant = F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")).isin(*[s.lower() for s in SETTLED_STATUSES])
    outcome = (F.when(F.col("known_product").isNull(), "unknown_product")
               .when(~F.col("category").eqNullSafe(F.lit(scope.category)), "other_category")
               .when(F.col("known_order").isNull(), "unknown_order")
               .when(~exact & meant, "misspelt_status").when(~exact, "not_settled")
               .when(F.col("delivered_at").isNull(), "no_delivery_date")
               .when(~in_window("delivered_at", scope.start, scope.end), "outside_window").otherwise("counted"))
    return items.join(products, "product_id", "left").groupBy(period_label("created_at").alias("period"), outcome.alias("outcome")).agg(
        F.count("*").alias("items"), F.count_if(F.col("sale_price").isNull()).alias("no_price"),
        F.count_if(F.col("cost").isNull()).alias("no_cost"),
        F.coalesce(F.sum("sale_price"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))


AUDIT_COVERAGE_WATERFALL_SQL = f"""
WITH {S.ITEMS}
SELECT strftime(i.created_at, '%Y-%m') AS period,
  CASE WHEN p.id IS NULL THEN 'unknown_product' WHEN p.category IS DISTINCT FROM '{S.CATEGORY}' THEN 'other_category'
       WHEN o.order_id IS NULL THEN 'unknown_order' WHEN i.status IN ('Complete', 'Returned') AND o.delivered_at IS NULL THEN 'no_delivery_date'
       WHEN i.status IN ('Complete', 'Returned') AND {S.in_window('o.delivered_at')} THEN 'counted'
       WHEN i.status IN ('Complete', 'Returned') THEN 'outside_window'
       WHEN lower(trim(i.status)) IN ('complete', 'returned') THEN 'misspelt_status' ELSE 'not_settled' END AS outcome,
  count(*) AS items, count(*) FILTER (WHERE i.sale_price IS NULL) AS no_price, count(*) FILTER (WHERE p.cost IS NULL) AS no_cost,
  coalesce(sum(i.sale_price), 0) AS revenue
FROM items i LEFT JOIN products p ON p.id = i.product_id LEFT JOIN shop_orders o ON o.order_id = i.order_id
GROUP BY 1, 2
"""


def market_key(name: str) -> str | None:
    """What all spellings of a market have in common; None for a blank one."""
    letters = unicodedata.normalize("NFD", name.strip().casefold())
    key = "".join(c for c in letters if not unicodedata.combining(c))
    return OTHER_NAMES.get(key, key) or None


def market_names(users: DataFrame) -> DataFrame:
    """``(country, market, customers)``: each stored spelling, its market's name and its customers."""
    def keys(names: pd.Series) -> pd.Series:
        return names.map(market_key)

    spelt = users.where("country IS NOT NULL").groupBy("country").agg(F.count("*").alias("customers"))
    spelt = spelt.withColumns({"key": F.pandas_udf(keys, "string")("country"),
                               "shown": F.regexp_replace("country", r"(?U)^\s+|\s+$", "")})
    names = (spelt.groupBy("key", "shown").agg(F.sum("customers").alias("n"))
             .groupBy("key").agg(F.min_by("shown", F.struct(-F.col("n"), F.col("shown"))).alias("market")))
    return spelt.join(names, "key", "left").select("country", "market", "customers")


def changed_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each spelling that cleaning replaces, with its number of customers."""
    return market_names(Shop.load(spark, base_dir).users).where(~F.col("country").eqNullSafe(F.col("market")))


def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with one name per market: the spelling that most of its customers have."""
    users = Shop.load(spark, base_dir).users
    names = market_names(users).select(F.col("country").alias("spelt"), "market")
    return users.join(names, F.col("country") == F.col("spelt"), "left").select(
        "id", "market", F.col("country").alias("country_stored"), (~F.col("market").eqNullSafe(F.col("country"))).alias("changed"),
        "gender", "traffic_source", "created_at")


def write_clean_customers(spark: SparkSession, base_dir: str, path: str) -> None:
    clean_customers(spark, base_dir).write.mode("overwrite").parquet(path)


CLEAN_CUSTOMERS_SQL = """
WITH k AS (SELECT *, trim(country, E' \\t\\n\\r') AS shown, replace(strip_accents(lower(trim(country, E' \\t\\n\\r'))), 'brazil', 'brasil') AS key
           FROM users),
m AS (SELECT key, shown FROM k WHERE key <> '' GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, shown) = 1)
SELECT id, m.shown AS market, country AS country_stored, m.shown IS DISTINCT FROM country AS changed, gender, traffic_source, created_at
FROM k LEFT JOIN m USING (key)
"""
