"""Cleaning the raw feeds: deduplication, quarantine of dangling rows, quality counts.

Nothing is trimmed, recased or filled: the clean tables hold values as stored, and
nonstandard spellings are reported, not repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopaudit.functions.expressions import elapsed_seconds
from shopaudit.operators.web import first_arrivals
from shopaudit.params import RETURNED, STANDARD_STATUSES
from shopaudit.sources.schemas import KEYS, SCHEMAS
from shopaudit.sources.tables import Shop

UNKNOWN_ORDER, UNKNOWN_PRODUCT = "unknown_order", "unknown_product"


def flagged_order_items(shop: Shop) -> DataFrame:
    """Distinct order items with a ``reason`` (NULL when the item is clean).

    The order check comes first.  Replayed copies are identical rows sharing ``id`` and
    ``order_id``; deduplicating on ``(order_id, id)`` right after the join on ``order_id``
    reuses that join's partitioning, so deduplication costs no extra shuffle.
    """
    items = shop.raw_items
    orders = shop.orders.select("order_id", F.lit(True).alias("_has_order"))
    products = shop.products.select(F.col("id").alias("product_id"),
                                    F.lit(True).alias("_has_product"))
    joined = (items.join(orders, "order_id", "left")
              .dropDuplicates(["order_id", "id"])
              .join(products, "product_id", "left"))
    reason = (F.when(F.col("_has_order").isNull(), UNKNOWN_ORDER)
              .when(F.col("_has_product").isNull(), UNKNOWN_PRODUCT))
    return joined.select(*items.columns, reason.alias("reason"))


def clean_items(shop: Shop) -> DataFrame:
    """Kept items: all item columns unchanged plus ``is_returned`` (status exactly Returned)."""
    cols = SCHEMAS["order_items"].fieldNames()
    return (flagged_order_items(shop).where(F.col("reason").isNull())
            .select(*cols, (F.col("status") == RETURNED).alias("is_returned")))


def quarantined_items(shop: Shop) -> DataFrame:
    """Rejected distinct items with their reason."""
    cols = SCHEMAS["order_items"].fieldNames()
    return flagged_order_items(shop).where(F.col("reason").isNotNull()).select(*cols, "reason")


def clean_events(shop: Shop) -> DataFrame:
    """One row per event id - the copy that arrived first, all columns as stored - with
    the event date and the lateness in whole seconds."""
    firsts = first_arrivals(shop.raw_events, *SCHEMAS["web_events"].fieldNames())
    return firsts.select(*SCHEMAS["web_events"].fieldNames(),
                         F.to_date("created_at").alias("event_date"),
                         elapsed_seconds("created_at", "ingested_at").alias("lateness_seconds"))


def _quality_row(name: str, df: DataFrame, dangling: Column, odd_status: Column) -> DataFrame:
    key = F.col(KEYS[name])
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("distinct_keys"),
        odd_status.alias("odd_status"),
        F.count_if(key.isNull()).alias("null_first"),
    ).select("table_name", "rows", "distinct_keys",
             (F.col("rows") - F.col("distinct_keys")).alias("extra_copies"),
             F.coalesce(dangling, F.lit(0)).cast("long").alias("dangling_refs"), "odd_status", "null_first")


def _odd_status() -> Column:
    s = F.col("status")
    return F.count_if(s.isNotNull() & ~s.isin(*STANDARD_STATUSES))


def _references(df: DataFrame, *refs: str) -> DataFrame:
    """How often each reference occurs.  Counting before the join leaves a hot reference,
    such as a best seller or a missing customer, with one row per task."""
    return df.groupBy(*refs).agg(F.count(F.lit(1)).alias("n"))


def _dangling(df: DataFrame, ref: str, known: DataFrame, key: str) -> Column:
    """Rows of ``df`` whose non-NULL ``ref`` names no row of ``known``."""
    return (_references(df.where(F.col(ref).isNotNull()), ref)
            .join(known.select(F.col(key).alias(ref)), ref, "left_anti").agg(F.sum("n")).scalar())


def _dangling_items(shop: Shop) -> Column:
    """Items that name an unknown order or an unknown product, each counted once."""
    orders = shop.orders.select("order_id").distinct().withColumn("_order", F.lit(True))
    products = shop.products.select(F.col("id").alias("product_id")).distinct().withColumn("_product", F.lit(True))
    lost_order = F.col("order_id").isNotNull() & F.col("_order").isNull()
    lost_product = F.col("product_id").isNotNull() & F.col("_product").isNull()
    return (_references(shop.raw_items, "order_id", "product_id").join(orders, "order_id", "left")
            .groupBy("product_id", lost_order.alias("_lost")).agg(F.sum("n").alias("n"))
            .join(products, "product_id", "left").where(F.col("_lost") | lost_product).agg(F.sum("n")).scalar())


def quality_report(shop: Shop) -> DataFrame:
    """Row counts, repeated keys, dangling references and odd status spellings per table."""
    none = F.lit(0).cast("long")
    rows = [
        _quality_row("products", shop.products, none, none),
        _quality_row("users", shop.users, none, none),
        _quality_row("shop_orders", shop.orders, _dangling(shop.orders, "user_id", shop.users, "id"), _odd_status()),
        _quality_row("order_items", shop.raw_items, _dangling_items(shop), _odd_status()),
        _quality_row("web_events", shop.raw_events, _dangling(shop.raw_events, "user_id", shop.users, "id"), none),
        _quality_row("order_updates", shop.updates, _dangling(shop.updates, "order_id", shop.orders, "order_id"),
                     _odd_status()),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
