"""Sales bases: order items joined to their product, order and customer.

Every report starts from one of three bases:

* :func:`settled_items` - items with status exactly ``Complete`` or ``Returned`` whose order
  was delivered in the window, on the **order** delivery clock (inner joins to orders and
  products; users optional, left or inner).
* :func:`item_clock_items` - items of any status on the **item** delivery clock, with
  orders and users left-joined, so an item whose order is unknown survives.
* :func:`enriched_items` - every distinct item with all partner columns, no filter.

Replayed item rows are exact copies sharing ``id`` (and therefore ``order_id``).  They are
removed with a deduplication keyed on ``(order_id, id)`` placed right after the join on
``order_id``: the join's hash partitioning on ``order_id`` already satisfies the
deduplication's distribution, so one shuffle both joins and deduplicates.

Plan notes for large data:

* Products are filtered to the category before the join; the filtered side is broadcast by
  adaptive execution only when its measured size is under the broadcast threshold.
* Customers are joined to order headers (one row per order) before the items, so a hot
  customer with a third of all orders skews the smaller join, which adaptive execution
  splits, and the item join on ``order_id`` stays evenly spread.
* Date windows are half-open timestamp ranges, pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopaudit.functions.expressions import in_window, on_or_before
from shopaudit.params import RETURNED, SETTLED_STATUSES, AuditScope
from shopaudit.sources.tables import Shop

USER_ATTRIBUTES = ("country", "gender", "traffic_source")


def customers(shop: Shop) -> DataFrame:
    return shop.users.select(F.col("id").alias("user_id"), *USER_ATTRIBUTES)


def products_in_scope(shop: Shop, category: str | None) -> DataFrame:
    products = shop.products
    if category is not None:
        products = products.where(F.col("category") == category)
    return products.select(F.col("id").alias("product_id"), "category", "brand", "cost",
                           "retail_price")


def order_headers(shop: Shop, scope: AuditScope | None, users: str | None,
                  until_only: bool = False) -> DataFrame:
    """Orders delivered in the scope's window, with customer attributes when asked."""
    orders = shop.orders
    if scope is not None:
        window = (on_or_before("delivered_at", scope.end) if until_only
                  else in_window("delivered_at", scope.start, scope.end))
        orders = orders.where(window)
    orders = orders.select("order_id", "user_id",
                           F.col("created_at").alias("order_created_at"),
                           F.col("delivered_at"))
    if users:
        orders = orders.join(customers(shop), "user_id", users)
    return orders


def dedupe_items(df: DataFrame) -> DataFrame:
    """Keep one row per item id; the copies are identical, so any row will do."""
    return df.dropDuplicates(["order_id", "item_id"])


def settled_items(shop: Shop, scope: AuditScope | None, users: str | None = None,
                  statuses: tuple[str, ...] = SETTLED_STATUSES,
                  category: bool = True, products: bool = True,
                  until_only: bool = False) -> DataFrame:
    """Settled items of the scope, one row per item id, on the order delivery clock.

    Columns: ``item_id, order_id, product_id, status, is_returned, price,
    item_returned_at, user_id, order_created_at, delivered_at`` and, with ``products``,
    ``category, brand, cost, retail_price``; with ``users`` (``"left"`` or ``"inner"``)
    also ``country, gender, traffic_source``.  A filter is left out for ``scope`` None (dates),
    empty ``statuses`` or ``category`` False.
    """
    items = shop.raw_items
    if statuses:
        items = items.where(F.col("status").isin(*statuses))
    items = items.select(
        F.col("id").alias("item_id"), "order_id", "product_id", "status",
        (F.col("status") == RETURNED).alias("is_returned"),
        F.col("sale_price").alias("price"),
        F.col("returned_at").alias("item_returned_at"))
    if products:
        items = items.join(products_in_scope(shop, scope.category if category else None),
                           "product_id")
    base = items.join(order_headers(shop, scope, users, until_only), "order_id")
    return dedupe_items(base)


def item_clock_items(shop: Shop, scope: AuditScope) -> DataFrame:
    """Items of the scope's category delivered (item clock) in the window, any status.

    Orders and customers are left-joined; items whose order or customer is unknown keep
    NULL attributes.  Items whose product is unknown cannot match the category.
    """
    items = (shop.raw_items
             .where(in_window("delivered_at", scope.start, scope.end))
             .select(F.col("id").alias("item_id"), "order_id", "product_id", "status",
                     (F.col("status") == RETURNED).alias("is_returned"),
                     F.col("sale_price").alias("price"), "delivered_at"))
    items = items.join(products_in_scope(shop, scope.category), "product_id")
    headers = (shop.orders.select("order_id", "user_id")
               .join(customers(shop), "user_id", "left"))
    return dedupe_items(items.join(headers, "order_id", "left"))


def enriched_items(shop: Shop) -> DataFrame:
    """Every distinct item with its product, order clocks and customer; nothing dropped."""
    items = shop.raw_items.select(
        F.col("id").alias("item_id"), "order_id", "product_id", "sale_price", "status",
        F.col("delivered_at").alias("item_delivered_at"))
    products = shop.products.select(F.col("id").alias("product_id"), "category", "brand",
                                    "cost")
    headers = (shop.orders.select("order_id", "user_id",
                                  F.col("created_at").alias("order_created_at"),
                                  F.col("delivered_at").alias("order_delivered_at"))
               .join(customers(shop), "user_id", "left"))
    fact = dedupe_items(items.join(headers, "order_id", "left"))
    return fact.join(products, "product_id", "left")
