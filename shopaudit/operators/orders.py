"""Order-header measures: lead time, repeat buying, cohorts, and applying the change feed.

Plan notes for large data: a few heavy buyers hold thousands of orders, so per-customer
work is written as aggregations (partial aggregation bounds what each task sends for a
hot customer), never as a window or sort over all of one customer's orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopaudit.functions.expressions import (
    calendar_days, elapsed_days, elapsed_seconds, in_window, pct, safe_div,
)
from shopaudit.params import AuditScope
from shopaudit.sources.tables import Shop

SHIPPING_STATUSES = ("Shipped", "Complete")


def _ym(ts: str):
    return F.year(ts).alias("year"), F.month(ts).alias("month")


def monthly_lead_time(shop: Shop, scope: AuditScope) -> DataFrame:
    """Per creation month: shipped or completed orders and mean days to shipment (unrounded)."""
    orders = shop.orders.where(F.col("status").isin(*SHIPPING_STATUSES)
                               & in_window("created_at", scope.start, scope.end))
    return orders.groupBy(*_ym("created_at")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(elapsed_days("created_at", "shipped_at")).alias("avg_elapsed_days"),
        F.avg(calendar_days("created_at", "shipped_at")).alias("avg_calendar_days"))


def monthly_repeat_buyers(shop: Shop, scope: AuditScope) -> DataFrame:
    """Per creation month: buyers, buyers with two or more orders that month, and the share.

    All orders with NULL customer form one buyer.
    """
    orders = shop.orders.where(in_window("created_at", scope.start, scope.end))
    per_buyer = (orders.groupBy(*_ym("created_at"), "user_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_buyer.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_buyer_pct", pct("repeat_buyers", "buyers")))


def monthly_order_activity(shop: Shop, scope: AuditScope) -> DataFrame:
    """Lead time and repeat buying per creation month from one pass over the orders.

    Orders are reduced once to (month, customer) rows carrying the order count and the
    shipping-day sums of shipped or completed orders; both measures are then read off those
    rows.  Means are exact integer sums over counts, equal to :func:`monthly_lead_time`.
    """
    orders = shop.orders.where(in_window("created_at", scope.start, scope.end))
    shipping = F.col("status").isin(*SHIPPING_STATUSES)
    elapsed = F.when(shipping, elapsed_days("created_at", "shipped_at"))
    calendar = F.when(shipping, calendar_days("created_at", "shipped_at"))
    per_buyer = orders.groupBy(*_ym("created_at"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(shipping).alias("shipping"),
        F.sum(elapsed).alias("e_sum"), F.count(elapsed).alias("e_n"),
        F.sum(calendar).alias("c_sum"), F.count(calendar).alias("c_n"))
    m = per_buyer.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
        F.sum("shipping").alias("shipping_orders"),
        F.sum("e_sum").alias("e_sum"), F.sum("e_n").alias("e_n"),
        F.sum("c_sum").alias("c_sum"), F.sum("c_n").alias("c_n"))
    return m.select("year", "month", "buyers", "repeat_buyers",
                    pct("repeat_buyers", "buyers").alias("repeat_buyer_pct"),
                    "shipping_orders",
                    safe_div("e_sum", "e_n").alias("avg_elapsed_days"),
                    safe_div("c_sum", "c_n").alias("avg_calendar_days"))


def monthly_repeat_orders(shop: Shop, scope: AuditScope) -> DataFrame:
    """Per delivery month: delivered orders and those that are not the customer's first.

    Only orders delivered in the window count, so earlier history is invisible.  A
    customer's first order is the least ``(delivered_at, order_id)``; every other order is
    a repeat.  So repeats = orders - first orders, counted per month: two aggregations and
    no numbering of each customer's orders.
    """
    orders = (shop.orders.where(in_window("delivered_at", scope.start, scope.end))
              .select("order_id", "user_id", "delivered_at"))
    per_month = orders.groupBy(*_ym("delivered_at")).agg(F.count(F.lit(1)).alias("orders"))
    firsts = (orders.groupBy("user_id")
              .agg(F.min(F.struct("delivered_at", "order_id")).alias("f"))
              .groupBy(*_ym("f.delivered_at")).agg(F.count(F.lit(1)).alias("firsts")))
    return (per_month.join(firsts, ["year", "month"], "left")
            .select("year", "month", "orders",
                    (F.col("orders") - F.coalesce(F.col("firsts"), F.lit(0))).alias("repeat_orders"))
            .withColumn("repeat_order_pct", pct("repeat_orders", "orders")))


def cohort_activity(shop: Shop, scope: AuditScope) -> DataFrame:
    """Per first-order month cohort and months since: cohort size and active customers.

    Orders are first reduced to distinct (customer, month) pairs, at most one per month of
    the window per customer, so the per-customer window that finds each cohort is bounded.
    """
    orders = shop.orders.where(F.col("user_id").isNotNull()
                               & in_window("created_at", scope.start, scope.end))
    t = (F.year("created_at") - scope.start.year) * 12 + F.month("created_at") - 1
    active = orders.select("user_id", t.alias("t")).distinct()
    active = active.withColumn("c", F.min("t").over(Window.partitionBy("user_id")))
    counts = (active.groupBy("c", (F.col("t") - F.col("c")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("c"))
    return counts.withColumn("cohort_size", size).withColumn(
        "cohort", F.format_string("%04d-%02d", F.floor(F.col("c") / 12) + scope.start.year,
                                  F.col("c") % 12 + 1))


ORDER_STATE = ("status", "shipped_at", "delivered_at", "returned_at")


def unique_updates(updates: DataFrame) -> DataFrame:
    """One row per update id: the copy that arrived first (earliest ``ingested_at``).

    Re-sent copies normally repeat the update with a later arrival time; whatever a later
    copy carries, the first arrival is the update.
    """
    cols = [c for c in updates.columns if c not in ("update_id", "ingested_at")]
    first = F.min(F.struct("ingested_at", *cols)).alias("_first")
    return updates.groupBy("update_id").agg(first).select(
        "update_id", *[F.col(f"_first.{c}").alias(c) for c in cols],
        F.col("_first.ingested_at").alias("ingested_at"))


def latest_updates(updates: DataFrame) -> DataFrame:
    """The winning update per order: latest ``changed_at``, then first arrival, then id.

    A max over a struct is an ordinary aggregation, so it merges partial results in any
    order: applying the feed in batches, or again, gives the same winner.
    """
    win = F.max(F.struct("changed_at", "ingested_at", "update_id", *ORDER_STATE)).alias("w")
    return (updates.groupBy("order_id").agg(win)
            .select("order_id", F.col("w.changed_at").alias("last_changed_at"),
                    *[F.col(f"w.{c}").alias(c) for c in ORDER_STATE],
                    F.col("w.ingested_at").alias("win_ingested_at"),
                    F.col("w.update_id").alias("win_update_id")))


def apply_updates(orders: DataFrame, winners: DataFrame) -> DataFrame:
    """Current state of every order: the winning update replaces the order's state columns.

    Orders without updates keep their state and get a NULL ``last_changed_at``.  Values
    are replaced even by NULL, because the update carries the order's clocks after it.
    """
    joined = orders.join(winners.select("order_id", "last_changed_at",
                                        *[F.col(c).alias(f"u_{c}") for c in ORDER_STATE]),
                         "order_id", "left")
    has_update = F.col("last_changed_at").isNotNull()
    return joined.select(
        "order_id", "user_id",
        *[F.when(has_update, F.col(f"u_{c}")).otherwise(F.col(c)).alias(c) for c in ORDER_STATE[:1]],
        "created_at",
        *[F.when(has_update, F.col(f"u_{c}")).otherwise(F.col(c)).alias(c) for c in ORDER_STATE[1:]],
        "last_changed_at")


def status_periods(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """From when to when each order held which status, in periods numbered from 1.

    ``updates`` holds unique updates.  An order starts with its header's status, held since an
    unknown time.  Of updates at the same instant only the winner of :func:`latest_updates`
    counts, and neighbouring entries with one status are one period.  An order passes a
    handful of statuses, so ordering them per order stays small.
    """
    entries = (updates.join(orders.select("order_id"), "order_id", "left_semi")
               .groupBy("order_id", "changed_at")
               .agg(F.max_by("status", F.struct("ingested_at", "update_id")).alias("status"))
               .unionByName(orders.select("order_id", "status"), allowMissingColumns=True))
    timeline = Window.partitionBy("order_id").orderBy(F.col("changed_at").asc_nulls_first())
    begins = F.col("changed_at").isNull() | ~F.col("status").eqNullSafe(F.lag("status").over(timeline))
    return (entries.withColumn("begins", begins).where("begins").select(
        "order_id", F.row_number().over(timeline).alias("period_no"), "status",
        F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(timeline).alias("valid_to"))
        .withColumns({"held_seconds": elapsed_seconds("valid_from", "valid_to"),
                      "is_current": F.col("valid_to").isNull()}))


def order_versions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Every order's states as they were known, each with the days on which it was the latest.

    ``updates`` may hold re-sent copies.  Columns: those of the order, ``known_from`` (the first
    day, NULL for the order as stored) and ``known_to`` (the day on which another state took its
    place, NULL for the last).  A day counts with all updates that first arrived on it.  Of these
    and all earlier ones the latest change wins, as in :func:`latest_updates`, so an old change
    that arrives late makes no new version.
    """
    state = F.struct("changed_at", "ingested_at", "update_id", *ORDER_STATE)
    daily = (unique_updates(updates).groupBy("order_id", F.to_date("ingested_at").alias("day"))
             .agg(F.max(state).alias("state")))
    # An order changes on a handful of days, so each order's window stays small.
    days = Window.partitionBy("order_id").orderBy("day")
    latest = F.max("state").over(days.rowsBetween(Window.unboundedPreceding, 0))
    daily = (daily.withColumn("latest", latest)
             .withColumn("before", F.lag("latest").over(days))
             .where(F.col("before").isNull() | (F.col("latest.update_id") != F.col("before.update_id")))
             .withColumn("known_to", F.lead("day").over(days)))
    version = F.struct(*[F.col(f"latest.{c}").alias(c) for c in ORDER_STATE], F.col("day").alias("known_from"), "known_to")
    # Versions are unfolded from one row per order.  A union of joined frames fails when it is itself
    # joined by order_id and the tables are too large to broadcast.
    later = daily.groupBy("order_id").agg(F.collect_list(version).alias("later"))
    stored = F.struct(*ORDER_STATE, F.lit(None).cast("date").alias("known_from"),
                      F.array_min("later.known_from").alias("known_to"))
    versions = F.concat(F.array(stored), F.coalesce("later", F.array()))
    return (orders.join(later, "order_id", "left")
            .select("order_id", "user_id", "created_at", F.explode(versions).alias("version"))
            .select("order_id", "user_id", "created_at", "version.*"))


def orders_known_on(versions: DataFrame, day: dt.date) -> DataFrame:
    """The orders as they were known at the end of a day."""
    return versions.where((F.col("known_from").isNull() | (F.col("known_from") <= F.lit(day)))
                          & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(day)))
                          ).drop("known_from", "known_to")
