"""The building blocks of the audit reports, each as a small query over the raw tables.

Reports compose these operations; exposing them one by one lets an analyst run and check
each step on its own: table scans with declared schemas, projections, the audit's filters
and joins, the aggregate forms, windows, sorts, scalar functions, and every business
measure per month.  Measures are computed on the settled base of the audit scope unless
their docstring says otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopaudit.functions import expressions as X
from shopaudit.functions import measures as M
from shopaudit.operators import orders as O
from shopaudit.operators import web as W
from shopaudit.operators.ranking import numbered_within
from shopaudit.operators.sales import item_clock_items, products_in_scope, settled_items
from shopaudit.params import DEFAULT_SCOPE, SETTLED_STATUSES, AuditScope
from shopaudit.sources.tables import Shop

MONTH = ["year", "month"]


def _shop(spark, base_dir) -> Shop:
    return Shop.load(spark, base_dir)


def _by_month(ts: str = "delivered_at") -> list:
    return [F.year(ts).alias("year"), F.month(ts).alias("month")]


# Scans: each raw table with its declared schema.

def scan_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order items as stored, read with the declared schema."""
    return _shop(spark, base_dir).raw_items


def scan_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products and their unit costs."""
    return _shop(spark, base_dir).products


def scan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order headers with their clocks."""
    return _shop(spark, base_dir).orders


def scan_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer attributes."""
    return _shop(spark, base_dir).users


def scan_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The site clickstream as delivered."""
    return _shop(spark, base_dir).raw_events


# Projections and filters.

def project_columns(spark: SparkSession, base_dir: str,
                    scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Settled items projected to the audit's working columns, with the item margin."""
    base = settled_items(_shop(spark, base_dir), scope)
    return base.select("order_id", "category", "brand", F.col("price").alias("sale_price"),
                       "cost", (F.col("price") - F.col("cost")).alias("margin"), "status",
                       "delivered_at")


def project_extend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order item with all its columns plus the returned flag and period label."""
    items = _shop(spark, base_dir).raw_items
    return items.select("*", (F.col("status") == "Returned").alias("is_returned"),
                        X.period_label("delivered_at").alias("period"))


def filter_date_window(spark: SparkSession, base_dir: str,
                       scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Order items whose own delivery date lies in the window, both ends included."""
    items = _shop(spark, base_dir).raw_items
    return items.where(X.in_window("delivered_at", scope.start, scope.end))


def filter_equals(spark: SparkSession, base_dir: str,
                  scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Products of the audited category (exact text match)."""
    return products_in_scope(_shop(spark, base_dir), scope.category)


def filter_in_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order items whose status is exactly one of the settled statuses."""
    items = _shop(spark, base_dir).raw_items
    return items.where(F.col("status").isin(*SETTLED_STATUSES))


def filter_month_of_year(spark: SparkSession, base_dir: str,
                         scope: AuditScope = DEFAULT_SCOPE, month: int = 1) -> DataFrame:
    """Settled items whose order was delivered in one calendar month of any year.

    The month test cannot reach the Parquet scan, so it is paired with the window filter,
    which does.
    """
    base = settled_items(_shop(spark, base_dir), scope)
    return base.where(F.month("delivered_at") == month)


def filter_audit_scope(spark: SparkSession, base_dir: str,
                       scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Items passing the full audit scope: category, settled status, delivery window."""
    return settled_items(_shop(spark, base_dir), scope)


# Joins.

def join_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of any status, date and category inner-joined to their order and product."""
    return settled_items(_shop(spark, base_dir), None, statuses=(), category=False)


def join_sales_customers(spark: SparkSession, base_dir: str,
                         scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Sales joined to the order's customer; orders of unknown customers drop out."""
    return settled_items(_shop(spark, base_dir), scope, users="inner")


def join_sales_left(spark: SparkSession, base_dir: str,
                    scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Items of the category with order and customer left-joined: an unknown customer
    survives with a NULL country."""
    return item_clock_items(_shop(spark, base_dir), scope)


def join_monthly_kpis(spark: SparkSession, base_dir: str,
                      scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly finance per country with the site-wide monthly funnel attached on
    (year, month); the funnel frame has one row per month and is broadcast."""
    shop = _shop(spark, base_dir)
    fin = (settled_items(shop, scope, users="left")
           .groupBy(*_by_month(), "country").agg(*M.sales_sums()))
    funnel = W.monthly_funnel(shop, scope).select(*MONTH, "sessions", "purchases")
    return fin.join(F.broadcast(funnel), MONTH, "left")


def join_using(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly settled revenue joined to monthly repeat orders on same-named keys."""
    shop = _shop(spark, base_dir)
    fin = settled_items(shop, scope).groupBy(*_by_month()).agg(M.revenue())
    return fin.join(F.broadcast(O.monthly_repeat_orders(shop, scope)), MONTH, "left")


def join_grand_total(spark: SparkSession, base_dir: str,
                     scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Revenue per gender beside the grand total, attached with a window over the
    aggregated rows rather than a second scan."""
    g = settled_items(_shop(spark, base_dir), scope, users="inner").groupBy("gender").agg(M.revenue())
    return g.withColumn("revenue_total", F.sum("revenue").over(Window.partitionBy()))


# Aggregations.

def agg_group_by(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Sales sums per month and country; a NULL country forms its own group."""
    base = settled_items(_shop(spark, base_dir), scope, users="left")
    return base.groupBy(*_by_month(), "country").agg(*M.sales_sums(with_orders=True))


def _monthly(spark, base_dir, scope, *aggs) -> DataFrame:
    return settled_items(_shop(spark, base_dir), scope).groupBy(*_by_month()).agg(*aggs)


def agg_count_rows(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Items per month, returned ones included."""
    return _monthly(spark, base_dir, scope, M.items())


def agg_count_values(spark: SparkSession, base_dir: str,
                     scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Orders per creation month counting only those with a known customer id value."""
    orders = _shop(spark, base_dir).orders.where(X.in_window("created_at", scope.start, scope.end))
    return orders.groupBy(*_by_month("created_at")).agg(
        F.count(F.lit(1)).alias("orders"), F.count("user_id").alias("orders_with_customer"))


def agg_count_distinct(spark: SparkSession, base_dir: str,
                       scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Distinct orders with an item in scope, per month."""
    return _monthly(spark, base_dir, scope, M.orders())


def agg_count_if(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Returned items per month."""
    return _monthly(spark, base_dir, scope, M.returned())


def agg_sum(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Revenue, cost and margin sums per month; NULL terms are skipped."""
    return _monthly(spark, base_dir, scope, M.revenue(), M.cost_sum(), M.margin())


def agg_avg(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Mean price of priced items per month, as exact decimal sum over count."""
    m = _monthly(spark, base_dir, scope, M.revenue(), M.priced_items())
    return m.select(*MONTH, M.mean_price().alias("mean_price"))


def agg_global(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Whole-window sums in one row (one row even when nothing is in scope)."""
    return settled_items(_shop(spark, base_dir), scope).agg(*M.sales_sums(with_orders=True))


def agg_two_level(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Per month, buyers counted per entity first, then the share with two or more orders."""
    return O.monthly_repeat_buyers(_shop(spark, base_dir), scope)


# Windows.

def window_order_sequence(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Each customer's delivered orders in the window numbered by delivery time (then id).

    Numbering is split by day so no task sorts all of a heavy customer's orders: see
    :func:`shopaudit.operators.ranking.numbered_within`.
    """
    orders = (_shop(spark, base_dir).orders
              .where(X.in_window("delivered_at", scope.start, scope.end))
              .select("order_id", "user_id", "delivered_at"))
    return numbered_within(orders, "user_id", "delivered_at", "order_id", "order_seq")


def window_partition_total(spark: SparkSession, base_dir: str,
                           scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Revenue per month and country beside the month's total over all countries."""
    g = (settled_items(_shop(spark, base_dir), scope, users="left")
         .groupBy(*_by_month(), "country").agg(M.revenue()))
    return g.withColumn("month_revenue", F.sum("revenue").over(Window.partitionBy(*MONTH)))


# Sorts.

def sort_ascending(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly country sums ordered by year, month and country (NULL first)."""
    return agg_group_by(spark, base_dir, scope).orderBy("year", "month", "country")


def sort_descending_hidden(spark: SparkSession, base_dir: str,
                           scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Gender revenue rounded for output but ordered by the unrounded value, highest first."""
    g = settled_items(_shop(spark, base_dir), scope, users="inner").groupBy("gender").agg(M.revenue())
    return g.orderBy(F.col("revenue").desc()).select("gender", X.r2("revenue").alias("revenue"))


def sort_mixed(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Channel return rates ordered by year ascending, then rate descending."""
    base = settled_items(_shop(spark, base_dir), scope, users="inner")
    g = (base.groupBy(F.year("delivered_at").alias("year"), "traffic_source")
         .agg(M.items(), M.returned())
         .select("year", "traffic_source", X.r2(M.return_rate_pct()).alias("return_rate_pct")))
    return g.orderBy("year", F.col("return_rate_pct").desc(), "traffic_source")


# Scalar functions, applied per order.

def _orders(spark, base_dir) -> DataFrame:
    return _shop(spark, base_dir).orders


def fn_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's creation and delivery timestamps reduced to calendar dates."""
    return _orders(spark, base_dir).select("order_id", F.to_date("created_at").alias("created_date"),
                                           F.to_date("delivered_at").alias("delivered_date"))


def fn_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year and month of each order's delivery."""
    return _orders(spark, base_dir).select("order_id", *_by_month())


def fn_current_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders delivered from the window start up to today's date (the open-ended window)."""
    orders = _orders(spark, base_dir)
    start = DEFAULT_SCOPE.start
    return orders.where((F.to_date("delivered_at") >= F.lit(start))
                        & (F.to_date("delivered_at") <= F.current_date()))


def fn_day_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from creation to shipment: whole elapsed days and calendar-date difference."""
    return _orders(spark, base_dir).select(
        "order_id", X.elapsed_days("created_at", "shipped_at").alias("elapsed_days"),
        X.calendar_days("created_at", "shipped_at").alias("calendar_days"))


def fn_period_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's delivery year and month as text, and the ``yyyy-MM`` label."""
    return _orders(spark, base_dir).select(
        "order_id", X.year_text("delivered_at").alias("year"),
        X.month_text("delivered_at").alias("month"), X.period_label("delivered_at").alias("period"))


def fn_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's price with 15% return cost, rounded half away from zero to cents."""
    items = _shop(spark, base_dir).raw_items
    return items.select("id", "sale_price",
                        X.r2(F.col("sale_price") * F.lit(Decimal("0.15"))).alias("return_cost"))


def fn_safe_divide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's cost over list price; NULL when the list price is zero or NULL."""
    products = _shop(spark, base_dir).products
    return products.select("id", X.safe_div("cost", "retail_price").alias("cost_ratio"))


def fn_arithmetic(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Per settled item: margin (NULL if price or cost is NULL) and whether it exceeds 0."""
    base = settled_items(_shop(spark, base_dir), scope)
    margin = F.col("price") - F.col("cost")
    return base.select("item_id", margin.alias("margin"), (margin > 0).alias("profitable"))


# Business measures per month of order delivery, settled items of the scope.

def _measure(spark, base_dir, scope, name, value, with_orders=False) -> DataFrame:
    m = settled_items(_shop(spark, base_dir), scope).groupBy(*_by_month()).agg(
        *M.sales_sums(with_orders), M.cost_sum())
    m = M.with_sales_rates(m, scope.return_cost_rate)
    return m.select(*MONTH, value.alias(name))


def kpi_order_count(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Distinct orders with a settled item in scope, per month."""
    return _measure(spark, base_dir, scope, "orders", F.col("orders"), with_orders=True)


def kpi_item_count(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Settled items, returned ones included, per month."""
    return _measure(spark, base_dir, scope, "items", F.col("items"))


def kpi_revenue(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Revenue, returned items included (refunds are not deducted), per month."""
    return _measure(spark, base_dir, scope, "revenue", X.r2("revenue"))


def kpi_total_cost(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Cost of goods per month."""
    return _measure(spark, base_dir, scope, "total_cost", X.r2("cost_sum"))


def kpi_gross_margin(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Sum of per-item margins per month (an item with NULL cost adds none)."""
    return _measure(spark, base_dir, scope, "margin", X.r2("margin"))


def kpi_avg_order_value(spark: SparkSession, base_dir: str,
                        scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """In-scope revenue per order, per month."""
    return _measure(spark, base_dir, scope, "aov", X.r2(X.safe_div("revenue", "orders")),
                    with_orders=True)


def kpi_gross_margin_pct(spark: SparkSession, base_dir: str,
                         scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Margin over revenue, in percent, per month."""
    return _measure(spark, base_dir, scope, "gross_margin_pct", X.r2("gross_margin_pct"))


def kpi_return_rate_pct(spark: SparkSession, base_dir: str,
                        scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Returned items over items, in percent, per month."""
    return _measure(spark, base_dir, scope, "return_rate_pct", X.r2("return_rate_pct"))


def kpi_return_cost(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Returned items x mean price of all items x return-cost rate, per month."""
    return _measure(spark, base_dir, scope, "return_cost", X.r2("return_cost"))


def kpi_net_margin_pct(spark: SparkSession, base_dir: str,
                       scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Margin less estimated return cost, over revenue, in percent, per month."""
    return _measure(spark, base_dir, scope, "net_margin_pct", X.r2("net_margin_pct"))


def kpi_sessions(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Distinct sessions and purchase events per month of event time, site-wide."""
    return W.monthly_funnel(_shop(spark, base_dir), scope).select(*MONTH, "sessions", "purchases")


def kpi_conversion_rate(spark: SparkSession, base_dir: str,
                        scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Purchase events over sessions, in percent, per month (may exceed 100)."""
    f = W.monthly_funnel(_shop(spark, base_dir), scope)
    return f.select(*MONTH, X.r2("conversion_rate_pct").alias("conversion_rate_pct"))


def kpi_bounce_rate(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Share of a month's session groups with exactly one event, in percent."""
    f = W.monthly_funnel(_shop(spark, base_dir), scope)
    return f.select(*MONTH, X.r2("bounce_rate_pct").alias("bounce_rate_pct"))


def kpi_lead_time(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Mean whole elapsed days from creation to shipment of shipped and completed orders."""
    lt = O.monthly_lead_time(_shop(spark, base_dir), scope)
    return lt.select(*MONTH, X.r2("avg_elapsed_days").alias("avg_lead_time_days"))


def kpi_repeat_buyer_rate(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Share of a month's buyers with two or more orders created that month."""
    rb = O.monthly_repeat_buyers(_shop(spark, base_dir), scope)
    return rb.select(*MONTH, X.r2("repeat_buyer_pct").alias("repeat_buyer_pct"))


def kpi_repeat_order_rate(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Share of a month's delivered orders that are not the customer's first in the window."""
    ro = O.monthly_repeat_orders(_shop(spark, base_dir), scope)
    return ro.select(*MONTH, X.r2("repeat_order_pct").alias("repeat_order_pct"))


def kpi_revenue_share(spark: SparkSession, base_dir: str,
                      scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Each country's share of all revenue over the window."""
    g = settled_items(_shop(spark, base_dir), scope, users="left").groupBy("country").agg(M.revenue())
    share = X.pct("revenue", F.sum("revenue").over(Window.partitionBy()))
    return g.select("country", X.r2(share).alias("revenue_share_pct"))


def kpi_revenue_share_in_month(spark: SparkSession, base_dir: str,
                               scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Each country's share of its month's revenue."""
    g = window_partition_total(spark, base_dir, scope)
    return g.select(*MONTH, "country",
                    X.r2(X.pct("revenue", "month_revenue")).alias("revenue_share_pct"))
