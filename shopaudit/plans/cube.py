"""The audit's figures for every choice of dashboard filters."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import period_label
from shopaudit.operators.sales import settled_items
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.session import storage_root
from shopaudit.sources.tables import Shop

FILTERS = ("period", "category", "country", "gender", "traffic_source")


def _cube(df: DataFrame, names: list[str], sums: list[str]) -> DataFrame:
    """Sums for every subset of ``names``; ``subset`` has a bit for each name left out."""
    return df.cube(*names).agg(F.grouping_id().alias("subset"), *[F.sum(c).alias(c) for c in sums])


def dashboard_cube(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Orders, customers and sales sums for each of the 32 subsets of filters and all their values.

    Different orders and customers can't be added up over filters that split them.  But an order
    has one period and customer, and a customer one country, gender and channel.  So orders are
    counted once per order, and once per order and category for subsets with a category; customers
    likewise once for each of the four choices of period and category.  Every count is then a sum,
    and the cube is taken over small tables of sums.
    """
    storage_root(spark)
    base = settled_items(Shop.load(spark, base_dir), scope.with_category(None), users="left").withColumn("period", period_label("delivered_at"))
    lines = base.groupBy("order_id", "user_id", *FILTERS).agg(*M.signed_sums()).checkpoint()     # one row per order and category
    own = list(FILTERS[2:])
    sums = _cube(lines.groupBy(*FILTERS).agg(*[F.sum(c).alias(c) for c in M.CHANGES]), list(FILTERS), list(M.CHANGES))
    counts = []
    for split in [c for size in range(3) for c in combinations(FILTERS[:2], size)]:
        people = lines.where("user_id IS NOT NULL").select("user_id", *split, *own).distinct().select(*split, *own, F.lit(1).alias("customers"), F.lit(0).alias("orders"))
        placed = lines.select("order_id", *split, *own).distinct().select(*split, *own, F.lit(0).alias("customers"), F.lit(1).alias("orders"))
        small = people.unionAll(placed).groupBy(*split, *own).agg(F.sum("customers").alias("customers"), F.sum("orders").alias("orders"))
        left_out = sum(1 << (len(FILTERS) - 1 - i) for i, c in enumerate(FILTERS[:2]) if c not in split)
        cubed = small.groupingSets([(*split, *c) for size in range(4) for c in combinations(own, size)], *split, *own).agg(
            *[F.grouping(c).alias(f"no_{c}") for c in own], F.sum("customers").alias("customers"), F.sum("orders").alias("orders"))
        subset = reduce(lambda a, b: a + b, [F.col(f"no_{c}").cast("long") * (1 << (len(own) - 1 - i)) for i, c in enumerate(own)])
        values = [F.col(c) if c in (*split, *own) else F.lit(None).cast("string").alias(c) for c in FILTERS]
        counts.append(cubed.select((subset + left_out).alias("subset"), *values, "orders", "customers"))
    zero = [F.lit(0).cast(t).alias(c) for c, t in (("orders", "long"), ("customers", "long"))]
    none = [F.lit(0).cast(sums.schema[c].dataType).alias(c) for c in M.CHANGES]
    rows = (sums.select(F.col("subset").cast("long").alias("subset"), *FILTERS, *zero, *M.CHANGES)
            .unionAll(reduce(DataFrame.unionAll, counts).select("subset", *FILTERS, "orders", "customers", *none))
            .groupBy("subset", *FILTERS).agg(*[F.sum(c).alias(c) for c in ("orders", "customers", *M.CHANGES)]))
    chosen = F.concat_ws("+", *[F.when(F.col("subset").bitwiseAND(1 << (len(FILTERS) - 1 - i)) == 0, c) for i, c in enumerate(FILTERS)])
    return rows.where("items > 0").select(
        chosen.alias("filters"), *FILTERS, "orders", "customers", "items", "returned", F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        F.col("margin").cast("decimal(28,2)").alias("margin"), F.coalesce(M.return_cost(scope.return_cost_rate), F.lit(0.0)).alias("return_cost"))


def write_dashboard_cube(spark: SparkSession, base_dir: str, path: str, scope: AuditScope = DEFAULT_SCOPE) -> None:
    """Write the cube with one folder per subset of filters, so a dashboard reads only its own."""
    dashboard_cube(spark, base_dir, scope).write.mode("overwrite").partitionBy("filters").parquet(path)


DASHBOARD_CUBE_SQL = f"""
WITH {S.ITEMS},
b AS (SELECT i.order_id, o.user_id, i.status = 'Returned' AS is_returned, i.sale_price AS price, p.cost,
        strftime(o.delivered_at, '%Y-%m') AS period, p.category, u.country, u.gender, u.traffic_source
      FROM items i JOIN shop_orders o ON o.order_id = i.order_id JOIN products p ON p.id = i.product_id LEFT JOIN users u ON u.id = o.user_id
      WHERE i.status IN ('Complete', 'Returned') AND {S.in_window('o.delivered_at')})
SELECT concat_ws('+', {', '.join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in FILTERS)}) AS filters, {', '.join(FILTERS)},
  count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers, count(*) AS items,
  count(*) FILTER (WHERE is_returned) AS returned, coalesce(sum(price), 0) AS revenue, coalesce(sum(price - cost), 0) AS margin,
  coalesce(count(*) FILTER (WHERE is_returned) * (sum(price)::DOUBLE / nullif(count(price), 0)) * 0.15, 0) AS return_cost
FROM b GROUP BY CUBE ({', '.join(FILTERS)})
"""
