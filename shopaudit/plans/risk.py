"""Return risk with small samples, noise and unfinished months taken into account."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import elapsed_days, period_label, r2
from shopaudit.operators.ranking import numbered
from shopaudit.operators.sales import settled_items
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.sources.tables import Shop

LEAST_SPREAD = 0.01         # how much products differ at least, from 0 (not at all) to 1


def _ratio(a, b, otherwise):
    return F.coalesce(F.when(b != 0, a / b), F.lit(otherwise))


def fair_product_return_ranking(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """All products by the return rate to expect of them, small samples pulled towards the mean.

    How far depends on how much products differ from each other beyond chance (``rho``), which is
    fitted to all of them: a product with ``n`` items keeps ``n rho / (1 + (n - 1) rho)`` of its
    own difference from the overall rate.
    """
    base = settled_items(Shop.load(spark, base_dir), scope.with_category(None))
    products = base.groupBy("product_id", "category").agg(M.items(), M.returned())
    n, x = F.col("items").cast("double"), F.col("returned").cast("double")
    total = products.agg(F.count("*").alias("k"), F.sum("items").alias("all"), F.sum("returned").alias("back"),
                         F.sum(F.col("items") * F.col("items")).alias("squares"), F.sum(x * x / n).alias("own"))
    k, everything, p = F.col("k") - 1, F.col("all").cast("double"), F.col("back") / F.col("all")
    # The sum of n (x/n - p)^2 over products.
    spread = F.col("own") - p * F.col("back")
    chance = p * (1 - p)
    rho = F.when(chance == 0, LEAST_SPREAD).otherwise(
        _ratio(spread / chance - k, everything - F.col("squares") / everything - k, LEAST_SPREAD))
    overall = total.where(F.col("all") > 0).select(
        p.alias("p"), F.least(F.greatest(rho, F.lit(LEAST_SPREAD)), F.lit(1.0)).alias("rho"))
    weight = n * F.col("rho") / (1 + (n - 1) * F.col("rho"))
    ranked = products.crossJoin(F.broadcast(overall)).select(               # one row of totals
        "product_id", "category", "items", "returned", (100 * x / n).alias("observed_pct"), weight.alias("weight"),
        r2(100 * (F.col("p") + weight * (x / n - F.col("p"))), 4).alias("expected_pct"))
    return numbered(ranked, [F.desc("expected_pct"), F.desc("items"), F.col("product_id")], "position").select(
        "position", *ranked.columns)


FAIR_PRODUCT_RETURN_RANKING_SQL = f"""
WITH {S.ITEMS},
g AS (SELECT i.product_id, p.category, count(*) AS n, count(*) FILTER (WHERE i.status = 'Returned') AS x
      FROM items i JOIN shop_orders o ON o.order_id = i.order_id JOIN products p ON p.id = i.product_id
      WHERE i.status IN ('Complete', 'Returned') AND {S.in_window('o.delivered_at')} GROUP BY 1, 2),
t AS (SELECT count(*) AS k, sum(n)::DOUBLE AS total, sum(x) / sum(n) AS p, sum(n * n)::DOUBLE AS squares FROM g),
s AS (SELECT any_value(t) AS t, sum(n * (x / n - t.p) ^ 2) AS spread FROM g, t),
r AS (SELECT t.p AS p, greatest(0.01, least(1, coalesce((spread / nullif(t.p * (1 - t.p), 0) - (t.k - 1))
        / nullif(t.total - t.squares / t.total - (t.k - 1), 0), 0.01))) AS rho FROM s),
e AS (SELECT g.*, n * rho / (1 + (n - 1) * rho) AS weight, p FROM g, r),
f AS (SELECT *, {S.r('100 * (p + weight * (x / n - p))', 4)} AS expected FROM e)
SELECT row_number() OVER (ORDER BY expected DESC, n DESC, product_id) AS position, product_id, category, n AS items,
  x AS returned, 100 * x / n AS observed_pct, weight, expected AS expected_pct
FROM f
"""


def _surprise(items: int, returned: int) -> float:
    """Cost of one level for a stretch: minus the log likelihood of its returns."""
    kept = items - returned
    return -sum(part * math.log(part / items) for part in (returned, kept) if part)


def best_stretches(items: list[int], returned: list[int]) -> list[int]:
    """Where to cut a series of months so that each stretch has one return rate.

    Returns the first month of every stretch but the first.  Each cut costs twice the logarithm
    of all items.  Of equally good cuts the fewest win, then the earliest.
    """
    cut_cost = 2 * math.log(sum(items)) if items else 0.0
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])]      # up to each month: cost, cuts, where
    for end in range(1, len(items) + 1):
        choices = []
        for start in range(end):
            cost, _, cuts = best[start]
            cuts = [*cuts, start] if start else []
            choices.append((cost + bool(start) * cut_cost + _surprise(sum(items[start:end]), sum(returned[start:end])),
                            len(cuts), cuts))
        least = min(c[0] for c in choices)
        best.append(min((c for c in choices if c[0] <= least + 1e-9), key=lambda c: c[1:]))
    return best[-1][2]


STRETCHES = ("stretch int, first_period string, last_period string, months long, items long, returned long, "
             "level_pct double, change_pts double")


def return_rate_breaks(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """When the return rate of each category in each market changed its level.

    The items are summed per month first; finding the cuts handles one series of months at a time.
    """
    base = settled_items(Shop.load(spark, base_dir), scope.with_category(None), users="left")
    months = base.groupBy("category", "country", period_label("delivered_at").alias("period")).agg(M.items(), M.returned())

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("period")
        items, returned = series["items"].tolist(), series["returned"].tolist()
        edges = [0, *best_stretches(items, returned), len(items)]
        rows, before = [], None
        for number, (a, b) in enumerate(zip(edges, edges[1:]), 1):
            n, x = sum(items[a:b]), sum(returned[a:b])
            level = 100 * x / n
            rows.append((series["category"].iloc[0], series["country"].iloc[0], number, series["period"].iloc[a],
                         series["period"].iloc[b - 1], b - a, n, x, level, None if before is None else level - before))
            before = level
        return pd.DataFrame(rows, columns=["category", "country", *(c.split()[0] for c in STRETCHES.split(", "))])

    return months.groupBy("category", "country").applyInPandas(cut, f"category string, country string, {STRETCHES}")


def return_risk_curve(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE, days: int = 30) -> DataFrame:
    """Chance that an item comes back within so many days of delivery, per market.

    An item counts on a day only while it was still watched, so recent deliveries neither lower
    the curve nor have to be left out (the product-limit estimate).
    """
    end = F.lit(dt.datetime.combine(scope.end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    base = settled_items(Shop.load(spark, base_dir), scope, users="left")
    came_back = F.col("is_returned") & (F.col("item_returned_at") < end)
    watched = F.greatest(elapsed_days("delivered_at", F.when(came_back, F.col("item_returned_at")).otherwise(end)), F.lit(0))
    last_seen = (base.where(~F.col("is_returned") | F.col("item_returned_at").isNotNull())
                 .groupBy("country", F.least(watched, F.lit(days + 1)).cast("int").alias("t"))
                 .agg(M.items(), F.count_if(came_back).alias("returned")))
    grid = last_seen.select("country").distinct().withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(days + 1))))
    rows = last_seen.unionByName(grid, allowMissingColumns=True).groupBy("country", "t").agg(
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"), F.coalesce(F.sum("returned"), F.lit(0)).alias("returned"))
    by_day = Window.partitionBy("country").orderBy("t")                     # at most days + 2 rows
    rows = rows.withColumn("at_risk", F.sum("items").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    stays = F.collect_list(1 - F.col("returned") / F.greatest("at_risk", F.lit(1))).over(by_day)
    return (rows.withColumn("stays", F.aggregate(stays, F.lit(1.0), lambda a, b: a * b))
            .where((F.col("t") <= days) & (F.col("at_risk") > 0))
            .select("country", F.col("t").alias("day"), "at_risk", "returned",
                    (100 * (1 - F.col("stays"))).alias("returned_by_pct")))


RETURN_RISK_CURVE_SQL = f"""
WITH {S.SETTLED_USERS},
w AS (SELECT country, is_returned AND item_returned_at < TIMESTAMP '2026-03-01' AS back,
        greatest(0, date_sub('day', delivered_at, CASE WHEN is_returned AND item_returned_at < TIMESTAMP '2026-03-01'
                                                  THEN item_returned_at ELSE TIMESTAMP '2026-03-01' END)) AS t
      FROM settled_u WHERE NOT is_returned OR item_returned_at IS NOT NULL),
d AS (SELECT country, day::INT AS day, count(*) AS at_risk, count(*) FILTER (WHERE back AND t = day) AS returned
      FROM w, range(31) r(day) WHERE t >= day GROUP BY 1, 2)
SELECT *, 100 * (1 - product(1 - returned / at_risk) OVER (PARTITION BY country ORDER BY day)) AS returned_by_pct FROM d
"""
