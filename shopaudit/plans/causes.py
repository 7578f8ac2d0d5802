"""What lies behind a month's rise in returns."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import r2
from shopaudit.operators.sales import settled_items
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.plans.returns import price_kind
from shopaudit.session import storage_root
from shopaudit.sources.tables import Shop

CAUSES = ("country", "traffic_source", "product_id", "price_kind")
LEAST_SHARE = 20        # a combination holds at least one in so many of the month's returns
COUNTS = ("items", "returned", "items_before", "returned_before")


def return_rise_combinations(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Combinations of country, channel, product and price kind that hold a twentieth or more of
    the returns of a month whose return rate rose, and what each adds to the rise.

    A combination can't hold more returns than any one of its values.  So values with too few
    returns are merged into one first; at most 20 per column and month remain, and the sums of all
    combinations come from a table of bounded size.
    """
    storage_root(spark)
    base = settled_items(Shop.load(spark, base_dir), scope, users="left").withColumn("price_kind", price_kind())
    sums = (base.groupBy(F.trunc("delivered_at", "month").alias("month"), *CAUSES).agg(M.items(), M.returned())
            .checkpoint())                                                  # read once for each column

    months = sums.groupBy("month").agg(F.sum("items").alias("n"), F.sum("returned").alias("x"))
    before = months.select(F.add_months("month", 1).alias("month"), F.col("n").alias("n_before"), F.col("x").alias("x_before"))
    risen = months.join(before, "month").where("x / n > x_before / n_before")
    # Each row counts for its own month and, as the month before, for the next one.
    nothing = F.lit(0).cast("long")
    both = (sums.select("month", *CAUSES, "items", "returned", nothing.alias("items_before"), nothing.alias("returned_before"))
            .unionAll(sums.select(F.add_months("month", 1), *CAUSES, nothing, nothing, "items", "returned"))
            .join(F.broadcast(risen), "month"))                             # one row per month
    for name in CAUSES:
        enough = (sums.groupBy("month", F.col(name).alias("value")).agg(F.sum("returned").alias("back"))
                  .join(F.broadcast(months), "month").where(F.col("back") * LEAST_SHARE >= F.col("x"))
                  .where("back > 0").select(F.col("month").alias("of_month"), "value", F.lit(True).alias("kept")))
        both = (both.join(F.broadcast(enough), (F.col("month") == F.col("of_month")) & F.col(name).eqNullSafe(F.col("value")), "left")
                .withColumns({name: F.when(F.col("kept"), F.col(name)), f"{name}_kept": F.coalesce("kept", F.lit(False))})
                .drop("of_month", "value", "kept"))
    totals = ["n", "x", "n_before", "x_before"]
    small = both.groupBy("month", *totals, *CAUSES, *[f"{c}_kept" for c in CAUSES]).agg(*[F.sum(c).alias(c) for c in COUNTS])
    small = small.checkpoint()

    def combined(names: tuple[str, ...]) -> DataFrame:
        kept = reduce(lambda a, b: a & b, [F.col(f"{c}_kept") for c in names])
        kinds = {f.name: f.dataType for f in small.schema}
        found = (small.where(kept).groupBy("month", *totals, *names).agg(*[F.sum(c).alias(c) for c in COUNTS])
                 .where(F.col("returned") * LEAST_SHARE >= F.col("x")))
        values = [F.col(c) if c in names else F.lit(None).cast(kinds[c]).alias(c) for c in CAUSES]
        rise = 100 * (F.col("returned") / F.col("n") - F.col("returned_before") / F.col("n_before"))
        return found.select(F.date_format("month", "yyyy-MM").alias("period"), F.lit("+".join(names)).alias("dims"), *values,
                            *COUNTS, r2(rise, 4).alias("rise_pts"))

    return reduce(DataFrame.unionAll, [combined(c) for size in range(1, 5) for c in combinations(CAUSES, size)])


RETURN_RISE_COMBINATIONS_SQL = f"""
WITH {S.SETTLED_USERS},
b AS (SELECT date_trunc('month', delivered_at)::DATE AS month, country, traffic_source, product_id, is_returned,
        CASE WHEN price IS NULL OR retail_price IS NULL THEN 'unknown' WHEN price = 0 THEN 'free'
             WHEN price < retail_price THEN 'discounted' WHEN price = retail_price THEN 'full' ELSE 'above_list' END AS price_kind
      FROM settled_u),
m AS (SELECT month, count(*) AS n, count(*) FILTER (WHERE is_returned) AS x FROM b GROUP BY 1),
risen AS (SELECT m.*, o.n AS n0, o.x AS x0 FROM m JOIN m o ON o.month + INTERVAL 1 MONTH = m.month WHERE m.x / m.n > o.x / o.n),
u AS (SELECT r.month, r.n, r.x, n0, x0, b.month = r.month AS now, country, traffic_source, product_id, price_kind, is_returned
      FROM risen r JOIN b ON b.month = r.month OR b.month + INTERVAL 1 MONTH = r.month),
c AS (SELECT month, n, x, n0, x0, country, traffic_source, product_id, price_kind,
        grouping(country) AS g1, grouping(traffic_source) AS g2, grouping(product_id) AS g3, grouping(price_kind) AS g4,
        count(*) FILTER (WHERE now) AS items, count(*) FILTER (WHERE now AND is_returned) AS returned,
        count(*) FILTER (WHERE NOT now) AS items_before, count(*) FILTER (WHERE NOT now AND is_returned) AS returned_before
      FROM u GROUP BY month, n, x, n0, x0, CUBE (country, traffic_source, product_id, price_kind))
SELECT strftime(month, '%Y-%m') AS period,
  concat_ws('+', CASE WHEN g1 = 0 THEN 'country' END, CASE WHEN g2 = 0 THEN 'traffic_source' END,
            CASE WHEN g3 = 0 THEN 'product_id' END, CASE WHEN g4 = 0 THEN 'price_kind' END) AS dims,
  country, traffic_source, product_id, price_kind, items, returned, items_before, returned_before,
  {S.r('100 * (returned / n - returned_before / n0)', 4)} AS rise_pts
FROM c WHERE g1 + g2 + g3 + g4 < 4 AND returned * 20 >= x
"""
