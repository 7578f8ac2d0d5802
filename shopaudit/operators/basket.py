"""Market-basket pairs: products bought together in the same order.

Support counting uses the Apriori bound: a pair bought together in at least ``s`` orders
needs each of its products in at least ``s`` orders, so baskets are first reduced to
frequent products.  Pairs are then formed by joining each basket with itself on the order
id, ``a < b``, counting each pair once per order.  The work per order grows with the square
of its number of distinct frequent products, which is exactly the number of pairs that
order supports.

An order far larger than usual would put all of its pairs into one join task.  Such an
order's products are dealt by a hash into ``k`` slices, and the join runs on
``(order, slice of a, slice of b)``: each of the ``k x k`` cells is its own join key, so
a hot order spreads over up to ``k x k`` tasks of at most ``slice_size`` squared pairs
each.  Every pair still meets exactly once, in the cell of its two products' slices.
Ordinary orders have one slice and are joined as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopaudit.operators.ranking import top_k_per_group
from shopaudit.session import storage_root


def shared_orders(baskets: DataFrame, slice_size: int = 1000) -> DataFrame:
    """``(product_a, product_b, support)``: in how many orders each pair ``a < b`` meets.

    ``baskets`` holds distinct ``(order_id, product_id)`` rows.  ``slice_size`` bounds how many
    of one order's products enter a single join cell.
    """
    # Orders needing more than one slice; an ordinary order finds no row here.
    hot = (baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
           .where(F.col("_size") > slice_size)
           .select("order_id", F.ceil(F.col("_size") / slice_size).cast("int").alias("_k")))
    sliced = baskets.join(hot, "order_id", "left").withColumn("_k", F.coalesce("_k", F.lit(1)))
    own_slice = F.pmod(F.xxhash64("product_id"), F.col("_k")).cast("int")
    every_slice = F.explode(F.sequence(F.lit(0), F.col("_k") - 1))
    a = sliced.select("order_id", F.col("product_id").alias("product_a"),
                      own_slice.alias("_sa"), every_slice.alias("_sb"))
    b = sliced.select("order_id", F.col("product_id").alias("product_b"),
                      every_slice.alias("_sa"), own_slice.alias("_sb"))
    return (a.join(b, ["order_id", "_sa", "_sb"])
            .where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("support")))


def co_purchase(baskets: DataFrame, min_support: int = 3, slice_size: int = 1000) -> DataFrame:
    """Pairs ``a < b`` with support, each product's order count, and lift.

    ``baskets`` holds ``(order_id, product_id)`` rows, possibly repeated.  Lift is
    ``support x orders / (orders_a x orders_b)``, unrounded.  ``slice_size`` bounds how
    many of one order's frequent products enter a single join cell.
    """
    storage_root(baskets.sparkSession)
    # Written once: every step below starts from it, and joins see plain scans, so adaptive
    # execution can split the rows of a best seller.
    baskets = baskets.select("order_id", "product_id").distinct().checkpoint()
    orders = baskets.select("order_id").distinct()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = per_product.where(F.col("n") >= min_support).checkpoint()
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    pairs = shared_orders(kept, slice_size).where(F.col("support") >= min_support)
    na = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    nb = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    total = orders.agg(F.count(F.lit(1))).scalar()
    return (pairs.join(na, "product_a").join(nb, "product_b")
            .withColumn("lift", F.col("support").cast("double") * total
                        / (F.col("orders_a").cast("double") * F.col("orders_b"))))


def recommend(owned: DataFrame, baskets: DataFrame, known: DataFrame, k: int = 5) -> DataFrame:
    """``(user_id, rank, product_id, score, because_of)``: up to ``k`` products for each user.

    ``owned`` holds each user's own products and ``baskets`` the products of each order, both
    as distinct rows; only products in ``known`` are recommended, and never an own one.  The
    score is the largest number of orders that a product shares with any single own product,
    named in ``because_of`` (the smallest id on ties); ties between products go to the smaller id.

    A user with ``n`` own products needs only the first ``n + k`` partners of each: of those, at
    most ``n`` are own products.  Partners are therefore joined by levels that double in size
    (rank 1, 2, 3-4, 5-8, ...), and each user asks for as many levels as needed.  A best seller
    with a million partners so adds a few rows per buyer, not a million.
    """
    storage_root(baskets.sparkSession)
    pairs = shared_orders(baskets.checkpoint())
    sides = F.explode(F.array(F.struct(F.col("product_a").alias("own"), F.col("product_b").alias("product_id")),
                              F.struct(F.col("product_b").alias("own"), F.col("product_a").alias("product_id"))))
    partners = (pairs.select("support", sides.alias("s")).select("s.own", "s.product_id", "support")
                .join(known.select("product_id"), "product_id", "left_semi"))
    by_support = Window.partitionBy("own").orderBy(F.desc("support"), "product_id")
    partners = partners.withColumn("level", _level(F.row_number().over(by_support)))
    owned = owned.select("user_id", "product_id").checkpoint()
    sizes = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    asked = owned.join(sizes, "user_id").select(
        "user_id", F.col("product_id").alias("own"),
        F.explode(F.sequence(F.lit(0), _level(F.col("n") + k))).alias("level"))
    found = (asked.join(partners, ["own", "level"])
             .groupBy("user_id", "product_id").agg(F.max(F.struct("support", (-F.col("own")).alias("minus_own"))).alias("best"))
             .join(owned, ["user_id", "product_id"], "left_anti")
             .select("user_id", "product_id", F.col("best.support").alias("score"),
                     (-F.col("best.minus_own")).alias("because_of")))
    return top_k_per_group(found, ["user_id"], [F.desc("score"), F.col("product_id")], k).select(
        "user_id", "rank", "product_id", "score", "because_of")


def _level(rank: Column) -> Column:
    """0 for rank 1, 1 for 2, 2 for 3 and 4, 3 for 5 to 8, and so on."""
    return F.length(F.regexp_replace(F.bin(rank - 1), "^0$", ""))
