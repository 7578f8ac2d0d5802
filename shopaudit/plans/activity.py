"""Distinct visitors, sessions and buyers of any date range from daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopaudit.operators.web import first_arrivals
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.session import scratch_path
from shopaudit.sources.tables import Shop

SPANS = (7, 28, 90, 365)
KINDS = ("buyers", "sessions", "visitors")
SUMMARY = "day date, orders long, " + ", ".join(f"{k} array<struct<before:date,active:long>>" for k in KINDS)


def daily_summaries(shop: Shop) -> DataFrame:
    """One row per date: its orders, and whoever was active on it by the date of the time before.

    Someone counts in a range on the first date there on which they were active: the date before
    that lies outside the range.  So these counts give the exact number of different customers or
    sessions of any range of dates, and a date never has more entries than there are earlier dates.
    """
    orders = shop.orders.select(F.to_date("created_at").alias("day"), F.col("user_id").cast("string").alias("who"))
    events = first_arrivals(shop.raw_events, "session_id", "user_id", "created_at").withColumn("day", F.to_date("created_at"))
    active = (orders.withColumn("kind", F.lit("buyers"))
              .unionAll(events.select("day", "session_id", F.lit("sessions")))
              .unionAll(events.select("day", F.col("user_id").cast("string"), F.lit("visitors")))
              .where("who IS NOT NULL").distinct())
    own = Window.partitionBy("kind", "who").orderBy("day")                  # at most one row per date
    counts = active.withColumn("before", F.lag("day").over(own)).groupBy("day", "kind", "before").agg(F.count("*").alias("active"))
    per_day = counts.groupBy("day").agg(*[
        F.collect_list(F.when(F.col("kind") == k, F.struct("before", "active"))).alias(k) for k in KINDS])
    return (orders.groupBy("day").agg(F.count("*").alias("orders")).join(per_day, "day", "full")
            .select("day", F.coalesce("orders", F.lit(0)).alias("orders"), *KINDS))


def write_daily_summaries(spark: SparkSession, base_dir: str, path: str) -> None:
    daily_summaries(Shop.load(spark, base_dir)).coalesce(1).write.mode("overwrite").parquet(path)


def active_in_range(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders, buyers, sessions and visitors of one range of dates, both ends included."""
    new = [F.coalesce(F.sum(F.aggregate(k, F.lit(0).cast("long"), lambda total, e: total + F.when(
        e["before"].isNull() | (e["before"] < F.lit(first)), e["active"]).otherwise(0))), F.lit(0)).alias(k) for k in KINDS]
    return summaries.where(F.col("day").between(F.lit(first), F.lit(last))).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), *new)


def rolling_active_customers(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Activity in the 7, 28, 90 and 365 days up to every date of the window, from daily summaries.

    An entry of a summary counts for the ranges that hold its date but not the one before, which
    are ranges ending on neighbouring dates.  It is added on the first of these and taken off
    after the last, so a running total over dates gives all ranges at once.
    """
    path = scratch_path(spark, "daily-activity")
    write_daily_summaries(spark, base_dir, path)
    summaries = spark.read.schema(SUMMARY).parquet(path)
    entries = summaries.select("day", F.lit("orders").alias("kind"), F.lit(None).cast("date").alias("before"), F.col("orders").alias("active"))
    for kind in KINDS:
        entries = entries.unionAll(summaries.select("day", F.lit(kind).alias("kind"), F.inline(kind)))
    spans = F.explode(F.array(*[F.lit(s) for s in SPANS]))
    ranges = entries.withColumn("days", spans).select(
        "days", "kind", "active", F.greatest("day", F.date_add("before", F.col("days"))).alias("from"),
        F.date_add("day", F.col("days")).alias("until")).where("from < until")
    steps = ranges.select("days", "kind", F.explode(F.array(
        F.struct(F.col("from").alias("as_of"), F.col("active").alias("change")),
        F.struct(F.col("until").alias("as_of"), (-F.col("active")).alias("change")))).alias("s")).select("days", "s.as_of", "kind", "s.change")
    names = ("orders", *KINDS)
    asked = spark.range(1).select(F.explode(F.sequence(F.lit(scope.start), F.lit(scope.end))).alias("as_of")).withColumn("days", spans)
    changes = (steps.groupBy("days", "as_of").agg(*[F.sum(F.when(F.col("kind") == k, F.col("change"))).alias(k) for k in names])
               .unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
               .groupBy("days", "as_of").agg(F.max("asked").alias("asked"), *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in names]))
    so_far = Window.partitionBy("days").orderBy("as_of")                    # one row per date
    return (changes.withColumns({k: F.sum(k).over(so_far) for k in names}).where("asked")
            .select("as_of", "days", "orders", *[F.col(k).cast("double").alias(f"{k}_est") for k in KINDS]))


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH {S.FIRST_EVENTS},
ranges AS (SELECT d::DATE AS as_of, s::INT AS days, (d - (s - 1) * INTERVAL 1 DAY)::DATE AS first
           FROM range(DATE '{S.START}', DATE '{S.END}' + 1, INTERVAL 1 DAY) r(d), (VALUES (7), (28), (90), (365)) v(s)),
o AS (SELECT as_of, days, count(order_id) AS orders, count(DISTINCT user_id) AS buyers
      FROM ranges LEFT JOIN shop_orders ON created_at::DATE BETWEEN first AND as_of GROUP BY 1, 2),
a AS (SELECT DISTINCT created_at::DATE AS day, session_id, user_id FROM ev1),
e AS (SELECT as_of, days, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS visitors
      FROM ranges LEFT JOIN a ON day BETWEEN first AND as_of GROUP BY 1, 2)
SELECT as_of, days, orders, buyers::DOUBLE AS buyers_est, sessions::DOUBLE AS sessions_est, visitors::DOUBLE AS visitors_est
FROM o JOIN e USING (as_of, days)
"""
