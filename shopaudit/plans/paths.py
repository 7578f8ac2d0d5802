"""Visits over site and app together: channel credit over whole visit histories, and a funnel
without crawlers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopaudit.functions.expressions import in_window, pct, r2
from shopaudit.operators.web import PURCHASE, first_arrivals, visits
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.sources.tables import Shop

START, BOUGHT, LOST = "start", "bought", "lost"
CRAWLER_EVENTS = 20         # more events than this on one date make a session a crawler on it


def site_and_app_events(shop: Shop, *columns: str, scope: AuditScope | None = None) -> DataFrame:
    """Events of both sources, each id once as first arrived, in the scope's window if given."""
    events = shop.raw_events.unionByName(shop.raw_app_events)
    if scope is not None:
        events = events.where(in_window("created_at", scope.start, scope.end))
    return first_arrivals(events, *columns)


def channel_journeys(events: DataFrame) -> DataFrame:
    """``(user_id, journey, channel, came_from, goes_to)``, one row per visit.

    A visit is one customer's events of one session and belongs to the channel of its first event.
    A customer's visits form journeys; a visit with a purchase ends one.  ``came_from`` and
    ``goes_to`` are structs of a kind (``start``, ``channel``, ``bought``, ``lost``) and a channel;
    ``goes_to`` is NULL unless the visit is the journey's last.
    """
    known = events.where("user_id IS NOT NULL AND session_id IS NOT NULL")
    found = known.groupBy("user_id", "session_id").agg(
        F.min(F.struct("created_at", "id", "traffic_source")).alias("first"), F.max(F.col("event_type") == PURCHASE).alias("buys"))
    # A customer has far fewer visits than events; each window holds one customer's visits.
    history = Window.partitionBy("user_id").orderBy("first.created_at", "first.id")
    found = (found.withColumn("buys", F.coalesce("buys", F.lit(False)))
             .withColumn("journey", F.coalesce(F.sum(F.col("buys").cast("int")).over(
                 history.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumns({"channel": F.col("first.traffic_source"), "is_last": F.lead("user_id").over(history).isNull()}))
    previous = F.lag(F.struct(F.lit("channel").alias("kind"), F.col("channel"))).over(
        Window.partitionBy("user_id", "journey").orderBy("first.created_at", "first.id"))
    none = F.lit(None).cast("string")
    return found.select(
        "user_id", "journey", "channel",
        F.coalesce(previous, F.struct(F.lit(START).alias("kind"), none.alias("channel"))).alias("came_from"),
        F.when(F.col("buys"), BOUGHT).when(F.col("is_last"), LOST).alias("goes_to"))


def removal_effects(steps: list[tuple], channels: list[str | None]) -> list[float | None]:
    """For each channel, the share of purchases lost without it.

    ``steps`` are ``(from, to, count)``; channels stand as ``("channel", name)``.  Shares of each
    origin's steps are probabilities, and the chance to get from the start to a purchase solves a
    linear equation over the channels.  Without a channel, steps into it lead nowhere.
    """
    place = {("channel", c): i for i, c in enumerate(channels)}
    size = len(channels)
    counts = np.zeros((size + 1, size + 2))          # from channels and start; to channels, bought, lost
    for origin, target, count in steps:
        column = place.get(target, size if target == (BOUGHT, None) else size + 1)
        counts[place.get(origin, size), column] += count
    chance = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def buying(without: int | None) -> float:
        moves = chance[:, :size].copy()
        if without is not None:
            moves[:, without] = 0
        reach = np.linalg.solve(np.eye(size) - moves[:size], chance[:size, size])
        return float(moves[size] @ reach + chance[size, size])

    everyone = buying(None)
    return [1 - buying(i) / everyone if everyone else None for i in range(size)]


def channel_path_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit for purchases, shared among channels by the purchases that would be lost without each.

    Only counts per channel and per pair of channels leave the executors.
    """
    shop = Shop.load(spark, base_dir)
    visited = channel_journeys(site_and_app_events(shop, "user_id", "session_id", "created_at", "traffic_source", "event_type"))
    here = F.struct(F.lit("channel").alias("kind"), F.col("channel"))
    ends = F.struct(F.col("goes_to").alias("kind"), F.lit(None).cast("string").alias("channel"))
    moves = F.array(F.struct(F.col("came_from").alias("a"), here.alias("b")), F.struct(here.alias("a"), ends.alias("b")))
    steps = (visited.select(F.explode(moves).alias("m")).where("m.b.kind IS NOT NULL")
             .groupBy("m.a", "m.b").agg(F.count("*").alias("n")).collect())
    per_channel = (visited.groupBy("channel", "user_id", "journey").agg(F.count("*").alias("n"))
                   .groupBy("channel").agg(F.sum("n").alias("visits"), F.count("*").alias("journeys")).collect())
    bought = sum(r.n for r in steps if r.b.kind == BOUGHT)
    effects = removal_effects([(tuple(r.a), tuple(r.b), r.n) for r in steps], [r.channel for r in per_channel])
    total = sum(e or 0 for e in effects)
    rows = [(r.channel, r.visits, r.journeys, e, bought * e / total if e is not None and total else None)
            for r, e in zip(per_channel, effects)]
    return spark.createDataFrame(rows, "channel string, visits long, journeys long, removal_effect double, credit double").select(
        "channel", "visits", "journeys", r2("removal_effect", 6).alias("removal_effect"), r2("credit", 6).alias("credit"))


def split_crawlers(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events of ordinary sessions, and those of crawlers: sessions too busy on the event's date."""
    events = events.where(F.col("session_id").isNotNull()).withColumn("date", F.to_date("created_at"))
    busy = (events.groupBy("session_id", "date").agg(F.count("*").alias("n")).where(F.col("n") > CRAWLER_EVENTS)
            .select("session_id", "date"))
    return events.join(busy, ["session_id", "date"], "left_anti"), events.join(busy, ["session_id", "date"], "left_semi")


def write_crawler_events(spark: SparkSession, base_dir: str, path: str, scope: AuditScope = DEFAULT_SCOPE) -> None:
    """Write the events that :func:`visits_without_crawlers` sets apart."""
    events = site_and_app_events(Shop.load(spark, base_dir), "user_id", "session_id", "created_at", "event_type",
                                 "ip_address", "browser", "uri", scope=scope)
    split_crawlers(events)[1].write.mode("overwrite").parquet(path)


def visits_without_crawlers(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly visits, conversion and bounce of site and app, with crawler events set apart.

    A visit ends after 30 minutes without an event and belongs to the month of its first one.
    """
    events = site_and_app_events(Shop.load(spark, base_dir), "session_id", "created_at", "event_type", scope=scope)
    people, crawlers = split_crawlers(events)
    month = lambda ts: (F.year(ts).alias("year"), F.month(ts).alias("month"))
    made = visits(people).groupBy(*month("visit_start")).agg(
        F.count("*").alias("visits"), F.sum("purchases").alias("purchases"), F.count_if("bounced").alias("bounces"))
    apart = crawlers.groupBy(*month("created_at")).agg(F.count("*").alias("crawler_events"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return made.join(apart, ["year", "month"], "full").select(
        "year", "month", *[zero(c) for c in ("crawler_events", "visits", "purchases")],
        r2(pct("purchases", "visits")).alias("conversion_rate_pct"), r2(pct("bounces", "visits")).alias("bounce_rate_pct"))


VISITS_WITHOUT_CRAWLERS_SQL = f"""
WITH e AS (SELECT * FROM (SELECT * FROM web_events UNION ALL BY NAME SELECT * FROM app_events)
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at) = 1),
f AS (SELECT id, session_id, created_at, event_type, count(*) OVER (PARTITION BY session_id, created_at::DATE) > 20 AS crawls
      FROM e WHERE session_id IS NOT NULL AND {S.in_window('created_at')}),
g AS (SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE, true) AS starts
      FROM f WHERE NOT crawls WINDOW w AS (PARTITION BY session_id ORDER BY created_at, id)),
v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY session_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS visit FROM g),
w AS (SELECT min(created_at) AS s, count(*) AS n, count(*) FILTER (WHERE event_type = 'purchase') AS p FROM v GROUP BY session_id, visit),
a AS (SELECT year(s)::INT AS year, month(s)::INT AS month, count(*) AS visits, sum(p)::BIGINT AS purchases,
        count(*) FILTER (WHERE n = 1) AS bounces FROM w GROUP BY 1, 2),
b AS (SELECT year(created_at)::INT AS year, month(created_at)::INT AS month, count(*) AS crawler_events FROM f WHERE crawls GROUP BY 1, 2)
SELECT year, month, coalesce(crawler_events, 0) AS crawler_events, coalesce(visits, 0) AS visits, coalesce(purchases, 0) AS purchases,
  {S.r(S.pct('purchases', 'visits'))} AS conversion_rate_pct, {S.r(S.pct('bounces', 'visits'))} AS bounce_rate_pct
FROM a FULL JOIN b USING (year, month)
"""
