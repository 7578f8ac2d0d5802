"""Site events: deduplication, the monthly funnel, and ordered step funnels.

Plan notes for large data: a monitoring crawler reuses one session id on a large share of
all events, so no operator here hash-partitions raw events by session id alone.
Deduplication keeps each id's first arrival and shuffles on the event id (evenly spread);
per-session counts use partial aggregation, so each task sends at most one row per
(month, session) it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopaudit.functions.expressions import in_window, pct
from shopaudit.params import AuditScope
from shopaudit.sources.tables import Shop

PURCHASE = "purchase"


def first_arrivals(events: DataFrame, *columns: str) -> DataFrame:
    """One row per event id: the copy that arrived first, with its ``columns``.

    A minimum over a struct led by ``ingested_at`` is one aggregation keyed by the id
    (evenly spread, combined map-side); the other columns only break exact arrival ties.
    Whatever a later copy carries, the first arrival decides the event's values.
    """
    cols = [c for c in dict.fromkeys(columns) if c not in ("id", "ingested_at")]
    first = F.min(F.struct("ingested_at", *cols)).alias("_first")
    return events.groupBy("id").agg(first).select(
        "id", F.col("_first.ingested_at").alias("ingested_at"),
        *[F.col(f"_first.{c}").alias(c) for c in cols])


def unique_events(shop: Shop, *columns: str, scope: AuditScope | None = None) -> DataFrame:
    """Each event once (its first arrival) with ``columns``, in the scope's window if given.

    A re-delivered copy repeats the event's time, so the window is applied first: it reaches
    the scan, and only events of the window are shuffled.
    """
    events = shop.raw_events
    if scope is not None:
        events = events.where(in_window("created_at", scope.start, scope.end))
    return first_arrivals(events, *columns)


def monthly_funnel_sums(events: DataFrame) -> DataFrame:
    """Per calendar month: sessions, purchase events and bounced session groups.

    ``events`` holds unique events with ``session_id``, ``event_type`` and ``created_at``.
    Sessions count distinct non-NULL ids; all NULL-session events of a month form one
    group for the bounce share.  A session crossing a month end counts in both months.
    """
    per_session = (events.groupBy(F.year("created_at").alias("year"),
                                  F.month("created_at").alias("month"), "session_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("event_type") == PURCHASE).alias("p")))
    return per_session.groupBy("year", "month").agg(
        F.count("session_id").alias("sessions"),
        F.sum("p").alias("purchases"),
        F.count_if(F.col("n") == 1).alias("bounced"),
        F.count(F.lit(1)).alias("groups"))


def monthly_funnel(shop: Shop, scope: AuditScope) -> DataFrame:
    """Unrounded monthly sessions, purchases, conversion and bounce rates in the window."""
    events = unique_events(shop, "session_id", "event_type", "created_at", scope=scope)
    sums = monthly_funnel_sums(events)
    return sums.withColumns({
        "conversion_rate_pct": pct("purchases", "sessions"),
        "bounce_rate_pct": pct("bounced", "groups")})


def session_steps(events: DataFrame, chunk: str = "hour") -> DataFrame:
    """Per session: its first event time and whether it went product, then cart, then purchase.

    Events are ordered by ``created_at``, then ``sequence_number`` (then id, to make the
    order total).  A session reaches the cart step when some cart event follows a product
    event, and the purchase step when some purchase follows such a cart event.

    Steps are first found within (session, ``chunk``) slices and then chained over a
    session's slices, so a crawler session with a large share of all events never meets in
    one task: only its slices do.  ``session_id`` is never NULL.
    """
    def seen(flag: str, window: Window) -> Column:
        return F.coalesce(F.bool_or(flag).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))

    def kind(name: str) -> Column:
        return F.coalesce(F.col("event_type") == name, F.lit(False))

    in_slice = Window.partitionBy("session_id", "slice").orderBy("created_at", "sequence_number", "id")
    slices = (events.withColumns({"slice": F.date_trunc(chunk, "created_at"), "product": kind("product"),
                                  "cart": kind("cart"), "bought": kind(PURCHASE)})
              .withColumns({"product_cart": F.col("cart") & seen("product", in_slice),
                            "cart_bought": F.col("bought") & seen("cart", in_slice)})
              .withColumn("all_steps", F.col("bought") & seen("product_cart", in_slice))
              .groupBy("session_id", "slice").agg(
                  F.min("created_at").alias("first_at"),
                  *(F.bool_or(c).alias(c) for c in ("product", "cart", "bought", "product_cart",
                                                    "cart_bought", "all_steps"))))
    in_session = Window.partitionBy("session_id").orderBy("slice")
    return (slices.withColumn("after_product", seen("product", in_session))
            .withColumn("with_cart", F.col("product_cart") | F.col("after_product") & F.col("cart"))
            .withColumn("with_purchase", F.col("all_steps") | F.col("after_product") & F.col("cart_bought")
                        | seen("with_cart", in_session) & F.col("bought"))
            .groupBy("session_id").agg(
                F.min("first_at").alias("first_at"), F.bool_or("product").alias("with_product"),
                F.bool_or("with_cart").alias("with_cart"), F.bool_or("with_purchase").alias("with_purchase")))


def visits(events: DataFrame, gap_minutes: int = 30, chunk: str = "hour") -> DataFrame:
    """Split each session's events into visits separated by more than ``gap_minutes``.

    Two levels keep every sort bounded even for a crawler session holding a large share of
    all events: events are first cut into visit pieces within (session, ``chunk``) slices,
    then the pieces - at most a few per slice - are chained across slices where the gap
    between one piece's end and the next one's start is at most ``gap_minutes``.

    ``events`` holds unique events with ``session_id``, ``created_at`` and ``event_type``.
    Returns ``session_id, visit_start, visit_end, events, purchases, bounced``.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    ev = events.where(F.col("session_id").isNotNull()).withColumn(
        "slice", F.date_trunc(chunk, "created_at"))
    in_slice = Window.partitionBy("session_id", "slice").orderBy("created_at")
    prev = F.lag("created_at").over(in_slice)
    ev = ev.withColumn("starts", F.when(prev.isNull() | (F.col("created_at") > prev + gap), 1)
                       .otherwise(0))
    ev = ev.withColumn("piece", F.sum("starts").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = ev.groupBy("session_id", "slice", "piece").agg(
        F.min("created_at").alias("s"), F.max("created_at").alias("e"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_type") == PURCHASE).alias("p"))
    in_session = Window.partitionBy("session_id").orderBy("s", "e")
    prev_end = F.lag("e").over(in_session)
    pieces = pieces.withColumn("starts", F.when(prev_end.isNull() | (F.col("s") > prev_end + gap), 1)
                               .otherwise(0))
    pieces = pieces.withColumn("visit", F.sum("starts").over(
        in_session.rowsBetween(Window.unboundedPreceding, 0)))
    v = pieces.groupBy("session_id", "visit").agg(
        F.min("s").alias("visit_start"), F.max("e").alias("visit_end"),
        F.sum("n").alias("events"), F.sum("p").alias("purchases"))
    return v.select("session_id", "visit_start", "visit_end", "events", "purchases",
                    (F.col("events") == 1).alias("bounced"))


def last_touches(orders: DataFrame, events: DataFrame, days: int = 30) -> DataFrame:
    """Each order with its customer's last event before it, at most ``days`` x 24 hours old.

    ``orders`` holds ``user_id`` and ``order_created_at``; ``events`` holds unique events with
    ``user_id``, ``created_at``, ``sequence_number`` and ``id``.  An event at the order's own
    instant counts.  Of simultaneous events the larger sequence number, then id, is the later.
    The event is added as struct ``touch``, NULL if there is none.

    Orders and events are put on one timeline per customer and day, and the days' last events
    are carried forward by a second, small pass, so no task sorts all of one customer's rows
    and no order is paired with every event before it.
    """
    touch = F.struct("created_at", "sequence_number", "id",
                     *[c for c in events.columns if c not in ("user_id", "created_at", "sequence_number", "id")])
    seen = (events.where(F.col("user_id").isNotNull())
            .select("user_id", F.to_date("created_at").alias("day"), touch.alias("touch")))
    placed = orders.select("user_id", F.to_date("order_created_at").alias("day"),
                           F.struct(*orders.columns).alias("placed"))
    in_day = Window.partitionBy("user_id", "day").orderBy(
        F.coalesce("placed.order_created_at", "touch.created_at"), F.col("placed").isNotNull(), "touch")
    timeline = (seen.unionByName(placed, allowMissingColumns=True)
                .withColumn("same_day", F.last("touch", ignorenulls=True).over(
                    in_day.rowsBetween(Window.unboundedPreceding, 0)))
                .where(F.col("placed").isNotNull()))
    by_day = (seen.groupBy("user_id", "day").agg(F.max("touch").alias("touch"))
              .unionByName(placed.select("user_id", "day").distinct(), allowMissingColumns=True)
              .groupBy("user_id", "day").agg(F.max("touch").alias("touch")))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.select("user_id", "day", F.last("touch", ignorenulls=True).over(earlier).alias("day_before"))
    last = F.coalesce("same_day", "day_before")
    recent = last["created_at"] >= F.col("placed.order_created_at") - F.expr(f"INTERVAL {int(days)} DAYS")
    return (timeline.join(by_day, ["user_id", "day"], "left")
            .select("placed.*", F.when(recent, last).alias("touch")))


def carts(events: DataFrame, hours: int = 24) -> DataFrame:
    """The latest cart of each session and customer, and whether it was left without buying.

    ``events`` holds unique events with a session and a customer.  ``abandoned`` is false if a
    purchase follows from the cart event to ``hours`` later.  ``views`` counts the product pages
    seen until the cart, and ``product_id`` is the last of them (NULL if its address names none).
    Only aggregates meet per session, so a session with most of the events stays cheap.
    """
    pair, at, kind = ["session_id", "user_id"], F.col("created_at"), F.col("event_type")
    latest = events.where(kind == "cart").groupBy(*pair).agg(F.max("created_at").alias("cart_at"))
    viewed = (kind == "product") & (at <= F.col("cart_at"))
    bought = (kind == PURCHASE) & at.between(F.col("cart_at"), F.col("cart_at") + F.expr(f"INTERVAL {int(hours)} HOURS"))
    number = F.regexp_extract("last.uri", r"^/product/(\d+)(?:\?|\z)", 1)
    return (events.join(latest, pair).groupBy(*pair, "cart_at").agg(
        F.max(F.when(viewed, F.struct("created_at", "sequence_number", "id", "uri"))).alias("last"),
        F.count_if(viewed).alias("views"), F.count_if(bought).alias("purchases"))
        .select(*pair, "cart_at", number.try_cast("long").alias("product_id"), "views",
                (F.col("purchases") == 0).alias("abandoned")))
