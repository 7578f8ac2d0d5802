"""Streaming jobs as reports: each runs its stream over everything available, into a fresh
folder under the session's shared storage, and returns the maintained table.

Called repeatedly on a live feed (same ``root``), the same jobs resume from their
checkpoints; here each call starts a new run so its result reflects the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.plans import _sql as S
from shopaudit.plans.history import KNOWN_ORDERS
from shopaudit.plans.quality import ORDERS_SNAPSHOT_MERGE_SQL
from shopaudit.plans.returns import RETURNS_IMPACT_MONTHLY_SQL, returns_impact
from shopaudit.plans.site import MONTHLY_WEB_FUNNEL_SQL
from shopaudit.session import scratch_path
from shopaudit.sources.tables import Shop
from shopaudit.streaming.carts import CartStream
from shopaudit.streaming.corrections import CorrectionStream
from shopaudit.streaming.events import EventStream
from shopaudit.streaming.orders import ItemStream, OrderFeedStream


def _events(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> EventStream:
    job = EventStream(spark, base_dir, scratch_path(spark, "event-stream"), scope)
    job.run()
    return job


def _orders(spark: SparkSession, base_dir: str) -> OrderFeedStream:
    job = OrderFeedStream(spark, base_dir, scratch_path(spark, "order-stream"))
    job.run()
    return job


def stream_clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events ingested as they arrive, each id once with its first arrival time."""
    return _events(spark, base_dir).clean_events()


def stream_monthly_funnel(spark: SparkSession, base_dir: str,
                          scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly sessions, purchases, conversion and bounce kept current from the event stream."""
    return _events(spark, base_dir, scope).monthly_funnel()


def stream_session_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of each session, split at more than 30 minutes of inactivity."""
    return _events(spark, base_dir).session_visits()


def stream_hourly_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, purchases and active sessions per clock hour of event time."""
    return _events(spark, base_dir).hourly_purchases()


def stream_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: first arrivals, those over an hour late, worst delay, re-deliveries."""
    return _events(spark, base_dir).late_arrivals()


def stream_crawler_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session ids with more than 20 events on one calendar day."""
    return _events(spark, base_dir).crawler_sessions()


def stream_abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carts that known customers left without buying, with the last product they viewed."""
    job = CartStream(spark, base_dir, scratch_path(spark, "cart-stream"))
    job.run()
    return job.abandoned_carts()


def stream_order_status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-orders table kept up to date from the streamed change feed."""
    return _orders(spark, base_dir).current_orders()


def stream_daily_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of updates and orders moving to each status."""
    return _orders(spark, base_dir).daily_status_changes()


def stream_live_returns_scorecard(spark: SparkSession, base_dir: str,
                                  scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly returns impact over the streamed items and the streamed current orders.

    Items and order changes arrive as two streams into their own tables; the figures are
    the monthly returns impact computed on those tables, so an item moves month when its
    order's delivery changes.
    """
    orders = _orders(spark, base_dir)
    items = ItemStream(spark, base_dir, scratch_path(spark, "item-stream"))
    items.run()
    shop = Shop.load(spark, base_dir).replacing(raw_items=items.clean_items(),
                                                orders=orders.current_orders())
    return returns_impact(shop, scope)


def stream_scorecard_corrections(spark: SparkSession, base_dir: str, scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """How the order changes that arrived on each day corrected the reported months."""
    job = CorrectionStream(spark, base_dir, scratch_path(spark, "correction-stream"), scope)
    job.run()
    return job.ledger().select(
        "arrived_on", "period", "items_in", "items_out", F.col("returned").alias("returned_change"),
        F.col("revenue").alias("revenue_change"), F.col("margin").alias("margin_change"))


# Reference statements of the streams' final results: each equals its batch counterpart.

STREAM_CLEAN_EVENTS_SQL = f"""
WITH {S.FIRST_EVENTS}
SELECT id, user_id, sequence_number, session_id, created_at, ingested_at,
  ip_address, browser, traffic_source, uri, event_type
FROM ev1
"""

STREAM_MONTHLY_FUNNEL_SQL = MONTHLY_WEB_FUNNEL_SQL

STREAM_SESSION_VISITS_SQL = f"""
WITH {S.FIRST_EVENTS},
e AS (SELECT id, session_id, created_at, event_type FROM ev1 WHERE session_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                       OR created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY session_id ORDER BY created_at)),
v AS (SELECT *, sum(s) OVER (PARTITION BY session_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS vid FROM g)
SELECT session_id, min(created_at) AS visit_start, max(created_at) AS visit_end, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(*) = 1 AS bounced
FROM v GROUP BY session_id, vid
"""

STREAM_HOURLY_PURCHASES_SQL = f"""
WITH {S.FIRST_EVENTS},
e AS (SELECT id, session_id, event_type, created_at FROM ev1)
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(DISTINCT session_id) AS sessions
FROM e GROUP BY 1
"""

STREAM_LATE_ARRIVALS_SQL = f"""
WITH {S.FIRST_EVENTS},
f AS (SELECT id, ingested_at AS ing, created_at FROM ev1),
firsts AS (SELECT CAST(ing AS DATE) AS d, count(*) AS events,
             count(*) FILTER (WHERE ing > created_at + INTERVAL 1 HOUR) AS late,
             max(date_sub('second', created_at, ing)) AS mx FROM f GROUP BY 1),
alls AS (SELECT CAST(ingested_at AS DATE) AS d, count(*) AS n FROM web_events GROUP BY 1)
SELECT alls.d AS arrival_date, coalesce(events, 0) AS events, coalesce(late, 0) AS late_events,
  {S.r(S.pct('late', 'events'))} AS late_pct, mx AS max_delay_seconds,
  alls.n - coalesce(events, 0) AS redelivered
FROM alls LEFT JOIN firsts USING (d)
"""

STREAM_CRAWLER_SESSIONS_SQL = f"""
WITH {S.FIRST_EVENTS},
e AS (SELECT id, session_id, ip_address, created_at FROM ev1 WHERE session_id IS NOT NULL)
SELECT session_id, CAST(created_at AS DATE) AS event_date, count(*) AS events,
  count(DISTINCT ip_address) AS distinct_ips, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM e GROUP BY 1, 2 HAVING count(*) > 20
"""

STREAM_ABANDONED_CARTS_SQL = f"""
WITH {S.FIRST_EVENTS},
e AS (SELECT * FROM ev1 WHERE session_id IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT session_id, user_id, max(created_at) AS cart_at FROM e WHERE event_type = 'cart' GROUP BY 1, 2),
v AS (SELECT c.session_id, c.user_id, uri, count(*) OVER (PARTITION BY c.session_id, c.user_id) AS views
      FROM c JOIN e ON e.session_id = c.session_id AND e.user_id = c.user_id AND event_type = 'product' AND created_at <= cart_at
      QUALIFY row_number() OVER (PARTITION BY c.session_id, c.user_id
        ORDER BY created_at DESC, sequence_number DESC NULLS LAST, id DESC) = 1)
SELECT session_id, user_id, cart_at, try_cast(regexp_extract(uri, '^/product/([0-9]+)(\\?|$)', 1) AS BIGINT) AS product_id,
  coalesce(views, 0) AS views
FROM c LEFT JOIN v USING (session_id, user_id)
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.session_id = c.session_id AND e.user_id = c.user_id
  AND event_type = 'purchase' AND created_at BETWEEN cart_at AND cart_at + INTERVAL 24 HOUR)
"""

STREAM_ORDER_STATUS_UPSERT_SQL = ORDERS_SNAPSHOT_MERGE_SQL

STREAM_DAILY_STATUS_CHANGES_SQL = f"""
WITH {S.FIRST_UPDATES},
u AS (SELECT update_id, order_id, status, changed_at FROM up1)
SELECT CAST(changed_at AS DATE) AS change_date, status, count(DISTINCT update_id) AS updates,
  count(DISTINCT order_id) AS orders
FROM u GROUP BY 1, 2
"""

STREAM_LIVE_RETURNS_SCORECARD_SQL = (
    "WITH merged AS (" + ORDERS_SNAPSHOT_MERGE_SQL + "),\n"
    + RETURNS_IMPACT_MONTHLY_SQL.strip()[len("WITH "):].replace("JOIN shop_orders o", "JOIN merged o"))

STREAM_SCORECARD_CORRECTIONS_SQL = f"""
WITH {S.ITEMS}, {KNOWN_ORDERS},
states AS (SELECT day, order_id, delivered_at FROM known
           UNION ALL SELECT DATE '0001-01-01', order_id, delivered_at FROM shop_orders),
months AS (SELECT day, order_id, CASE WHEN {S.in_window('delivered_at')} THEN strftime(delivered_at, '%Y-%m') END AS period FROM states),
moves AS (SELECT *, lag(period) OVER (PARTITION BY order_id ORDER BY day) AS old FROM months QUALIFY day > DATE '0001-01-01'),
steps AS (SELECT day, order_id, period, 1 AS way FROM moves WHERE period IS DISTINCT FROM old AND period IS NOT NULL
          UNION ALL SELECT day, order_id, old, -1 FROM moves WHERE period IS DISTINCT FROM old AND old IS NOT NULL)
SELECT day AS arrived_on, period, count(*) FILTER (WHERE way = 1) AS items_in, count(*) FILTER (WHERE way = -1) AS items_out,
  sum(way * (i.status = 'Returned')::INT)::BIGINT AS returned_change, sum(way * coalesce(i.sale_price, 0)) AS revenue_change,
  sum(way * coalesce(i.sale_price - p.cost, 0)) AS margin_change
FROM steps JOIN items i USING (order_id) JOIN products p ON p.id = i.product_id
WHERE i.status IN ('Complete', 'Returned') AND p.category = '{S.CATEGORY}'
GROUP BY 1, 2
"""
