"""Streaming jobs over feeds split into several arrival-ordered files.

The final tables must equal the batch reports whatever the batch boundaries, and a stop
followed by a resume with more files must neither lose nor double-count anything.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from compare import assert_same_rows
from shopaudit.functions import measures as M
from shopaudit.operators.sales import settled_items
from shopaudit.params import DEFAULT_SCOPE
from shopaudit.plans import quality, site, streams
from shopaudit.sources.schemas import WEB_EVENTS
from shopaudit.sources.tables import Shop
from shopaudit.streaming.corrections import CorrectionStream
from shopaudit.streaming.events import EventStream
from shopaudit.streaming.orders import OrderFeedStream

OTHER_TABLES = ("products", "users", "shop_orders", "order_items")


def _split_feed(src_dir: str, name: str, order_col: str, parts: int, dest: str) -> list[str]:
    """Write the table as ``parts`` files in ``order_col`` order; return their paths."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order_col)
    staged = os.path.join(dest, "staged", name)
    os.makedirs(staged)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _release(paths, base_dir, name):
    feed = os.path.join(base_dir, f"{name}.parquet")
    os.makedirs(feed, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(feed, os.path.basename(p)))


@pytest.fixture(scope="module")
def stream_base(sf001):
    base = tempfile.mkdtemp(prefix="stream-base-")
    for t in OTHER_TABLES:
        shutil.copy(os.path.join(sf001, f"{t}.parquet"), os.path.join(base, f"{t}.parquet"))
    return base


def test_event_stream_resumes_and_matches_batch(spark, sf001, stream_base):
    parts = _split_feed(sf001, "web_events", "ingested_at", 4, stream_base)
    root = tempfile.mkdtemp(prefix="event-stream-")
    _release(parts[:2], stream_base, "web_events")
    EventStream(spark, stream_base, root, files_per_batch=1).run()
    _release(parts[2:], stream_base, "web_events")
    job = EventStream(spark, stream_base, root, files_per_batch=1)
    job.run()
    job.run()  # nothing new: no change
    expected = quality.clean_web_events(spark, sf001).drop("event_date", "lateness_seconds")
    assert_same_rows(job.clean_events().collect(), expected.collect())
    assert_same_rows(job.monthly_funnel().collect(), site.monthly_web_funnel(spark, sf001).collect())


def test_late_arrivals_count_redeliveries(spark, sf001, duck, stream_base):
    from shopaudit.plans.streams import STREAM_LATE_ARRIVALS_SQL
    base = tempfile.mkdtemp(prefix="late-base-")
    parts = _split_feed(sf001, "web_events", "ingested_at", 3, base)
    _release(parts, base, "web_events")
    job = EventStream(spark, base, tempfile.mkdtemp(prefix="late-stream-"), files_per_batch=1)
    job.run()
    assert_same_rows(job.late_arrivals().collect(), duck.execute(STREAM_LATE_ARRIVALS_SQL).fetchall())


def _events(spark, *events: dict):
    """Made-up site events; columns that aren't given are empty."""
    return spark.createDataFrame([tuple(event.get(c) for c in WEB_EVENTS.fieldNames()) for event in events], WEB_EVENTS)


def test_a_batch_is_read_once_for_its_arrivals_and_once_for_its_events(spark):
    at, rows = dt.datetime(2026, 1, 1), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    events = _events(spark, *[{"id": n % 4, "created_at": at, "ingested_at": at} for n in range(5)])
    job = EventStream(spark, "", tempfile.mkdtemp(prefix="read-stream-"))
    for batch_id, expected in enumerate([(4, 1), (4, 6)]):
        job._handle(events.mapInArrow(counted, WEB_EVENTS), batch_id)
        assert [(r.events, r.redelivered) for r in job.late_arrivals().collect()] == [expected]
        assert rows.value == 2 * 5 * (batch_id + 1)


def test_arrivals_count_copies_and_events_without_a_time(spark):
    """Made-up events: 1 and 2 come again, 2 in a later batch, and 3 has no time of its own."""
    day = lambda d, hour=0, minute=0: dt.datetime(2026, 1, d, hour, minute)
    job = EventStream(spark, "", tempfile.mkdtemp(prefix="odd-stream-"))
    batches = [[(1, day(1, 10), day(1, 10, 30)), (1, day(1, 10), day(2)), (2, day(1, 10), day(1, 12)), (3, None, day(2))],
               [(2, day(1, 10), day(3)), (4, day(3), day(3, 0, 10))]]
    for batch_id, rows in enumerate(batches):
        job._handle(_events(spark, *[dict(zip(("id", "created_at", "ingested_at"), row)) for row in rows]), batch_id)
    got = {r.arrival_date.day: tuple(r)[1:] for r in job.late_arrivals().collect()}
    assert got == {1: (2, 1, 50.0, 7200, 0), 2: (1, 0, 0.0, None, 1), 3: (1, 0, 0.0, 600, 1)}


def test_late_events_join_and_extend_visits_of_earlier_batches(spark):
    """Made-up visits: event 4 closes the gap between 1 and 2, which comes again; 3 has no session, 6 no type."""
    at = lambda minute: dt.datetime(2026, 1, 1, 10) + dt.timedelta(minutes=minute)
    job = EventStream(spark, "", tempfile.mkdtemp(prefix="visit-stream-"))
    batches = [[(1, "a", at(0), "home"), (2, "a", at(50), "purchase"), (3, None, at(5), "home"), (5, "b", at(0), "cart")],
               [(2, "a", at(50), "purchase"), (4, "a", at(25), "cart"), (6, "b", at(31), None)]]
    seen = []
    for batch_id, rows in enumerate(batches):
        job._handle(_events(spark, *[dict(zip(("id", "session_id", "created_at", "event_type"), row), ingested_at=at(60 + batch_id))
                                     for row in rows]), batch_id)
        seen.append(sorted(tuple(r) for r in job.session_visits().collect()))
    assert seen == [[("a", at(0), at(0), 1, 0, True), ("a", at(50), at(50), 1, 1, True), ("b", at(0), at(0), 1, 0, True)],
                    [("a", at(0), at(50), 3, 1, False), ("b", at(0), at(0), 1, 0, True), ("b", at(31), at(31), 1, 0, True)]]


def test_compaction_keeps_monitors_whole(spark, sf001, duck):
    from shopaudit.plans.streams import STREAM_LATE_ARRIVALS_SQL
    base = tempfile.mkdtemp(prefix="compact-base-")
    parts = _split_feed(sf001, "web_events", "ingested_at", 4, base)
    root = tempfile.mkdtemp(prefix="compact-stream-")
    _release(parts[:2], base, "web_events")
    first = EventStream(spark, base, root, files_per_batch=1)
    first.run()
    before = {"hourly": first.hourly_purchases().collect(),
              "crawler": first.crawler_sessions(5).collect()}
    assert first.compact() == first.last_batch
    assert_same_rows(first.hourly_purchases().collect(), before["hourly"])
    assert_same_rows(first.crawler_sessions(5).collect(), before["crawler"])
    assert first.compact() == first.last_batch  # already folded: nothing new is written

    _release(parts[2:], base, "web_events")
    job = EventStream(spark, base, root, files_per_batch=1)
    job.run()  # later batches land as partials after the snapshot
    assert_same_rows(job.monthly_funnel().collect(), site.monthly_web_funnel(spark, sf001).collect())
    assert_same_rows(job.late_arrivals().collect(), duck.execute(STREAM_LATE_ARRIVALS_SQL).fetchall())
    job.compact()  # a second snapshot folds the first one with the later partials
    log = spark.read.parquet(os.path.join(root, "compaction_log"))
    assert log.where("monitor = 'partial_funnel'").count() == 2
    assert_same_rows(job.monthly_funnel().collect(), site.monthly_web_funnel(spark, sf001).collect())
    assert_same_rows(job.late_arrivals().collect(), duck.execute(STREAM_LATE_ARRIVALS_SQL).fetchall())


def test_order_feed_stream_matches_snapshot_merge(spark, sf001, stream_base):
    parts = _split_feed(sf001, "order_updates", "ingested_at", 5, stream_base)
    root = tempfile.mkdtemp(prefix="order-stream-")
    _release(parts[:3], stream_base, "order_updates")
    OrderFeedStream(spark, stream_base, root, buckets=4, files_per_batch=1).run()
    _release(parts[3:], stream_base, "order_updates")
    job = OrderFeedStream(spark, stream_base, root, buckets=4, files_per_batch=1)
    job.run()
    expected = quality.orders_snapshot_merge(spark, sf001)
    assert_same_rows(job.current_orders().collect(), expected.collect())


def test_order_feed_takes_unknown_orders_first_and_counts_late_copies_once(spark, sf001):
    """Made-up updates: a first batch of unknown orders only, then copies of earlier updates."""
    base, t = tempfile.mkdtemp(prefix="feed-base-"), dt.datetime
    shutil.copy(os.path.join(sf001, "shop_orders.parquet"), os.path.join(base, "shop_orders.parquet"))
    known = pq.read_table(os.path.join(base, "shop_orders.parquet"), columns=["order_id"])["order_id"][0].as_py()
    schema = pq.read_schema(os.path.join(sf001, "order_updates.parquet"))

    def update(update_id, order_id, status, changed, arrived):
        row = {"update_id": update_id, "order_id": order_id, "status": status,
               "changed_at": t(2026, 3, changed), "ingested_at": t(2026, 3, arrived)}
        return {name: row.get(name) for name in schema.names}

    batches = [[update(1, -5, "Shipped", 1, 2), update(2, -6, "Complete", 1, 2)],
               [update(1, -5, "Shipped", 1, 5), update(3, known, "Returned", 4, 5)],
               [update(3, known, "Returned", 4, 9), update(2, -6, "Complete", 1, 9), update(4, known, "Shipped", 2, 9)]]
    os.makedirs(os.path.join(base, "order_updates.parquet"))
    root = tempfile.mkdtemp(prefix="feed-stream-")
    for i, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(base, "order_updates.parquet", f"part-{i}.parquet"))
        job = OrderFeedStream(spark, base, root, files_per_batch=1)
        job.run()
        if i == 0:
            assert job.current_orders().where("last_changed_at IS NOT NULL").isEmpty()
    assert sorted(r.update_id for r in job.unmatched_updates().collect()) == [1, 2]
    changed = job.current_orders().where("last_changed_at IS NOT NULL").collect()
    assert [(r.order_id, r.status) for r in changed] == [(known, "Returned")]
    counts = {(r.change_date.day, r.status): (r.updates, r.orders) for r in job.daily_status_changes().collect()}
    assert counts == {(1, "Shipped"): (1, 1), (1, "Complete"): (1, 1), (4, "Returned"): (1, 1), (2, "Shipped"): (1, 1)}


def test_a_large_partition_is_written_by_several_tasks(spark):
    from shopaudit.streaming.common import write_partitions
    path = os.path.join(tempfile.mkdtemp(prefix="large-"), "table")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        rows = spark.range(0, 400_000, 1, 8).selectExpr("id", "xxhash64(id) AS x", "7 AS batch_id")
        write_partitions(rows, path, "batch_id")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(spark.read.parquet(path).inputFiles()) > 4


def test_item_stream_resumes_and_keeps_each_item_once(spark, sf001, duck):
    from shopaudit.streaming.orders import ItemStream
    base, root = tempfile.mkdtemp(prefix="item-base-"), tempfile.mkdtemp(prefix="item-stream-")
    parts = _split_feed(sf001, "order_items", "created_at", 3, base)
    _release(parts[:1], base, "order_items")
    ItemStream(spark, base, root, files_per_batch=1).run()
    _release(parts[1:] + parts[:1], base, "order_items")
    job = ItemStream(spark, base, root, files_per_batch=1)
    job.run()
    n, = duck.execute("SELECT count(DISTINCT id) FROM order_items").fetchone()
    assert job.clean_items().count() == job.clean_items().select("id").distinct().count() == n


def test_carts_follow_late_events_across_restarts(spark, sf001):
    """Made-up visits: a late purchase withdraws a cart, a late cart and a late view correct others."""
    from shopaudit.streaming.carts import CartStream
    base, root = tempfile.mkdtemp(prefix="cart-base-"), tempfile.mkdtemp(prefix="cart-stream-")
    schema = pq.read_schema(os.path.join(sf001, "web_events.parquet"))

    def event(event_id, session, user, kind, hour, uri="/"):
        row = {"id": event_id, "session_id": session, "user_id": user, "event_type": kind, "uri": uri,
               "created_at": dt.datetime(2026, 1, 1, hour), "ingested_at": dt.datetime(2026, 1, 2)}
        return {name: row.get(name) for name in schema.names}

    batches = [
        [event(1, "a", 1, "product", 1, "/product/7?ref=mail"), event(2, "a", 1, "cart", 2),
         event(3, "b", 1, "cart", 2), event(4, "c", None, "cart", 2), event(5, None, 2, "cart", 2),
         event(6, "d", 2, "cart", 2), event(7, "d", 2, "purchase", 1), event(8, "e", 3, "product", 5, "/product/9")],
        [event(9, "b", 1, "purchase", 3), event(2, "a", 1, "cart", 2), event(10, "d", 2, "cart", 4),
         event(11, "e", 3, "cart", 4)],
        [event(12, "a", 1, "product", 2, "/product/none"), event(13, "e", 3, "cart", 6)]]
    os.makedirs(os.path.join(base, "web_events.parquet"))
    seen = []
    for i, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(base, "web_events.parquet", f"part-{i}.parquet"))
        job = CartStream(spark, base, root, files_per_batch=1)
        job.run()
        seen.append({r.session_id: (r.cart_at.hour, r.product_id, r.views) for r in job.abandoned_carts().collect()})
    assert seen == [
        {"a": (2, 7, 1), "b": (2, None, 0), "d": (2, None, 0)},
        {"a": (2, 7, 1), "d": (4, None, 0), "e": (4, None, 0)},
        {"a": (2, None, 2), "d": (4, None, 0), "e": (6, 9, 1)}]


def test_carts_do_not_depend_on_batches(spark, sf001, duck):
    from shopaudit.plans.streams import STREAM_ABANDONED_CARTS_SQL
    from shopaudit.streaming.carts import CartStream
    base = tempfile.mkdtemp(prefix="cart-base-")
    _release(_split_feed(sf001, "web_events", "ingested_at", 4, base), base, "web_events")
    job = CartStream(spark, base, tempfile.mkdtemp(prefix="cart-stream-"), files_per_batch=1)
    job.run()
    rows = job.abandoned_carts().collect()
    assert any(r.product_id for r in rows)
    assert_same_rows(rows, duck.execute(STREAM_ABANDONED_CARTS_SQL).fetchall())


def test_corrections_do_not_depend_on_batches_and_keep_the_scorecard_whole(spark, sf001, duck):
    """Parts of the feed come out of order, with a stop between; copies may come before originals."""
    base, root = tempfile.mkdtemp(prefix="corrections-"), tempfile.mkdtemp(prefix="correction-stream-")
    for t in OTHER_TABLES:
        shutil.copy(os.path.join(sf001, f"{t}.parquet"), base)
    parts = _split_feed(sf001, "order_updates", "changed_at", 3, base)
    for released in (parts[2:], parts[:2]):
        _release(released, base, "order_updates")
        job = CorrectionStream(spark, base, root, DEFAULT_SCOPE, files_per_batch=1)
        job.run()
        shop = Shop.load(spark, base).replacing(orders=quality.orders_snapshot_merge(spark, base))
        full = settled_items(shop, DEFAULT_SCOPE).groupBy(F.date_format("delivered_at", "yyyy-MM")).agg(*M.sales_sums())
        columns = ["period", "items", "returned", "revenue", "margin", "priced"]
        assert_same_rows(job.monthly_sums().select(*columns).collect(), full.collect())
    got = job.ledger().select("arrived_on", "period", "items_in", "items_out", "returned", "revenue", "margin")
    assert_same_rows(got.collect(), duck.execute(streams.STREAM_SCORECARD_CORRECTIONS_SQL).fetchall())
