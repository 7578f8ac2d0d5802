"""The stored sales fact: same reports as from the raw tables, no shuffle by order, safe refreshes."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from shopaudit.operators.store import BUCKETS, SalesStore
from shopaudit.params import DEFAULT_SCOPE
from shopaudit.plans import quality, returns
from shopaudit.plans.store import SALES_STORE_REFRESH_SQL, fill_sales_store, sales_store_refresh
from shopaudit.session import scratch_path
from shopaudit.sources.tables import Shop


@pytest.fixture(scope="module")
def store(spark, sf001):
    return fill_sales_store(spark, sf001, "sales_store_of_tests", scratch_path(spark, "sales-store"))


def test_groupings_by_order_need_no_shuffle(store):
    per_order = store.read().groupBy("order_id").count()
    joined = store.read().join(per_order, "order_id").hint("merge")
    for df in (per_order, joined):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and "Bucketed: true" in plan


def test_reports_from_the_store_follow_a_refresh_that_was_stopped(spark, sf001, store, monkeypatch):
    shop = Shop.load(spark, sf001)
    report = lambda: returns.impact_of(store.settled_items(DEFAULT_SCOPE), DEFAULT_SCOPE).collect()
    assert_same_rows(report(), returns.returns_impact(shop).collect())
    with monkeypatch.context() as stopped:
        calls = iter([lambda: None])            # the second completion is where the stop happens
        stopped.setattr(store, "_complete", lambda: next(calls)())
        with pytest.raises(StopIteration):
            store.refresh(shop.orders, shop.updates)
    assert store.refresh(shop.orders, shop.updates).isEmpty()
    merged = shop.replacing(orders=quality.orders_snapshot_merge(spark, sf001))
    assert_same_rows(report(), returns.returns_impact(merged).collect())
    assert store.read().count() == quality.settled_sales_fact(spark, sf001).count()


@pytest.fixture
def small_store(spark):
    """Made-up items: orders 1 to 4, of which 2 was never delivered and 3 has an item without a price."""
    store = SalesStore(spark, "sales_store_of_four_orders")
    days = {1: dt.datetime(2025, 1, 5), 2: None, 3: dt.datetime(2025, 2, 5), 4: dt.datetime(2025, 2, 6)}
    items = [(10 * order + n, order, None if order == 3 else n, day) for order, day in days.items() for n in (1, 2)]
    store.fill(spark.createDataFrame(items, "id long, order_id long, sale_price int, order_delivered_at timestamp_ntz"),
               scratch_path(spark, "small-store"))
    yield store
    spark.sql(f"DROP TABLE {store.table}")


def _updates(spark, *deliveries):
    """Updates that give orders a delivery time; the first comes twice, and one names no known order."""
    day = dt.datetime(2025, 3, 1)
    rows = [(n, order, "Shipped", day, day, at, None, day) for n, (order, at) in enumerate([*deliveries, (99, day)])]
    return spark.createDataFrame([rows[0], *rows], "update_id long, order_id long, status string, changed_at timestamp_ntz, "
                                 "shipped_at timestamp_ntz, delivered_at timestamp_ntz, returned_at timestamp_ntz, ingested_at timestamp_ntz")


def test_a_refresh_moves_items_between_months_and_writes_them_once(spark, small_store):
    orders = spark.range(1, 5).withColumnRenamed("id", "order_id")
    updates = _updates(spark, (1, dt.datetime(2025, 2, 1)), (2, dt.datetime(2025, 4, 1)), (4, None))
    effects = {r.period: tuple(r)[1:] for r in small_store.refresh(orders, updates).collect()}
    assert effects == {"2025-01": (0, 2, 0), "2025-02": (2, 2, 0), "2025-04": (2, 0, 0), None: (2, 2, 0)}
    found = {(r.id, r.sale_price, r.period) for r in small_store.read().collect()}
    assert found == {(11, 1, "2025-02"), (12, 2, "2025-02"), (21, 1, "2025-04"), (22, 2, "2025-04"),
                     (31, None, "2025-02"), (32, None, "2025-02"), (41, 1, None), (42, 2, None)}
    # All months were touched, so the table's files are those of one new folder, one for a month's bucket.
    files = [f.removeprefix("file:").replace("///", "/") for f in small_store.read().inputFiles()]
    folder, = {os.path.dirname(os.path.dirname(f)) for f in files}
    assert sorted(files) == sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))
    assert "sales-months" in folder and len(files) <= 3 * BUCKETS
    assert small_store.refresh(orders, updates).isEmpty()


def test_a_refresh_reads_the_updates_once(spark, small_store):
    orders, updates = spark.range(1, 5).withColumnRenamed("id", "order_id"), _updates(spark, (1, dt.datetime(2025, 2, 1)))
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    assert small_store.refresh(orders, updates.mapInArrow(counted, updates.schema)).count() == 2
    assert rows.value == updates.count()


def test_months_that_empty_or_begin_and_odd_rows_are_counted(spark, sf001, tmp_path):
    """Made-up orders: 1 leaves January empty, 2 begins April, 3 loses its date, 4 stays and 5 has no update."""
    day = lambda month: dt.datetime(2025, month, 5)
    delivered = {1: day(1), 2: day(2), 3: day(2), 4: day(3), 5: None}
    items = [{"id": 10 * order + n, "order_id": order, "product_id": n or None, "status": "Complete", "sale_price": None if n else 5,
              "created_at": day(1)} for order in (*delivered, 6) for n in (0, 1)]
    items += [*items[:3], {"id": 99, "sale_price": 7}]      # copies, and an item without an order
    updates = [{"update_id": n, "order_id": order, "status": "Complete", "changed_at": day(5), "ingested_at": day(5), "delivered_at": at}
               for n, (order, at) in enumerate([(1, day(2)), (2, day(4)), (3, None), (4, day(3)), (7, day(1)), (None, day(1))])]
    tables = {"products": [{"id": 1, "cost": 2}], "users": [], "order_items": items, "order_updates": [*updates, updates[0]],
              "shop_orders": [{"order_id": order, "delivered_at": at, "created_at": day(1)} for order, at in delivered.items()]}
    con = duckdb.connect()
    for applied in (True, False):
        base = tmp_path / str(applied)
        base.mkdir()
        for name, rows in tables.items():
            schema = pq.read_schema(os.path.join(sf001, f"{name}.parquet"))
            rows = rows if applied or name != "order_updates" else []
            pq.write_table(pa.Table.from_pylist([{c: row.get(c) for c in schema.names} for row in rows], schema), base / f"{name}.parquet")
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
        got = sales_store_refresh(spark, str(base)).collect()
        assert_same_rows(got, con.execute(SALES_STORE_REFRESH_SQL).fetchall())
        months = {r.period: (r.items_before, r.items_after) for r in got}
        assert months == ({"2025-01": (2, 0), "2025-02": (4, 2), "2025-03": (2, 2), "2025-04": (0, 2), None: (5, 7)} if applied else
                          {"2025-01": (2, 2), "2025-02": (4, 4), "2025-03": (2, 2), None: (5, 5)})
