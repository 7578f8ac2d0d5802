"""A ledger of how late order changes correct months that were already reported.

An order's month is that of its delivery, so an order change can move its items between months
or in and out of the report.  The stream keeps three tables in hash buckets of ``order_id``:

* ``order_sales``: each order's delivery as stored and the sums of its items, written once;
* ``update_log``: all updates, partitioned by the batch that brought them;
* ``ledger``: per batch, the changes by arrival day and month.

A batch works out what its orders add to the ledger with and without its own updates, and
writes the difference.  So it reads only the orders that it names, the ledger's sum does not
depend on how the feed was cut into batches, and a batch that runs again replaces its own part.
The monthly scorecard is the report of the orders as stored plus the ledger.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopaudit.functions import measures as M
from shopaudit.functions.expressions import in_window, period_label
from shopaudit.operators.orders import order_versions
from shopaudit.operators.sales import settled_items
from shopaudit.params import AuditScope
from shopaudit.sources.schemas import SCHEMAS
from shopaudit.sources.tables import Shop
from shopaudit.streaming.common import read_feed, read_stored, run_batches, values_in, write_partitions

BUCKETS = 64
SUMS = "items long, returned long, priced long, costed long, revenue decimal(28,2), margin decimal(28,2)"
ORDER_SALES = f"order_id long, delivered_at timestamp_ntz, {SUMS}, bucket int"
LOG = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SCHEMAS['order_updates'])}, bucket int, batch_id long"
LEDGER = f"arrived_on date, period string, items_in long, items_out long, {SUMS}, batch_id long"


def _typed(name: str, value: Column) -> Column:
    return value.cast("decimal(28,2)" if name in ("revenue", "margin") else "long").alias(name)


def _summed(*names: str) -> list[Column]:
    return [_typed(c, F.sum(c)) for c in names]


class CorrectionStream:
    """The order-update stream and its ledger under ``root``; see the module's description."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str, scope: AuditScope,
                 files_per_batch: int | None = None):
        self.spark, self.base_dir, self.root, self.scope = spark, base_dir, root, scope
        self.files_per_batch = files_per_batch

    def _stored(self, name: str, schema: str) -> DataFrame:
        return read_stored(self.spark, os.path.join(self.root, name), schema)

    def _write(self, df: DataFrame, name: str, *partition_cols: str) -> None:
        write_partitions(df, os.path.join(self.root, name), *partition_cols)

    def _bucket(self):
        return F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).cast("int")

    def run(self) -> None:
        """Take in all updates that have arrived; goes on where the last run ended."""
        if self._stored("order_sales", ORDER_SALES).isEmpty():
            shop = Shop.load(self.spark, self.base_dir)
            sold = settled_items(shop, None, category=False)
            sold = sold.where(F.col("category") == self.scope.category) if self.scope.category else sold
            orders = sold.groupBy("order_id").agg(F.first("delivered_at").alias("delivered_at"), *M.signed_sums())
            self._write(orders.withColumn("bucket", self._bucket()), "order_sales", "bucket")
        run_batches(read_feed(self.spark, self.base_dir, "order_updates", self.files_per_batch), self._handle,
                    os.path.join(self.root, "_checkpoint"))

    def _period(self):
        return F.when(in_window("delivered_at", self.scope.start, self.scope.end), period_label("delivered_at"))

    def _corrections(self, sales: DataFrame, updates: DataFrame, sign: int) -> DataFrame:
        """What each order's versions move from month to month, by the day they became known."""
        orders = sales.select("order_id", F.lit(None).cast("long").alias("user_id"), F.lit(None).cast("string").alias("status"),
                              *[F.lit(None).cast("timestamp_ntz").alias(c) for c in ("created_at", "shipped_at", "returned_at")],
                              "delivered_at")
        versions = order_versions(orders, updates).select("order_id", "known_from", self._period().alias("period"))
        in_order = Window.partitionBy("order_id").orderBy(F.col("known_from").asc_nulls_first())
        moved = (versions.withColumn("left_period", F.lag("period").over(in_order))
                 .where(F.col("known_from").isNotNull() & ~F.col("period").eqNullSafe(F.col("left_period")))
                 .select("order_id", "known_from", F.explode(F.array(
                     F.struct(F.col("period"), F.lit(1).alias("way")),
                     F.struct(F.col("left_period").alias("period"), F.lit(-1).alias("way")))).alias("step"))
                 .where("step.period IS NOT NULL"))
        way = F.col("step.way")
        return moved.join(sales, "order_id").select(
            F.col("known_from").alias("arrived_on"), "step.period",
            (F.when(way > 0, F.col("items")).otherwise(0) * sign).alias("items_in"),
            (F.when(way < 0, F.col("items")).otherwise(0) * sign).alias("items_out"),
            *[_typed(c, F.col(c) * way * sign) for c in M.CHANGES])

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch.withColumns({"bucket": self._bucket(), "batch_id": F.lit(batch_id).cast("long")}),
                    "update_log", "batch_id", "bucket")
        touched, named = F.col("bucket").isin(values_in(batch, self._bucket())), batch.select("order_id").distinct()
        sales = self._stored("order_sales", ORDER_SALES).where(touched).join(named, "order_id", "left_semi").drop("bucket")
        log = self._stored("update_log", LOG).where(touched & (F.col("batch_id") <= batch_id)).join(named, "order_id", "left_semi")
        columns = SCHEMAS["order_updates"].fieldNames()
        now = self._corrections(sales, log.select(*columns), 1)
        before = self._corrections(sales, log.where(F.col("batch_id") < batch_id).select(*columns), -1)
        change = now.unionAll(before).groupBy("arrived_on", "period").agg(*_summed("items_in", "items_out", *M.CHANGES))
        self._write(change.withColumn("batch_id", F.lit(batch_id).cast("long")), "ledger", "batch_id")

    def ledger(self) -> DataFrame:
        """Per arrival day and month: items that entered and left, and the changes of its sums."""
        sums = (self._stored("ledger", LEDGER).groupBy("arrived_on", "period")
                .agg(*_summed("items_in", "items_out", *M.CHANGES)))
        return sums.where((F.col("items_in") != 0) | (F.col("items_out") != 0))

    def monthly_sums(self) -> DataFrame:
        """The scorecard's sums per month: orders as stored, corrected by the ledger."""
        stored = self._stored("order_sales", ORDER_SALES).select(self._period().alias("period"), *M.CHANGES)
        all_changes = stored.where("period IS NOT NULL").unionAll(self._stored("ledger", LEDGER).select("period", *M.CHANGES))
        return M.from_changes(all_changes.groupBy("period").agg(*_summed(*M.CHANGES))).where("items > 0")
