"""Streaming maintenance of the current-orders table from the order change feed.

Order headers, the update log and the current-orders table are partitioned into the same
hash buckets of ``order_id``; their number follows the size of the order table.  Each batch
of updates reads and writes only the buckets that it names:

1. copies inside the batch collapse to their first arrival;
2. update ids that the log holds from earlier batches are dropped, so a re-sent update counts
   once however late its copy comes;
3. the rest is appended to the log under ``(bucket, batch_id=N)``, marked by whether its order
   is known.  Updates of unknown orders are thereby set aside, but still counted per day;
4. the current orders of these buckets are computed from headers and log, and replaced.

The winner per order is a maximum over ``(changed_at, first arrival, update_id)``, which
does not depend on arrival order or batch boundaries, so an older update arriving later
never overwrites a newer one, and replaying a batch rewrites the same partitions with the
same rows.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, StructField, StructType, TimestampNTZType

from shopaudit.operators.orders import apply_updates, latest_updates, unique_updates
from shopaudit.sources.schemas import SCHEMAS
from shopaudit.sources.tables import Shop
from shopaudit.streaming.common import read_feed, read_stored, run_batches, values_in, write_partitions

ORDER_COLUMNS = ("order_id", "user_id", "status", "created_at", "shipped_at", "delivered_at",
                 "returned_at", "last_changed_at")
LEAST_BUCKETS = 16
ORDERS_PER_BUCKET = 500_000

BUCKET, BATCH = StructField("bucket", IntegerType()), StructField("batch_id", IntegerType())
HEADERS = StructType([*SCHEMAS["shop_orders"].fields, BUCKET])
CURRENT = StructType([*SCHEMAS["shop_orders"].fields, StructField("last_changed_at", TimestampNTZType()), BUCKET])
LOG = StructType([*SCHEMAS["order_updates"].fields, StructField("known", BooleanType()), BUCKET, BATCH])
CLEAN_ITEMS = StructType([*SCHEMAS["order_items"].fields, StructField("created_date", DateType()), BATCH])


class OrderFeedStream:
    """The order-update stream, its update log and the current-orders table under ``root``.

    ``buckets`` is fixed when the stream first runs in ``root``; later runs keep that number.
    """

    def __init__(self, spark: SparkSession, base_dir: str, root: str, buckets: int | None = None,
                 files_per_batch: int | None = None):
        self.spark, self.base_dir, self.root = spark, base_dir, root
        self.buckets, self.files_per_batch = buckets, files_per_batch

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _stored(self, name: str, schema: StructType | str) -> DataFrame:
        return read_stored(self.spark, self.path(name), schema)

    def bucket(self):
        return F.pmod(F.xxhash64("order_id"), F.lit(self.buckets)).cast("int")

    def _prepare(self) -> None:
        """Lay the order headers out in buckets, once."""
        layout = self._stored("layout", "buckets int").first()
        if layout:
            self.buckets = layout.buckets
            return
        orders = Shop.load(self.spark, self.base_dir).orders
        self.buckets = self.buckets or max(LEAST_BUCKETS, math.ceil(orders.count() / ORDERS_PER_BUCKET))
        write_partitions(orders.withColumn("bucket", self.bucket()), self.path("order_headers"), "bucket")
        start = self._stored("order_headers", HEADERS).withColumn("last_changed_at", F.lit(None).cast("timestamp_ntz"))
        write_partitions(start.select(*ORDER_COLUMNS, "bucket"), self.path("current_orders"), "bucket")
        self.spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.parquet(self.path("layout"))

    def run(self) -> None:
        self._prepare()
        stream = read_feed(self.spark, self.base_dir, "order_updates", self.files_per_batch)
        run_batches(stream, self._handle, self.path("_checkpoint"))

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        touched = F.col("bucket").isin(values_in(batch, self.bucket()))
        headers = self._stored("order_headers", HEADERS).where(touched)
        log = self._stored("update_log", LOG).where(touched)

        seen = log.where(F.col("batch_id") < batch_id).select("bucket", "update_id")
        known = headers.select("bucket", "order_id", F.lit(True).alias("known"))
        new = (unique_updates(batch).withColumn("bucket", self.bucket())
               .join(seen, ["bucket", "update_id"], "left_anti")
               .join(known, ["bucket", "order_id"], "left")
               .withColumns({"known": F.coalesce("known", F.lit(False)), "batch_id": F.lit(batch_id)}))
        write_partitions(new.select(*LOG.fieldNames()), self.path("update_log"), "bucket", "batch_id")

        log = self._stored("update_log", LOG).where(touched & F.col("known") & (F.col("batch_id") <= batch_id))
        current = apply_updates(headers, latest_updates(log))
        write_partitions(current.withColumn("bucket", self.bucket()), self.path("current_orders"), "bucket")

    def current_orders(self) -> DataFrame:
        return self._stored("current_orders", CURRENT).select(*ORDER_COLUMNS)

    def unmatched_updates(self) -> DataFrame:
        """Updates set aside because they name no known order."""
        return self._stored("update_log", LOG).where(~F.col("known")).select(*SCHEMAS["order_updates"].fieldNames())

    def daily_status_changes(self) -> DataFrame:
        return (self._stored("update_log", LOG)
                .groupBy(F.to_date("changed_at").alias("change_date"), "status")
                .agg(F.count(F.lit(1)).alias("updates"), F.count_distinct("order_id").alias("orders")))


class ItemStream:
    """Order items ingested as a stream into a clean table, each item id once.

    Replayed copies are identical rows, so they share the creation date; the clean table
    is partitioned by that date and each batch reads only the dates that it names.
    """

    def __init__(self, spark: SparkSession, base_dir: str, root: str,
                 files_per_batch: int | None = None):
        self.spark, self.base_dir, self.root = spark, base_dir, root
        self.files_per_batch = files_per_batch

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def run(self) -> None:
        stream = read_feed(self.spark, self.base_dir, "order_items", self.files_per_batch)
        run_batches(stream, self._handle, self.path("_checkpoint"))

    def _stored(self) -> DataFrame:
        return read_stored(self.spark, self.path("clean_items"), CLEAN_ITEMS)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        days = values_in(batch, F.to_date("created_at"))
        seen = (self._stored().where(F.col("created_date").isin(days) & (F.col("batch_id") < batch_id))
                .select("created_date", "id"))
        items = (batch.distinct().withColumn("created_date", F.to_date("created_at"))
                 .join(seen, ["created_date", "id"], "left_anti"))
        write_partitions(items.withColumn("batch_id", F.lit(batch_id)), self.path("clean_items"),
                         "created_date", "batch_id")

    def clean_items(self) -> DataFrame:
        return self._stored().drop("created_date", "batch_id")
