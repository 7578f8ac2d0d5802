"""The sales fact kept as a table from which reports run without joining the raw tables again.

The table is partitioned by ``period``, the month of the order's delivery (NULL without one), so
a date window reads only its months.  Inside a month the items of an order lie in the same of
``BUCKETS`` files, so joins and groupings by order need no shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopaudit.functions.expressions import in_window, period_label
from shopaudit.operators.orders import latest_updates, unique_updates
from shopaudit.params import RETURNED, SETTLED_STATUSES, AuditScope
from shopaudit.session import scratch_path

BUCKETS = 16
PENDING = "pending_refresh"
NO_PERIOD = "__HIVE_DEFAULT_PARTITION__"        # the folder of the rows without a period


def _is_one_of(periods: list[str | None]) -> Column:
    named = F.col("period").isin([p for p in periods if p is not None])
    return (F.coalesce(named, F.lit(False)) | F.col("period").isNull()) if None in periods else named


class SalesStore:
    """The stored sales fact, a table of the session's catalog.

    Its files lie under ``path``; those of refreshed months lie where the refresh wrote them.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table

    def fill(self, fact: DataFrame, path: str) -> None:
        """Create the table from the sales fact."""
        rows = fact.withColumn("period", period_label("order_delivered_at"))
        self._save(rows.repartition(BUCKETS, "order_id"), self.table, path)

    def _save(self, rows: DataFrame, table: str, path: str) -> None:
        (rows.write.partitionBy("period").bucketBy(BUCKETS, "order_id").sortBy("order_id").option("path", path)
         .saveAsTable(table))

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def settled_items(self, scope: AuditScope) -> DataFrame:
        """The settled base of a category, with the columns that sales measures use."""
        first, last = (F.lit(f"{day:%Y-%m}") for day in (scope.start, scope.end))
        sold = self.read().where(
            F.col("period").between(first, last) & in_window("order_delivered_at", scope.start, scope.end)
            & (F.col("category") == scope.category) & F.col("status").isin(*SETTLED_STATUSES))
        return sold.select(F.col("id").alias("item_id"), "order_id", "product_id", "user_id", "category", "brand",
                           "cost", F.col("sale_price").alias("price"), (F.col("status") == RETURNED).alias("is_returned"),
                           F.col("order_delivered_at").alias("delivered_at"), "country", "gender", "traffic_source")

    def refresh(self, orders: DataFrame, updates: DataFrame) -> DataFrame:
        """Apply order updates; returns ``(period, entered, dropped, changed)`` per touched month.

        Only items of orders whose delivery changed are compared, and only the months that these
        items leave, enter or stay in are written.  The new months are written once, into a new
        folder and in the table's layout, and noted in the table's properties.  Then the table's
        partitions are pointed at them; a refresh that was stopped half-way is completed by the
        next one.
        """
        self._complete()
        delivered = (latest_updates(unique_updates(updates)).join(orders.select("order_id"), "order_id", "left_semi")
                     .select("order_id", F.col("delivered_at").alias("new_delivered_at"), F.lit(True).alias("updated")))
        # Finding the months and writing them both need the winning updates, so these are worked out once.
        delivered.persist()
        try:
            return self._apply(delivered)
        finally:
            delivered.unpersist()

    def _apply(self, delivered: DataFrame) -> DataFrame:
        new_period = period_label("new_delivered_at")
        moved = (self.read().select("order_id", "order_delivered_at", "period").join(delivered, "order_id")
                 .where(~F.col("order_delivered_at").eqNullSafe(F.col("new_delivered_at"))))
        stays = F.col("period").eqNullSafe(new_period)
        effects = (moved.select(F.explode(F.when(stays, F.array(F.struct(F.col("period"), F.lit("changed").alias("what"))))
                                          .otherwise(F.array(F.struct(F.col("period"), F.lit("dropped").alias("what")),
                                                             F.struct(new_period.alias("period"), F.lit("entered").alias("what"))))
                                          ).alias("e"))
                   .groupBy("e.period").agg(*[F.count_if(F.col("e.what") == w).alias(w) for w in ("entered", "dropped", "changed")]))
        touched = effects.collect()             # one row per month
        if touched:
            updated = F.coalesce("updated", F.lit(False))
            after = (self.read().where(_is_one_of([r.period for r in touched])).join(delivered, "order_id", "left")
                     .withColumn("order_delivered_at", F.when(updated, F.col("new_delivered_at")).otherwise(F.col("order_delivered_at")))
                     .withColumn("period", period_label("order_delivered_at")).select(*self.read().columns))
            aside, name = scratch_path(self.spark, "sales-months"), f"{self.table}_{uuid.uuid4().hex[:12]}"
            bucket = F.pmod(F.hash("order_id"), F.lit(BUCKETS))     # each bucket of a month becomes one file
            self._save(after.repartition("period", bucket), name, aside)
            self.spark.sql(f"DROP TABLE {name}")                    # the files of a table with a path stay
            self.spark.createDataFrame([(r.period,) for r in touched], "period string").write.parquet(f"{aside}-periods")
            self.spark.sql(f"ALTER TABLE {self.table} SET TBLPROPERTIES ('{PENDING}' = '{aside}')")
            self._complete()
        return self.spark.createDataFrame(touched, effects.schema)

    def _complete(self) -> None:
        """Put months that a refresh has written aside in the place of the stored ones."""
        noted = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.table}").collect()}
        if PENDING not in noted:
            return
        for row in self.spark.read.parquet(f"{noted[PENDING]}-periods").collect():
            value, folder = ("NULL", NO_PERIOD) if row.period is None else (f"'{row.period}'", row.period)
            month = f"PARTITION (period = {value})"
            self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {month}")
            self.spark.sql(f"ALTER TABLE {self.table} {month} SET LOCATION '{noted[PENDING]}/period={folder}'")
        self.spark.sql(f"ALTER TABLE {self.table} UNSET TBLPROPERTIES ('{PENDING}')")
