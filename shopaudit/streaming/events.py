"""Streaming ingestion of site events and the monitors fed from it.

One stream reads the raw events in arrival order.  Each micro-batch:

1. collapses copies inside the batch to their first arrival (earliest ``ingested_at``);
2. drops ids already stored by earlier batches - an anti join on ``(event_date, id)``
   against the days of the clean table that the batch names.  This relies on the feed's rule
   that a re-delivered copy repeats the event, ``created_at`` included, and only its arrival
   time differs;
3. writes each monitor's partial aggregate of the new first arrivals under ``batch_id=N``;
4. rewrites the monthly funnel and the hourly purchases of the months that it touched;
5. appends the new first arrivals to the clean table under ``batch_id=N``.

A replayed batch rewrites exactly its own partitions, so restarts never count twice, and
no event is dropped for lateness.  The partials are additive or carry the keys their
distinct counts need; the crawler and arrival monitors sum them when read.

Partials accumulate one partition per batch.  ``compact`` folds every monitor's partials
up to a finished batch into one snapshot per monitor, written to a new folder and then
recorded in a small log table; readers take the latest recorded snapshot plus the
partials of later batches, so a compaction that stops half-way is simply not used.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from shopaudit.functions.expressions import elapsed_seconds, in_window, pct, r2
from shopaudit.operators.web import PURCHASE, first_arrivals, visits
from shopaudit.params import DEFAULT_SCOPE, AuditScope
from shopaudit.sources.schemas import WEB_EVENTS
from shopaudit.streaming.common import read_feed, read_stored, run_batches, values_in, write_partitions

EVENT_COLUMNS = WEB_EVENTS.fieldNames()
LATE_AFTER_SECONDS = 3600

CLEAN_EVENTS = StructType([*WEB_EVENTS.fields, StructField("event_date", DateType()),
                           StructField("batch_id", IntegerType())])

# How each monitor's partial rows fold together: grouping keys, then value columns with
# the aggregate that combines them.  Folding is associative, so snapshots fold again.
MONITORS = {
    "partial_funnel": (["year", "month", "session_id"], {"n": F.sum, "p": F.sum}),
    "partial_hourly": (["year", "month", "hour_start", "session_id"], {"n": F.sum, "p": F.sum}),
    "partial_crawler": (["session_id", "event_date", "ip_address"],
                        {"n": F.sum, "first_seen": F.min, "last_seen": F.max}),
    "partial_arrivals": (["arrival_date"], {"events": F.sum, "late_events": F.sum,
                                            "max_delay_seconds": F.max, "redelivered": F.sum}),
}
STORED = {
    "partial_funnel": "session_id string, n long, p long, year int, month int, batch_id int",
    "partial_hourly": "hour_start timestamp_ntz, session_id string, n long, p long, year int, month int, batch_id int",
    "partial_crawler": ("session_id string, event_date date, ip_address string, n long, "
                        "first_seen timestamp_ntz, last_seen timestamp_ntz, batch_id int"),
    "partial_arrivals": ("arrival_date date, events long, late_events long, max_delay_seconds long, "
                         "redelivered long, batch_id int"),
    "monthly_funnel": "sessions long, purchases long, bounced long, groups long, year int, month int",
    "hourly_purchases": "hour_start timestamp_ntz, events long, purchases long, sessions long, year int, month int",
    "compaction_log": "monitor string, upto long, path string",
}


class EventStream:
    """The event ingestion stream and its monitor tables under one ``root`` folder."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str,
                 scope: AuditScope = DEFAULT_SCOPE, files_per_batch: int | None = None):
        self.spark, self.base_dir, self.root, self.scope = spark, base_dir, root, scope
        self.files_per_batch = files_per_batch
        self.last_batch: int | None = None

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def run(self) -> None:
        """Process every event available now, resuming from the last committed batch."""
        stream = read_feed(self.spark, self.base_dir, "web_events", self.files_per_batch)
        run_batches(stream, self._handle, self.path("_checkpoint"))

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self.last_batch = batch_id
        new = first_arrivals(batch, *EVENT_COLUMNS).withColumn("event_date", F.to_date("created_at"))
        # One pass gives the arrivals to count and the days to look up: a row per pair of days.
        received = (batch.groupBy(F.to_date("ingested_at").alias("arrival_date"), F.to_date("created_at").alias("event_date"))
                    .agg(F.count(F.lit(1)).alias("received")).persist())
        if batch_id > 0:                # the first batch has no earlier ones
            days = values_in(received, F.col("event_date"))
            seen = (read_stored(self.spark, self.path("clean_events"), CLEAN_EVENTS)
                    .where(F.col("event_date").isin(days) & (F.col("batch_id") < batch_id))
                    .select("event_date", "id"))
            new = new.join(seen, ["event_date", "id"], "left_anti")
        new = new.select(*EVENT_COLUMNS, "event_date", F.lit(batch_id).alias("batch_id"))
        # The batch's new rows feed five writes; keep them for the batch (a lost block is
        # recomputed from the replayable batch input).
        new.persist()
        try:
            self._maintain(new, received, batch_id)
            # Written last: new rows were compared with this table, and Spark drops kept rows
            # once a table that they come from is written.
            write_partitions(new, self.path("clean_events"), "event_date", "batch_id")
        finally:
            new.unpersist()
            received.unpersist()

    def _maintain(self, new: DataFrame, received: DataFrame, batch_id: int) -> None:
        """Bring the tables kept from the events up to date with a batch's ``new`` ones.

        ``received`` counts all events of the batch, copies included, by arrival and event day.
        """
        self._write_monitors(new, received, batch_id)
        self._refresh(values_in(new, F.year("created_at") * 12 + F.month("created_at")))

    def _write_monitors(self, new: DataFrame, received: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).alias("batch_id")
        purchase = F.count_if(F.col("event_type") == PURCHASE).alias("p")
        n = F.count(F.lit(1)).alias("n")

        month = (F.year("created_at").alias("year"), F.month("created_at").alias("month"))
        funnel = (new.where(in_window("created_at", self.scope.start, self.scope.end))
                  .groupBy(*month, "session_id").agg(n, purchase))
        write_partitions(funnel.select("*", tag), self.path("partial_funnel"), "year", "month", "batch_id")

        hour = F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour_start")
        hourly = new.groupBy(*month, hour, "session_id").agg(n, purchase)
        write_partitions(hourly.select("*", tag), self.path("partial_hourly"), "year", "month", "batch_id")

        crawler = (new.where(F.col("session_id").isNotNull())
                   .groupBy("session_id", "event_date", "ip_address")
                   .agg(n, F.min("created_at").alias("first_seen"),
                        F.max("created_at").alias("last_seen")))
        write_partitions(crawler.select("*", tag), self.path("partial_crawler"), "batch_id")

        delay = elapsed_seconds("created_at", "ingested_at")
        is_late = F.col("ingested_at") > F.col("created_at") + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")
        arrivals = (new.select(F.to_date("ingested_at").alias("arrival_date"), delay.alias("d"),
                               is_late.alias("late"), F.lit(1).alias("first"),
                               F.lit(-1).alias("copy"))
                    .unionByName(received.select("arrival_date",
                                                 F.lit(None).cast("long").alias("d"),
                                                 F.lit(False).alias("late"),
                                                 F.lit(0).alias("first"), F.col("received").alias("copy"))))
        late = arrivals.groupBy("arrival_date").agg(
            F.sum("first").alias("events"),
            F.count_if("late").alias("late_events"),
            F.max("d").alias("max_delay_seconds"),
            F.sum("copy").alias("redelivered"))
        write_partitions(late.select("*", tag), self.path("partial_arrivals"), "batch_id")

    def _refresh(self, months: list[int]) -> None:
        """Rewrite the rows of the given months (12 x year + month) in the kept tables."""
        touched = (F.col("year") * 12 + F.col("month")).isin(months)

        def sessions(name: str) -> DataFrame:
            return self._fold(self._monitor(name).where(touched), name)

        funnel = sessions("partial_funnel").groupBy("year", "month").agg(
            F.count("session_id").alias("sessions"), F.sum("p").alias("purchases"),
            F.count_if(F.col("n") == 1).alias("bounced"), F.count(F.lit(1)).alias("groups"))
        write_partitions(funnel, self.path("monthly_funnel"), "year", "month")
        hourly = sessions("partial_hourly").groupBy("year", "month", "hour_start").agg(
            F.sum("n").alias("events"), F.sum("p").alias("purchases"), F.count("session_id").alias("sessions"))
        write_partitions(hourly, self.path("hourly_purchases"), "year", "month")

    def _stored(self, name: str) -> DataFrame:
        return read_stored(self.spark, self.path(name), STORED[name])

    # Compaction of the monitor partials.

    def _fold(self, rows: DataFrame, name: str) -> DataFrame:
        keys, folds = MONITORS[name]
        return rows.groupBy(*keys).agg(*[fn(c).alias(c) for c, fn in folds.items()])

    def _snapshot(self, name: str) -> tuple[int, str] | None:
        """The latest recorded snapshot of a monitor: (last batch folded, folder)."""
        row = (self._stored("compaction_log").where(F.col("monitor") == name)
               .agg(F.max_by(F.struct("upto", "path"), "upto").alias("s")).first())
        return None if row is None or row.s is None else (row.s.upto, row.s.path)

    def _monitor(self, name: str) -> DataFrame:
        """A monitor's rows: its latest snapshot and the partials of later batches."""
        keys, folds = MONITORS[name]
        cols = [*keys, *folds]
        partial = self._stored(name)
        snapshot = self._snapshot(name)
        if snapshot is None:
            return partial.select(*cols)
        upto, folder = snapshot
        return (self.spark.read.parquet(folder).select(*cols)
                .unionByName(partial.where(F.col("batch_id") > upto).select(*cols)))

    def compact(self, upto: int | None = None) -> int | None:
        """Fold each monitor's partials of batches up to ``upto`` into a new snapshot.

        ``upto`` defaults to the last batch this job finished; pass it explicitly when
        compacting from another process, and only for batches the stream has committed.
        Returns the batch folded up to, or ``None`` when there is nothing to fold.
        """
        upto = self.last_batch if upto is None else upto
        if upto is None:
            return None
        entries = []
        for name in MONITORS:
            snapshot = self._snapshot(name)
            if snapshot is not None and snapshot[0] >= upto:
                continue
            partial = self._stored(name)
            keys, folds = MONITORS[name]
            cols = [*keys, *folds]
            rows = partial.where(F.col("batch_id") <= upto)
            if snapshot is not None:
                rows = (self.spark.read.parquet(snapshot[1]).select(*cols)
                        .unionByName(rows.where(F.col("batch_id") > snapshot[0]).select(*cols)))
            folder = self.path(os.path.join("compacted", name, f"upto-{upto}-{uuid.uuid4().hex}"))
            self._fold(rows.select(*cols), name).write.parquet(folder)
            entries.append((name, upto, folder))
        if entries:
            (self.spark.createDataFrame(entries, "monitor string, upto long, path string")
             .coalesce(1).write.mode("append").parquet(self.path("compaction_log")))
        return upto

    # Final views, read from the tables the stream maintains.

    def clean_events(self) -> DataFrame:
        return read_stored(self.spark, self.path("clean_events"), CLEAN_EVENTS).select(*EVENT_COLUMNS)

    def monthly_funnel(self) -> DataFrame:
        return self._stored("monthly_funnel").select(
            "year", "month", "sessions", "purchases",
            r2(pct("purchases", "sessions")).alias("conversion_rate_pct"),
            r2(pct("bounced", "groups")).alias("bounce_rate_pct"))

    def hourly_purchases(self) -> DataFrame:
        return self._stored("hourly_purchases").select("hour_start", "events", "purchases", "sessions")

    def crawler_sessions(self, min_events: int = 20) -> DataFrame:
        per_ip = self._fold(self._monitor("partial_crawler"), "partial_crawler")
        g = per_ip.groupBy("session_id", "event_date").agg(
            F.sum("n").alias("events"), F.count("ip_address").alias("distinct_ips"),
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
        return g.where(F.col("events") > min_events)

    def late_arrivals(self) -> DataFrame:
        g = self._fold(self._monitor("partial_arrivals"), "partial_arrivals")
        return g.select("arrival_date", "events", "late_events",
                        r2(pct("late_events", "events")).alias("late_pct"),
                        "max_delay_seconds", "redelivered")

    def session_visits(self, gap_minutes: int = 30) -> DataFrame:
        """Visits as if all events were known: derived from the clean table, which holds
        every event, late ones included, so no open visit is lost across a restart."""
        events = self.clean_events().select("session_id", "created_at", "event_type")
        return visits(events, gap_minutes)
