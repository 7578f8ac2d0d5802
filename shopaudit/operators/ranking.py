"""Ranking and run-length operators over aggregated frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopaudit.session import scratch_path


def longest_runs(df: DataFrame, key: str, t: str, ok: str) -> DataFrame:
    """Longest run of consecutive integer ``t`` values where ``ok`` holds, per ``key``.

    Rows are one per ``(key, t)``.  Consecutive qualifying rows share ``t - row_number``
    (the gaps-and-islands rule); a missing ``t`` or a failing row ends a run.  Returns one
    row per key with ``run_length`` (0 when no row qualifies), ``run_start`` and
    ``run_end``; ties go to the earliest run.  ``key`` may be NULL and is its own group.
    """
    rank = F.row_number().over(Window.partitionBy(key, ok).orderBy(t))
    island = F.when(F.col(ok), F.col(t) - rank)
    df = df.select(key, t, F.col(ok).alias("_ok"), island.alias("_island"))
    runs = (df.groupBy(key, "_island")
            .agg(F.max("_ok").alias("_ok"), F.count(F.lit(1)).alias("len"),
                 F.min(t).alias("s"), F.max(t).alias("e")))
    qualifying_len = F.when(F.col("_ok"), F.col("len"))
    best = F.max_by(F.struct("len", "s", "e"),
                    F.when(F.col("_ok"), F.struct(F.col("len"), -F.col("s"))))
    g = runs.groupBy(key).agg(best.alias("best"), F.max(qualifying_len).alias("_any"))
    return g.select(key, F.coalesce(F.col("best.len"), F.lit(0)).cast("long").alias("run_length"),
                    F.col("best.s").alias("run_start"), F.col("best.e").alias("run_end"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (which must end in a unique key).

    Spark plans the row-number filter as a per-partition group limit, so each task keeps at
    most ``k`` rows per group before the final ranking.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def numbered_within(df: DataFrame, key: str, ts: str, tie: str, out: str) -> DataFrame:
    """Number each key's rows 1, 2, ... by ``(ts, tie)`` without one task sorting them all.

    Rows are first counted per (key, day); a running sum over those day counts - at most
    one row per day for each key - gives how many rows precede each day, and a row number
    within (key, day) finishes the count.  A key holding a large share of all rows is thus
    sorted one day at a time.  NULL keys are numbered as one key; NULL ``ts`` sorts first.
    """
    day = F.to_date(ts)
    rows = df.withColumn("_day", day)
    per_day = rows.groupBy(F.col(key).alias("_k"), "_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_k").orderBy(F.col("_day").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    per_day = per_day.select("_k", F.col("_day").alias("_d"),
                             F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, "_day").orderBy(F.col(ts).asc_nulls_first(), F.col(tie))
    rows = rows.withColumn("_within", F.row_number().over(within))
    joined = rows.join(per_day, F.col(key).eqNullSafe(F.col("_k"))
                       & F.col("_day").eqNullSafe(F.col("_d")))
    return joined.select(*df.columns, (F.col("_before") + F.col("_within")).alias(out))


def numbered(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` (which must end in a unique key) without one task
    sorting them all.

    The rows are written in sorted ranges.  A row's id then holds its range and its place there,
    and the sizes of the ranges before, one row each, complete the number.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "numbered")
    place = F.monotonically_increasing_id()         # the range in the upper bits, the place in the lower 33
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return rows.join(F.broadcast(sizes), "_range").select(*df.columns, number.alias(out))


def sort_small(df: DataFrame, *order) -> DataFrame:
    """Sort a result whose size is bounded by months x segments, in one partition.

    A global ``orderBy`` first samples its input to find range boundaries (an extra job)
    and then shuffles; a result of a few hundred rows is cheaper to sort in place.  Use it
    only for such bounded results, since one task holds the whole output.
    """
    return df.coalesce(1).sortWithinPartitions(*order)
