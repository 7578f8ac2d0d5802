"""Exact duplicates by sorting whole texts.

1. Sampled splitters deal the texts out by range, so equal texts lie in one range.  The
   range key is short (the first characters, a hash of the whole text and a slice number),
   which keeps the samples small however long the texts are.
2. Each range is sorted by whole text, on disk where it doesn't fit into memory, and every
   row is compared in full with its neighbour.  Equal neighbours form a run.
3. The copies of a text are one run, unless they are more than an even share of a task.  Such
   texts are counted first, and the slice number deals them out over many ranges.  Their runs, one
   per slice, are brought together by their digest; only digests and counts move.

Everything is a DataFrame expression; no text passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopaudit.llm.staging import id_and_text, staged


def sorted_runs(plain: DataFrame) -> DataFrame:
    """``(doc_id, slice, new, digest)``: every row with its text's digest; ``new`` is 1 where a run
    of equal texts begins."""
    slices = int(plain.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = plain.select("doc_id", "text", F.substring("text", 1, 16).alias("start"), F.xxhash64("text").alias("hash"))
    share = plain.count() / slices
    frequent = keyed.groupBy("hash").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > share)
    hot = [r["hash"] for r in frequent.collect()]         # fewer than there are slices
    number = F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int")
    keys = ["start", "hash", "slice"] if hot else ["start", "hash"]
    within = Window.partitionBy(*keys).orderBy("text")
    return staged(
        keyed.withColumn("slice", F.when(F.col("hash").isin(hot), number).otherwise(0))
        .repartitionByRange(*keys)
        .withColumn("new", (~F.col("text").eqNullSafe(F.lag("text").over(within))).cast("int"))
        # A neighbour's digest is taken over: only the first text of a run is hashed.
        .withColumn("digest", F.when(F.col("new") == 1, F.sha2("text", 256)))
        .select("doc_id", "slice", "new",
                F.last("digest", ignorenulls=True).over(
                    within.rowsBetween(Window.unboundedPreceding, 0)).alias("digest")),
        "content-runs")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per document.

    Texts are equal when identical; null counts as empty, so null and empty texts form one
    group.  The row with the largest (or ``smallest``) id of a group is kept; rows without an
    id lose to any other.  Rows that repeat both id and text are all marked as kept if theirs
    is the id that stays.  An empty table gives no rows.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    runs = sorted_runs(id_and_text(docs, id_col, text_col))
    parts = runs.groupBy("digest", "slice").agg(best("doc_id").alias("best"),
                                                F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("digest")        # at most one row per slice
    groups = parts.select("digest", "slice", best("best").over(group).alias("keep_id"),
                          F.sum("rows").over(group).alias("group_size"))
    return runs.join(groups, ["digest", "slice"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: str = "largest") -> DataFrame:
    """``docs`` with one row for each text, all columns kept.

    A row is known by its id and its text's digest together, so documents that share an id
    but not a text don't drop each other, and a row that is repeated as a whole stays once.
    """
    def row(doc_id: Column, digest: Column) -> Column:
        return F.concat_ws(" ", doc_id.cast("string"), digest)

    dropped = (duplicate_groups(docs, id_col, text_col, keep).where(~F.col("kept"))
               .select(row(F.col("doc_id"), F.col("text_sha256")).alias("__row")))
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.withColumn("__row", row(F.col(id_col), F.sha2(text, 256))).dropDuplicates(["__row"])
            .join(dropped, "__row", "left_anti").drop("__row").select(docs.columns))
