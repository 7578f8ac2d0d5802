"""Shared plumbing of the streaming jobs.

Every job reads a raw feed as a Structured Streaming file source with the table's declared
schema, and handles each micro-batch in ``foreachBatch`` with ordinary DataFrame code.
Exactly-once output comes from two rules:

* the stream's checkpoint records which files each batch id covered, so after a stop the
  same batch id is replayed with the same input, and
* every write a batch makes goes to partitions keyed by its batch id (or recomputed from
  durable tables) with dynamic partition overwrite, so a replayed batch replaces its own
  earlier output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopaudit.sources.schemas import SCHEMAS


def feed_path(base_dir: str, name: str) -> str:
    """The stream source path of a raw table: its file, or the folder of its files."""
    return os.path.join(base_dir, f"{name}.parquet*")


def read_feed(spark: SparkSession, base_dir: str, name: str,
              files_per_batch: int | None = None, schema: StructType | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_path(base_dir, name))


def run_batches(stream: DataFrame, handler, checkpoint: str, until_caught_up: bool = True,
                name: str | None = None):
    """Run ``handler(batch_df, batch_id)`` for each micro-batch.

    With ``until_caught_up`` the query processes everything available and stops (the
    ``availableNow`` trigger); otherwise it keeps running and the query is returned.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def write_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace exactly the partitions present in ``df``; others are left alone.

    Rows are gathered by partition, so an ordinary partition becomes one file.  The
    rebalancing splits a partition that is too large for one task, such as a whole batch.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path))


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table that the stream keeps; no rows before its first write or while it is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def values_in(df: DataFrame, value: Column) -> list:
    """The distinct values of a partition key in a batch: days or buckets, so a short list.

    Stored tables are filtered by them as literals, which prunes the partitions that a batch
    reads; Spark doesn't derive that from an anti join.
    """
    return [r[0] for r in df.select(value.alias("value")).distinct().collect()]
