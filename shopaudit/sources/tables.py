"""Validated reads of the raw tables, and the ``Shop`` bundle every report starts from.

Each table is read with its declared schema, after the schema of every one of its files
(taken from the Parquet footer, no data scan) has been checked against it.  A missing column
or a column of another type fails the run instead of silently turning into NULLs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from shopaudit.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A raw file does not match the declared schema of its table."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


# What the files of each checked table were: their number and a hash of paths, times of change
# and sizes.  A table is checked again when one of its files is new or replaced.
_CHECKED: dict[tuple[str, str], tuple] = {}
FILES_PER_TASK = 1_000
FOOTER_READS = 16


def check_files(spark: SparkSession, path: str, declared: StructType) -> None:
    """Check the schema of every file of a table, unless nothing has changed since the last check.

    Executors read the footers in one job and report only files that don't match.  Files in a
    store that only Spark itself can open are read through Spark, from here.
    """
    listed = (spark.read.format("binaryFile").load(path)
              .select("path", "modificationTime", "length"))            # no content is read
    files = len(listed.inputFiles())
    state = tuple(listed.coalesce(1 + files // FILES_PER_TASK)          # a single task needs no shuffle
                  .agg(F.count("*"), F.bit_xor(F.xxhash64(*listed.columns))).first())
    key = (path, declared.json())
    if _CHECKED.get(key) == state:
        return
    expected = {f.name: f.dataType.simpleString() for f in declared.fields}

    # Defined here, so that executors need no copy of this library.
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                try:
                    system, at = pyarrow.fs.FileSystem.from_uri(name)
                    with system.open_input_file(at) as file:
                        fields = pyarrow.parquet.read_schema(file)
                    found = {f.name: from_arrow_type(f.type, prefer_timestamp_ntz=True).simpleString() for f in fields}
                    readable = True
                except (OSError, ValueError, ImportError):
                    found, readable = {}, False
                if not readable or any(found.get(c) != kind for c, kind in expected.items()):
                    yield pa.record_batch([pa.array([name])], names=["path"])

    footers = listed.select("path")
    if files > 1:
        footers = footers.repartition(min(files, 4 * spark.sparkContext.defaultParallelism))
    suspects = footers.mapInArrow(compare, "path string").collect()
    with ThreadPoolExecutor(FOOTER_READS) as pool:
        list(pool.map(lambda f: check_schema(spark.read.parquet(f.path).schema, declared, f.path), suspects))
    _CHECKED[key] = state


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, failing on a mismatch."""
    declared = SCHEMAS[name]
    path = table_path(base_dir, name)
    check_files(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


@dataclass
class Shop:
    """The raw tables of one shop snapshot, read lazily on first use."""

    spark: SparkSession
    base_dir: str

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Shop":
        return cls(spark, base_dir)

    def replacing(self, **tables: DataFrame) -> "Shop":
        """A copy whose named tables (``raw_items``, ``orders``, ...) are the given frames."""
        shop = Shop(self.spark, self.base_dir)
        shop.__dict__.update(tables)
        return shop

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def raw_items(self) -> DataFrame:
        """Order items as delivered, replayed copies included."""
        return self.table("order_items")

    @cached_property
    def raw_events(self) -> DataFrame:
        """Site events as delivered, re-delivered copies included."""
        return self.table("web_events")

    @cached_property
    def raw_app_events(self) -> DataFrame:
        """Events of the mobile app as delivered, re-delivered copies included."""
        return self.table("app_events")

    @cached_property
    def updates(self) -> DataFrame:
        return self.table("order_updates")
