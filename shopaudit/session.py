"""Spark session settings and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import logging
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the audit jobs rely on.  AQE re-plans joins at run time (broadcast only when the
# measured side is under the threshold, split skewed partitions) and coalesces small
# shuffle partitions; timestamps are wall-clock UTC values.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shopaudit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class NoSharedFolder(RuntimeError):
    """A cluster session names no folder that all of its machines share."""


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and materialised tables.

    This is the folder named in ``spark.checkpoint.dir``.  A session on one machine may leave
    it unset and gets a fresh private folder, recorded so that later calls agree.  A cluster
    session must name one: each machine would otherwise write to its own disk.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", sc.master):
            raise NoSharedFolder(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="shopaudit-")
        log.warning("%s is unset; using local folder %s", CHECKPOINT_CONF, root)
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared root for one run of one job."""
    return os.path.join(storage_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
