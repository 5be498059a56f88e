"""Spark session defaults and shared locations.

Jobs take a ``SparkSession`` from the caller; this module only offers the
settings the library is tuned for (AQE with skew-join splitting, UTC session
time zone, Arrow batches for the few pandas steps) and a way to find the
cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # 256 MiB scan splits: ~400k scan tasks per 100 TiB, each well inside a core's memory.
    # AQE cuts skewed shuffle partitions to the advisory size (and merges small ones up to
    # it once spark.sql.adaptive.coalescePartitions.parallelismFirst is false, as a busy
    # cluster should set)
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # streaming state (one entry per appended file) lives in RocksDB, not on the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster set ``shuffle_partitions`` high (a few times the cores; AQE
    coalesces what turns out small) so the largest shuffle's partitions stay near
    the advisory size instead of spilling.
    """
    builder = SparkSession.builder.appName("warchest")
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one below the warehouse.

    Streaming checkpoints and lineage-cutting tables go here, never to a
    machine-local temporary folder: executors may be lost at any time and the
    data must outlive them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        # the warehouse is the one other folder that every executor reaches
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "warchest", f"{purpose}-{uuid.uuid4().hex[:12]}")
