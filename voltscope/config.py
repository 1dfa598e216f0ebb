"""Session settings and shared work folders.

Jobs that write (archives, streaming checkpoints, state tables) need a folder
every executor can reach.  They take it from ``spark.checkpoint.dir`` (or the
SparkContext checkpoint directory) so that a cluster deployment points them at
shared storage, else from the warehouse directory; nothing falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on.  UTC makes bucket folders and
# epoch conversions independent of the machine; duplicate JSON keys resolve to
# the last occurrence, as the payload format requires.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# How much a task handles, where the session leaves it open.  A shuffle starts with many
# partitions, which Spark joins up to this size, so tasks grow in number and not in memory;
# a busy meter's share of a join is split.  What a task reads is bounded too, as it holds that
# much in memory while dealing it out to many partitions.  Cached results are joined likewise: each of their
# partitions is a task, and a file per folder, in every later write.
TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on (idempotent)."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in TASK_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).

    Where neither is set, a ``_voltscope`` folder in the session's warehouse
    directory is used: the table location a deployment already points at
    shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = f"{warehouse.rstrip('/')}/_voltscope"
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/voltscope/{job}/{uuid.uuid4().hex}"
