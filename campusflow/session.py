"""Session construction and shared scratch locations.

Jobs never write to machine-local temporary folders on a cluster: every
intermediate table, export and streaming checkpoint lives under the shared
folder named by ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a private folder, which is then registered as the
session's checkpoint directory so that ``DataFrame.checkpoint`` works too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Settings for large clusters (hundreds of executors, tens of terabytes).
# Start with many shuffle partitions and let adaptive execution coalesce
# them to the advisory size; split skewed join partitions; keep scan splits
# at 128 MiB so each task's input fits comfortably in executor memory.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app: str = "campusflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Pass ``conf=CLUSTER_CONF`` (plus any overrides) on a large cluster.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a private
    folder is created and registered as the checkpoint directory.  On a
    cluster the setting is required, because a folder on one machine is not
    visible to the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="campusflow-")
        spark.sparkContext.setCheckpointDir(base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run.

    Results returned lazily by a job read from here, so the folder must
    outlive the function call; it is never reused by another run.
    """
    return f"{shared_dir(spark)}/campusflow-runs/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier (views, databases)."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
