"""Session settings and the shared checkpoint folder.

``recommended_conf`` lists the settings the jobs are designed for: adaptive
query execution with skew-join handling, UTC session time, and a UI that is off
for batch runs.  ``checkpoint_root`` returns the cluster's shared checkpoint
folder (``spark.checkpoint.dir``); only a local-mode session without one gets a
fresh scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings for development and test sessions: AQE with skew joins, UTC, no UI."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    }


def cluster_conf(executor_cores_total: int) -> dict[str, str]:
    """Settings for a large cluster run of the batch and streaming jobs.

    * Shuffles start at about three partitions per core and adaptive execution
      coalesces them toward 256 MB, so neither tiny nor oversized reducers
      appear as the input grows.
    * Skewed join partitions (a hot segment when a catalogue is too large to
      broadcast) are split by adaptive skew-join handling.
    * Scans read 256 MB splits; streaming state lives in RocksDB, which keeps
      large window state off the JVM heap.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(8, 3 * executor_cores_total)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def local_session(
    app_name: str = "jamwatch",
    cores: str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local-mode session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must exist; a local-mode session without it gets
    a new scratch folder, recorded in the session so later calls reuse it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="jamwatch-ckpt-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
