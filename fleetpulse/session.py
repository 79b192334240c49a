"""Session settings and the shared scratch location.

Jobs that write intermediate tables put them below the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), which every executor can reach. Machine-local temporary folders are
never used: on a cluster they are not shared and vanish with the executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Shuffle partitions are left to AQE to coalesce; size
# ``spark.sql.shuffle.partitions`` to the cluster (about 2-3 per core) so that partitions stay
# well under executor memory at full scale.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    # Scan splits and post-shuffle partitions of about 256 MB keep tasks in the seconds-to-a-minute
    # range at full scale without crowding executor memory.
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    # Streaming state (one row per vehicle-day or vehicle-month) lives on local disk in RocksDB,
    # not on the JVM heap, and is snapshotted to the checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session.

    In local mode, where driver and executors share one machine, an unset directory is replaced
    by a fresh temporary folder; on a cluster it must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpulse-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def shared_scratch(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the shared checkpoint directory, unique to this call."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
