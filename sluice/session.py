"""Session construction and shared scratch space.

Jobs that must cut lineage or stage tables write under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session may fall
back to a fresh temporary folder when that setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files that no result refers to any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Broadcast only what adaptive execution has measured to be small; the
    # planner's static estimates never decide a broadcast.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    # Rows of a few branches are written side by side instead of being sorted by branch first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Streaming state (current rows per key) grows with the data: keep it in
    # RocksDB off the JVM heap, checkpointed as changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, partition_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Settings sized for an input of ``input_bytes`` (e.g. 100 TB on a large cluster).

    Scan splits and shuffle partitions of about ``partition_bytes`` keep
    every task's share well inside executor memory; adaptive execution
    then coalesces small shuffle partitions and splits skewed ones (any
    partition over 4x the median and 1 GB is split).
    """
    shuffle = max(200, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def build_session(master: str | None = None, app_name: str = "sluice",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None, input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is pinned to UTC: every instant in the landing
    and task tables is UTC, and local-calendar logic converts explicitly.
    Pass ``input_bytes`` to size partitions for the data (see
    ``scale_settings``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if input_bytes is not None:
        conf.update(scale_settings(input_bytes))
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    A cluster session without it is a configuration error; a local
    session gets a fresh temporary folder, set once for the session.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="sluice-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
