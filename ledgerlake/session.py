"""Session settings the library relies on, and scratch-location helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC session time (dates and
# load timestamps are compared as UTC), adaptive execution for runtime
# coalescing, skew splitting and broadcast conversion of small join sides.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Sizing for large runs: many initial shuffle partitions that AQE coalesces.

    Scan splits and post-shuffle partitions target about 256 MB, so a task's
    input fits executor memory whatever the data volume; the initial shuffle
    width is a few waves of the cluster's cores.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def configure(builder: SparkSession.Builder, total_cores: int | None = None
              ) -> SparkSession.Builder:
    """Apply the recommended settings; with ``total_cores`` also the sizing for large runs."""
    settings = dict(RECOMMENDED_CONF)
    if total_cores:
        settings.update(cluster_settings(total_cores))
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, scratch tables and state.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder). In local mode, where the local disk is the only storage, an
    unset folder falls back to a fresh temporary folder; on a cluster it
    raises, since scratch data must be on storage every executor reaches.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except (NotImplementedError, AttributeError):
        sc = None  # a remote (Connect) session has no SparkContext
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    master = spark.conf.get("spark.master", "") or (sc.master if sc is not None else "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    root = tempfile.mkdtemp(prefix="ledgerlake-")
    if sc is not None:
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
