"""Session helpers: recommended configuration and the shared work folder."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job in this package relies on.  The session time zone is
# UTC so that timestamps print and truncate the same on every host; AQE
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Long texts travel to Python in batches of bounded size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "67108864",
}


# Additional settings for runs over terabytes on a cluster.  The initial
# shuffle width is generous and adaptive execution coalesces it to
# ~256 MB partitions; a partition more than five times the median and over
# 512 MB counts as skewed and is split in joins; scans read 256 MB splits.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(app_name: str = "salesweek", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings.

    ``cluster`` adds :data:`CLUSTER_CONF`, the settings for terabyte-scale runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if cluster:
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write below this folder, so
    that the files outlive any one executor.  When the session names no
    such folder, a local one gets a fresh one, registered as the
    checkpoint folder; on a cluster, whose executors could not see it,
    this raises ``ValueError``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="salesweek-")
        log.warning("spark.checkpoint.dir is unset; using %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path below the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"
