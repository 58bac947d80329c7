"""Spark session helpers and the shared work area for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the operators rely on: zone-less timestamps under UTC, adaptive
#: execution (partition coalescing and skew-join splitting) and Arrow transfer.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict:
    """Partition settings for an input of ``input_bytes``.

    The initial shuffle partition count gives about ``partition_bytes`` of
    input per task (adaptive execution then coalesces small partitions and
    splits skewed ones toward the same size); scans cut files into splits of
    the same size.
    """
    parts = max(1, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "gridpulse", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Job outputs that must survive executor loss go below it.  The setting is
    read from the session; it is an error when the session has none.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/gridpulse-{label}-{uuid.uuid4().hex[:12]}"
