"""Session settings and shared storage locations.

Every job computes calendar dates in UTC, so sessions run with a UTC session
time zone. Intermediate tables and checkpoints go under the folder the cluster
names in ``spark.checkpoint.dir``; only when that setting is absent (a local
run or a test) do we create one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet timestamps as INT64 micros keep min/max statistics usable for skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (UTC dates, adaptive execution)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Where none is set, a local session gets a temporary folder; on a cluster that is an
    error, as executors would not see each other's files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="tradelake-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Path of a new, uniquely named folder for one run's intermediate tables; the first write creates it."""
    root = checkpoint_root(spark)
    return f"{root}/tradelake-work/{label}-{uuid.uuid4().hex[:12]}"
