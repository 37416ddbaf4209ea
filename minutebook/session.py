"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  AQE re-plans joins from runtime sizes
# (broadcasts a side only when its measured size is under the threshold) and
# splits skewed shuffle partitions; the session time zone is pinned so that
# zone-less timestamps never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "minutebook",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def share_library(spark: SparkSession) -> None:
    """Let Python workers look for this library where the calling process
    found it, besides their own search path."""
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their stored tables, staging tables and stream checkpoints
    under it, never in a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so its own folder is shared.
        path = tempfile.mkdtemp(prefix="minutebook-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/minutebook/{label}-{uuid.uuid4().hex[:12]}"
