"""Session settings and the shared work folder.

Jobs that must write (raw and usage zones, stored dimensions, stream
checkpoints) need a folder every executor can reach. On a cluster that is the
folder named by ``spark.checkpoint.dir``; this module reads it from the session
and only makes a private one when the session runs in local mode and none is
set."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC day boundaries, adaptive execution for
# skewed keys and partition coalescing, dynamic partition overwrite so a job
# replaces only the days it wrote.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lakelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets a private folder, registered as its checkpoint dir;
    a cluster session without it is an error, since a machine-local folder is
    not visible to other executors."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="lakelens-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root, for one run of one job."""
    return f"{shared_root(spark)}/lakelens-{purpose}-{uuid.uuid4().hex[:12]}"
