"""Session settings and the shared working folder.

Jobs that cut lineage, keep model stores or stream checkpoints write under the folder named by
``spark.checkpoint.dir``. On a cluster this must be a shared file system (HDFS, S3, ...). When the
setting is missing on a local session, a fresh folder under the system temporary folder is made
once and registered; a non-local session without the setting is an error, because a
machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "rill", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
    root = tempfile.mkdtemp(prefix="rill-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path under the shared root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

