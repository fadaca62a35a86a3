"""Session settings the jobs rely on, and the shared workspace folder.

Reading days are UTC days, so every job pins the session time zone to UTC.
Stored tables, models and stream progress live under a workspace folder. On
a cluster that folder must be shared storage, so it comes from the
session's ``spark.checkpoint.dir``; only a local-mode session without that
setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Interpret and render timestamps in UTC, as the feeds deliver them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def workspace_dir(spark: SparkSession) -> str:
    """Root folder for stored tables, models and streaming checkpoints.

    Uses the session's checkpoint directory. A local session without one
    gets a new temporary folder, which is then also registered as the
    checkpoint directory; a cluster session without one is an error,
    because executors cannot share a machine-local folder.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        setting = spark.conf.get("spark.checkpoint.dir", None)
        if setting:
            spark.sparkContext.setCheckpointDir(setting)
            configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a shared folder; the outage jobs keep "
            "their tables, models and stream progress there."
        )
    folder = tempfile.mkdtemp(prefix="countyrisk-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the workspace for one job run."""
    root = workspace_dir(spark)
    token = os.urandom(6).hex()
    return f"{root}/{name}-{token}"
