"""Session settings and the scratch space that jobs write into."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job in the package is written against.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeshore", **conf: str) -> SparkSession:
    """Create or reuse a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``); the cluster names it and
    every executor can reach it. A session without one is refused rather than silently falling back
    to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never used location under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/lakeshore/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def table_path(folder: str, name: str) -> str:
    """Location of the table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")
