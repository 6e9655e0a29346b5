"""Session and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "loglens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
        # Remove reliable checkpoints (PageRank and training rounds) once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below this folder, never to a
    machine-local temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example an HDFS "
            "or object-store folder) before running jobs that stage data"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/loglens/{name}-{uuid.uuid4().hex}"
