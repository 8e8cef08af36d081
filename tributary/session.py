"""Session helpers: the shared folder for job state and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from the session's ``spark.checkpoint.dir``.

    Streaming checkpoints, written tables and load batches go below it. On a cluster
    this must be a shared file system (HDFS, S3, ...), never a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tributary/{job}/{uuid.uuid4().hex}"
