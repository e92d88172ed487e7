"""Session helpers: the shared scratch folder for written intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Jobs write their result files and side tables beneath it, never to a
    machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/wordtally/{label}-{uuid.uuid4().hex}"
