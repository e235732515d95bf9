"""Where jobs keep their checkpoints, landing copies and result tables.

Streaming state, source progress and result tables must live on storage every
executor and the driver share, so a lost executor or a restarted driver finds them
again.  The cluster names that folder in `spark.checkpoint.dir`; jobs place their
working folders below it.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, or an error when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "jobs", job, run or uuid.uuid4().hex)
