"""Where jobs keep what they write: folders under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or set with `setCheckpointDir`)."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        # A single-machine session has no shared folder: its own temporary folder serves.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerlake-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "offerlake jobs write their tables under spark.checkpoint.dir; "
            "set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/offerlake/{job}/{uuid.uuid4().hex}"
