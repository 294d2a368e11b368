"""Where jobs keep the tables and stream checkpoints they write.

Jobs write under the folder the cluster names in `spark.checkpoint.dir` (a shared file
system on a cluster). Only in local mode, where no folder is set, does a job make its own
scratch folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local scratch folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millwatch-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for the job's tables and checkpoints")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the work root."""
    return f"{work_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
