"""Where jobs keep the tables and checkpoints they write.

Jobs write under the folder named by the session's checkpoint directory
(`spark.checkpoint.dir`), which on a cluster is a shared file system every
executor sees. Only a local-mode session without one gets a fresh temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting a temporary one only for local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs store their tables there")
    folder = tempfile.mkdtemp(prefix="vitrine-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint directory for one job run's tables."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
