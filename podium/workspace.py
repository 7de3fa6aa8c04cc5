"""Shared working folders for job outputs, checkpoints and lineage cuts.

Jobs that write lake tables, sinks or streaming checkpoints need a folder every
executor can reach. The cluster names one in ``spark.checkpoint.dir``; this
module reads it from the session and hands out a fresh sub-folder per run, so
a run never touches another run's files and nothing has to be deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf_root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf_root:
            spark.sparkContext.setCheckpointDir(conf_root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster folder to share; a fresh
        # temporary folder serves, as in tests.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="podium-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.removeprefix("file:")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of `job` under the shared root."""
    return os.path.join(shared_root(spark), "podium-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the session's shared checkpoint folder and return
    it without its lineage, so lost executors never recompute it."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
