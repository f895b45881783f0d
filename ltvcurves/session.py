"""The shared folder of a session, and tables computed once into it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a
    fresh temporary folder; on a cluster a missing setting is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            sc.setCheckpointDir(base)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = tempfile.mkdtemp(prefix="ltvcurves-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage.

    Uses a reliable checkpoint in the shared folder, so a lost executor does
    not force the upstream scan to run again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
