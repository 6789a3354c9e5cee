"""Storage locations: the session's checkpoint folder, tables that cut a plan's lineage, and the
folders jobs write to when the caller names no output location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, from ``spark.checkpoint.dir`` when configured.

    On a cluster the folder must be shared storage named by the configuration. Only a local-mode
    session without any configured folder gets a fresh temporary one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="incomelens-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder to run this job on a cluster")


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage: write ``df`` once as a parquet table under the checkpoint folder, read it back.

    Compared with ``Dataset.checkpoint`` this computes the input once (not once to count and again
    to write), and later reads are columnar, pruned and carry exact size statistics for the
    planner. The folder is the session's checkpoint folder, shared storage on a cluster, so the
    table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/incomelens-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder, which on a cluster is shared storage."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/incomelens-work/{name}-{uuid.uuid4().hex[:12]}"
