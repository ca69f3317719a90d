"""Shared working space for intermediate files.

Intermediate output (staged CSV parts, landed tables, stream checkpoints)
goes under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. Only a local-mode session without that setting
gets a private temporary folder, which is then registered as its checkpoint
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from telesight.sources import files


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="telesight-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as Parquet in the shared checkpoint folder.

    Later jobs read the files, so a lost executor costs no recomputation. The
    files stay until the checkpoint folder is cleaned, because the returned
    table is read lazily.
    """
    path = new_scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run created with ``new_scratch_dir``."""
    files.remove(spark, path)
