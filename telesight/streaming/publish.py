"""Versioned results of a streaming query, one folder per micro-batch.

A ranking over running totals has to be recomputed from all totals, so each
micro-batch writes its full result to ``<root>/epoch=<n>/attempt=<id>``.
Nothing is overwritten or deleted: a retried micro-batch writes a new
attempt, and readers take the newest epoch with a completed attempt (one
holding Spark's ``_SUCCESS`` marker).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telesight.sources import files


def publish_epoch(df: DataFrame, root: str, epoch_id: int) -> str:
    """Write one micro-batch's result under its epoch; returns the folder written."""
    target = f"{root.rstrip('/')}/epoch={epoch_id:012d}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return target


def completed_epoch_folders(spark: SparkSession, root: str) -> list[str]:
    """One completed attempt folder per published epoch under ``root``, oldest first."""
    folders = []
    for epoch in files.children(spark, root):
        if re.search(r"/epoch=\d+$", epoch):
            attempts = (path for path in files.children(spark, epoch) if files.exists(spark, f"{path}/_SUCCESS"))
            folders += [path for path in attempts][:1]
    return folders


def latest_epoch_folder(spark: SparkSession, root: str) -> str | None:
    """The newest completed attempt under ``root``, or None before the first batch."""
    folders = completed_epoch_folders(spark, root)
    return folders[-1] if folders else None


def read_latest(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """The newest published result, or an empty table of ``schema`` if none yet."""
    folder = latest_epoch_folder(spark, root)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
