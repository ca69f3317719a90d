"""Tables kept as version folders: a write adds one, and readers use only completed ones.

A version holds Spark's ``_SUCCESS`` marker once all its files are written, so
a run that stops half-way changes nothing for readers. Nothing is overwritten
or deleted.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telesight.sources import files


def new_version(folder: str) -> str:
    """The path of a new version below ``folder``; versions sort by their time."""
    return f"{folder.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def completed_versions(spark: SparkSession, folder: str) -> list[str]:
    """The completed versions below ``folder``, oldest first."""
    found = [path for path in files.children(spark, folder) if posixpath.basename(path).startswith("version=")]
    return [path for path in found if files.exists(spark, f"{path}/_SUCCESS")]


def write_table(df: DataFrame, folder: str) -> str:
    """Write ``df`` as the new current version of the table at ``folder``."""
    version = new_version(folder)
    df.write.mode("errorifexists").parquet(version)
    return version


def read_table_versions(spark: SparkSession, folder: str, schema: T.StructType, every: bool = False) -> DataFrame:
    """The current version of the table at ``folder``, or the rows of ``every`` version; empty if there is none."""
    versions = completed_versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(versions if every else versions[-1:]))
