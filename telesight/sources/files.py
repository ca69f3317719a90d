"""Files and folders of any store, reached as Spark itself reaches them.

Every path goes through the session's Hadoop file systems. A path without a
scheme therefore names the same place here as in ``spark.read``: the cluster's
default file system, not the disk of the machine that runs the driver.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, the path, and the session's settings for both."""
    settings = spark._jsparkSession.sessionState().newHadoopConf()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(settings), place, settings


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, place, _ = _located(spark, path)
    return fs.exists(place)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of what lies directly in ``folder``, sorted; none if it does not exist."""
    fs, place, _ = _located(spark, folder)
    return sorted(status.getPath().toString() for status in fs.listStatus(place)) if fs.exists(place) else []


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder with all it holds, if it exists. Only for what this run made."""
    fs, place, _ = _located(spark, path)
    fs.delete(place, True)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Put the file ``source`` at ``target``, replacing a previous file in one step.

    From another file system it is copied beside the target first, so readers
    see the old or the new file, never a part of one.
    """
    source_fs, source_place, settings = _located(spark, source)
    target_fs, target_place, _ = _located(spark, target)
    target_fs.mkdirs(target_place.getParent())
    local = target_fs.getUri().getScheme() == "file"
    if source_fs.getUri() != target_fs.getUri():
        hadoop = spark._jvm.org.apache.hadoop.fs
        beside = hadoop.Path(target_place.getParent(), f".{target_place.getName()}.{uuid.uuid4().hex}")
        if local:
            source_fs.copyToLocalFile(False, source_place, beside, True)
        else:
            hadoop.FileUtil.copy(source_fs, source_place, target_fs, beside, False, settings)
        source_place = beside
    if local:
        # Hadoop would also leave a checksum file, which nobody expects beside an exported one.
        os.replace(source_place.toUri().getPath(), target_place.toUri().getPath())
        return
    option = getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark._sc._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target_fs.getUri(), settings)
    context.rename(target_fs.makeQualified(source_place), target_fs.makeQualified(target_place), options)
