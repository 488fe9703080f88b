"""Path and folder listing helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """List a folder's entry names non-recursively. Return an empty set if it does not exist."""
    filesystem, path = hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return set()
    return {status.getPath().getName() for status in filesystem.listStatus(path)}


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a path's fully qualified URI. A relative table location would resolve against its namespace."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()
