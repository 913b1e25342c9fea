"""File-system checks on the driver, through Hadoop's file system API.

They touch only metadata (names and markers), never data, so they work the
same on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def complete_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders starting with ``prefix`` that hold a ``_SUCCESS`` marker."""
    fs, root = _fs_path(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(root):
        child = status.getPath()
        if child.getName().startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            names.append(child.getName())
    return names


def child_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names in a folder that start with ``prefix``; none if there is no such folder."""
    fs, root = _fs_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    return [name for name in names if name.startswith(prefix)]
