"""Path listing through the Hadoop file system of the session.

Works for local folders and object stores alike, without reading data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    return [p for p in paths if path_exists(spark, p)]


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if absent)."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs_and_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()
