"""Hadoop file-system probes (existence, completion markers, sub-folders).

These go through the JVM's Hadoop ``FileSystem`` so that the same code works for
local paths, HDFS and object stores.  They read metadata; the one exception,
:func:`remove_staging`, deletes a staging folder its caller created.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def child_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the immediate sub-folders (empty when the folder is missing)."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def glob_files(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """``(qualified path, length, modification millis)`` of files matching a glob.

    For small, bounded listings such as one completion marker per snapshot folder;
    bulk listings go through Spark's file sources instead.
    """
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return [(s.getPath().toString(), int(s.getLen()), int(s.getModificationTime()))
            for s in found if s.isFile()]


def remove_staging(spark: SparkSession, folder: str) -> None:
    """Deletes a staging folder that the calling job created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, folder)
    fs.delete(hpath, True)
