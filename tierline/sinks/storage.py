"""Folders of a table on any storage that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), there


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``, in order; none if it does not exist."""
    files, there = _at(spark, path)
    if not files.exists(there):
        return []
    return sorted(entry.getPath().getName() for entry in files.listStatus(there) if entry.isDirectory())


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    files, there = _at(spark, path)
    return files.getContentSummary(there).getLength()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist, its parent must."""
    files, there = _at(spark, source)
    _, new = _at(spark, target)
    if files.exists(new) or not files.rename(there, new):
        raise FileExistsError(f"cannot move {source} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    files, there = _at(spark, path)
    files.delete(there, True)
