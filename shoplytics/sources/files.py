"""Looking at files, in any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    context = spark.sparkContext
    location = context._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(context._jsc.hadoopConfiguration()), location


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    files, location = _located(spark, path)
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names of what lies directly in ``folder``."""
    files, location = _located(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(location)]
