"""Catalog tables: replace a table whole, append to one, read it back.

Tables are Parquet files at ``<root>/<name>`` registered in the session's
catalog; ``root`` defaults to the session's warehouse folder (with the usual
``<database>.db`` level outside the default database). Giving the location
explicitly means a table can be replaced again from a new session even when
the catalog forgot it, as an in-memory catalog does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplytics.sources.files import is_folder


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Where table ``name`` of the current database keeps its files."""
    if root is None:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        database = spark.catalog.currentDatabase()
        if database != "default":
            root = f"{root}/{database}.db"
    return f"{root.rstrip('/')}/{name}"


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                  root: str | None = None, bucket_by: str | None = None, buckets: int = 0) -> DataFrame:
    """Drop and rewrite table ``name`` with ``df``; returns the table as now stored.

    With ``bucket_by``, rows with the same value of that column are stored together
    in one of ``buckets`` files, and reports by that column need not shuffle them.

    The table is replaced whole, whatever the session's partition overwrite
    mode, so a rerun on the same input leaves the same table.
    """
    spark = df.sparkSession
    if bucket_by:
        df = df.repartition(buckets, bucket_by)
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
              .option("path", table_location(spark, name, root)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(name)
    return spark.table(name)


def stored_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """Table ``name`` as stored, also if only its files are left and the catalog forgot it; None if there is none."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    location = table_location(spark, name, root)
    return spark.read.parquet(location) if is_folder(spark, location) else None


def append_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Append ``df`` to table ``name``, creating it if needed; returns the table."""
    spark = df.sparkSession
    df.write.mode("append").option("path", table_location(spark, name, root)).saveAsTable(name)
    return spark.table(name)
