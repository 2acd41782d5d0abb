"""Read the raw tables from a folder of Parquet files, checking their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplytics.schemas import TABLES
from shoplytics.sources.files import is_folder


class SchemaMismatch(ValueError):
    """An input lacks a column, or holds it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has every column of ``expected`` with the same type.

    Only the column names and types are compared, never rows, so the check
    costs nothing beyond reading the file footers. Extra columns are allowed
    and dropped; the result has exactly the expected columns in order.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` and check it against its schema."""
    df = spark.read.parquet(table_path(folder, name))
    return check_schema(df, TABLES[name], name)


def parts_of(table: DataFrame, size: int) -> int:
    """How many parts of about ``size`` stored bytes the files of ``table`` make, at least one."""
    return 1 + int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) // size


def read_catalog_table(spark: SparkSession, name: str, kind: str | None = None) -> DataFrame:
    """Read catalog table ``name`` and check it against the schema of raw table ``kind``
    (by default the table's own name)."""
    kind = kind or name.split(".")[-1]
    return check_schema(spark.table(name), TABLES[kind], name)


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None, files: str | None = None) -> DataFrame:
    """Read table ``name`` as a file stream.

    If ``name.parquet`` in ``folder`` is a folder, its part files are picked up
    as they appear; otherwise the files named ``name.parquet`` or
    ``name-*.parquet`` are. ``files`` gives another file-name pattern
    (``"*.parquet"`` for a folder that holds only this table). The schema is
    fixed, never inferred. Files are taken in the order they appear.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not files and is_folder(spark, table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", files or f"{{{name}.parquet,{name}-*.parquet}}").parquet(folder)


def register_views(spark: SparkSession, folder: str, names=None) -> list[str]:
    """Register the raw tables of ``folder`` as temporary views of the same names.

    For writing reports in SQL next to the DataFrame jobs; every view is
    schema-checked like ``read_table``. Returns the names registered.
    """
    registered = []
    for name in names or TABLES:
        read_table(spark, folder, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered

