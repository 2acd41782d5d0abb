"""Where the results of streaming queries live: in a query's own state, and in files that it appends to.

Running counts are kept by Spark in the query's state store, under its
checkpoint. ``state_rows`` reads them there as a table, as of the last committed
micro-batch, so nothing else has to be written, and neither a restart nor a
replayed micro-batch can count anything twice. What is final is appended to a
folder of Parquet files, whose log names the files of committed micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplytics.sources.files import is_folder, names_in


@dataclass(frozen=True)
class StreamFolders:
    """Where streaming queries keep their checkpoints and append their results, one folder each by name."""

    checkpoint: str
    output: str

    def state(self, name: str) -> str:
        return f"{self.checkpoint.rstrip('/')}/{name}"

    def out(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"


def start_counting(counts: DataFrame, folders: StreamFolders, name: str, trigger: dict, mode: str = "update") -> StreamingQuery:
    """Keep an aggregation running whose result is read from its state with ``state_rows``."""
    return (counts.writeStream.outputMode(mode).format("noop")
            .option("checkpointLocation", folders.state(name)).trigger(**trigger).start())


def start_appending(rows: DataFrame, folders: StreamFolders, name: str, trigger: dict) -> StreamingQuery:
    """Append rows to ``name`` as they become final, each once; read them with ``appended_rows``."""
    return (rows.writeStream.outputMode("append").format("parquet").option("path", folders.out(name))
            .option("checkpointLocation", folders.state(name)).trigger(**trigger).start())


def committed_batches(spark: SparkSession, folders: StreamFolders, name: str) -> list[int]:
    """The latest micro-batches that query ``name`` has finished; Spark keeps the names of about a hundred."""
    commits = f"{folders.state(name)}/commits"
    return [int(n) for n in names_in(spark, commits) if n.isdigit()] if is_folder(spark, commits) else []


def state_rows(spark: SparkSession, folders: StreamFolders, name: str, schema: str | T.StructType,
               columns: dict[str, str], variable: str | None = None) -> DataFrame:
    """The state of query ``name`` after its last committed micro-batch.

    ``columns`` gives an SQL expression over the state's ``key`` and ``value``
    for each column of ``schema``. ``variable`` names one of several state
    variables. Before the first micro-batch the result is empty.
    """
    if not committed_batches(spark, folders, name):
        return spark.createDataFrame([], schema)
    reader = spark.read.format("statestore")
    if variable:
        reader = reader.option("stateVarName", variable)
    return reader.load(folders.state(name)).selectExpr(*[f"{expression} AS `{column}`" for column, expression in columns.items()])


def appended_rows(spark: SparkSession, folders: StreamFolders, name: str, schema: str | T.StructType) -> DataFrame:
    """What query ``name`` has appended so far."""
    if not is_folder(spark, f"{folders.out(name)}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folders.out(name))
