"""Relational result tables over JDBC.

Two delivery modes: ``overwrite`` drops and recreates the table from the
DataFrame's schema; ``truncate`` empties the existing table and inserts in
batches, keeping its definition, keys and grants. Neither is atomic: readers
can see an empty or partly written table while the job runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JdbcTarget:
    """Where result tables go. Credentials come from the caller, never from code."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 1000
    write_partitions: int | None = None


def write_jdbc(df: DataFrame, target: JdbcTarget, table: str, mode: str = "truncate") -> None:
    """Write ``df`` to ``table``: ``mode`` is 'truncate' (keep the definition) or 'overwrite'."""
    if mode not in ("truncate", "overwrite"):
        raise ValueError(f"unknown JDBC delivery mode {mode!r}")
    if target.write_partitions:
        # Caps concurrent connections to the database.
        df = df.coalesce(target.write_partitions)
    writer = (df.write.format("jdbc").mode("overwrite")
              .option("url", target.url).option("dbtable", table)
              .option("batchsize", str(target.batch_size))
              .option("truncate", "true" if mode == "truncate" else "false"))
    for key, value in target.properties.items():
        writer = writer.option(key, value)
    writer.save()
