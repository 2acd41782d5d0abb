"""Runnable jobs: each reads a folder of raw tables and returns its result.

Every job takes ``(spark, folder)`` where ``folder`` holds the raw tables as
``<name>.parquet``. Jobs with a checkable answer ship a DuckDB statement of
that answer beside them (``*.sql``), used by the tests as a second opinion.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The DuckDB statement of what job ``name`` returns, over views named like the tables."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
