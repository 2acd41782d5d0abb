"""The share remark as an aggregate function for users' own SQL statements."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

OTHERS = "其他"  # "other": the share of the remaining values


def _percent(count: int, total: int) -> str:
    """A share in percent with two decimals, rounded half to even."""
    hundredths, rest = divmod(count * 10_000, total)
    hundredths += 2 * rest > total or (2 * rest == total and hundredths % 2)
    return f"{hundredths // 100}.{hundredths % 100:02d}%"


def remark(counts: dict[str, int], leaders: int = 2, others: str = OTHERS) -> str:
    """``'A:50.00%, B:30.00%, 其他:20.00%'``: the commonest values, ties by text, and the rest together."""
    total = sum(counts.values())
    if not total:
        return f"{others}:100.00%"
    first = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:leaders]
    shares = [f"{value}:{_percent(n, total)}" for value, n in first]
    return ", ".join([*shares, f"{others}:{_percent(total - sum(n for _, n in first), total)}"])


def register_share_remark(spark: SparkSession) -> None:
    """Make two aggregate functions callable by name in the SQL statements of a session.

    ``share_remark(value)`` gives the remark over a group's values, nulls skipped; it
    holds a group's values in one task. ``share_remark_of_counts(value, n)`` takes values
    that are counted already, with any number of rows per value, so a group of any size costs
    a row per distinct value. Spark computes Python aggregates apart from its own, so
    a statement that needs both joins two subqueries.
    """
    @F.pandas_udf("string")
    def share_remark(values: pd.Series) -> str:
        return remark(Counter(values.dropna()))

    @F.pandas_udf("string")
    def share_remark_of_counts(values: pd.Series, counts: pd.Series) -> str:
        found = counts.groupby(values).sum()
        return remark({value: int(n) for value, n in found.items() if n})

    spark.udf.register("share_remark", share_remark)
    spark.udf.register("share_remark_of_counts", share_remark_of_counts)
