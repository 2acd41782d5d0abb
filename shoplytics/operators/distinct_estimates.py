"""Distinct counts per group that stay cheap on large logs.

Each group's count comes from a theta sketch (Apache DataSketches), merged
across tasks without shuffling the values. A sketch keeps the hash of every
value until it is full, so groups up to its size are counted exactly; larger
ones have a relative standard error of about ``1 / sqrt(size)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashes a sketch can keep, as a power of two: 16,384, an error of 0.8 %.
SKETCH_LG_SIZE = 14


def distinct_estimate(df: DataFrame, keys: Sequence[str], value: str, name: str,
                      lg_size: int = SKETCH_LG_SIZE) -> DataFrame:
    """Per ``keys`` group, the number of distinct non-null ``value``s as a double, in one scan."""
    # A sketch skips empty text, so every value gets a mark in front.
    marked = F.concat(F.lit("="), F.col(value).cast("string"))
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(marked, lg_size)).cast("double").alias(name)))
