"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links(a, b)``, as ``(node, component)``.

    Every round hangs the neighbours of each node onto the smallest of them,
    first those larger than the node, then those smaller, until only stars are
    left. Rounds grow with the logarithm of the longest path. Each round is
    written out; links never reach the driver. Self-links are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        rest = larger.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = written(least.select("a", F.col("root").alias("b")).unionByName(rest).distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
