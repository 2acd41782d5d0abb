"""Search keyword reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def normalised_keyword(keyword: str = "search_keyword") -> F.Column:
    """A keyword as users mean it: blanks trimmed, lower case; empty becomes null."""
    k = F.lower(F.trim(F.col(keyword)))
    return F.when(k != F.lit(""), k)


def top_search_keywords(actions: DataFrame, n: int = 10) -> DataFrame:
    """Per load date, the ``n`` most searched keywords, ignoring case and padding.

    Ties go to the keyword that sorts first.
    """
    searches = (actions.select("date", normalised_keyword().alias("keyword"))
                .where(F.col("keyword").isNotNull())
                .groupBy("date", "keyword").agg(F.count(F.lit(1)).alias("searches")))
    w = Window.partitionBy("date").orderBy(F.desc("searches"), F.asc("keyword"))
    return (searches.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("date", "rank", "keyword", "searches"))
