"""Products in demand over any span of days, from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products that a summary tells apart. Estimates are off by at most 3.5 / 16,384 of all clicks, about 0.02 %.
TRACKED = 12_000


def daily_product_summaries(actions: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """One frequent-items sketch of the clicked products per load date; its size doesn't grow with the clicks."""
    clicks = actions.where("click_product_id >= 0").select(F.col("date").try_cast("date").alias("day"), "date", "click_product_id")
    clicks = clicks.where(F.col("day").isNotNull() & (F.date_format("day", "yyyy-MM-dd") == F.col("date")))
    return clicks.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(click_product_id, {tracked})").alias("summary"))


def trending_products(summaries: DataFrame, days: int = 7, n: int = 20, tracked: int = TRACKED) -> DataFrame:
    """For each day, the ``n`` products clicked most in the ``days`` up to it, by merging that many summaries."""
    last = summaries.select(F.col("day").alias("last"))
    spans = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("last"), "summary").join(last, "last", "left_semi")
    merged = spans.groupBy("last").agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"))
    found = merged.select(F.col("last").alias("day"), F.explode(F.expr(f"approx_top_k_estimate(summary, {tracked})")).alias("found"))
    best = Window.partitionBy("day").orderBy(F.desc("clicks_estimate"), "product_id")
    return (found.select("day", F.col("found.item").alias("product_id"), F.col("found.count").alias("clicks_estimate"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("day", "rank", "product_id", "clicks_estimate"))
