"""What each load of actions adds to the category totals of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.actions import action_categories, action_kind, parse_action_time

LOADED = "day date, category_id bigint, click_count bigint, order_count bigint, pay_count bigint, load string"


def category_counts_of_loads(actions: DataFrame) -> DataFrame:
    """Clicks, orders and pays per load date, day of the action and category; actions without a readable time are left out."""
    events = actions.select(F.col("date").alias("load"), parse_action_time("action_time").cast("date").alias("day"),
                            action_kind().alias("kind"), F.explode(action_categories()).alias("category_id"))
    kinds = [F.count_if(F.col("kind") == kind).alias(f"{kind}_count") for kind in ("click", "order", "pay")]
    return events.where("day is not null").groupBy("day", "category_id", "load").agg(*kinds)


def category_totals(loaded: DataFrame) -> DataFrame:
    """Totals per day and category over all loads, the last load that added to them, and how much came late."""
    kinds = ("click_count", "order_count", "pay_count")
    late = F.when(F.col("load") > F.date_format("day", "yyyy-MM-dd"), sum(F.col(k) for k in kinds)).otherwise(0)
    return (loaded.groupBy("day", "category_id")
            .agg(*[F.sum(k).alias(k) for k in kinds], F.max("load").alias("last_load"), F.sum(late).alias("late_count")))
