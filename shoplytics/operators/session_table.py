"""Sessions as rows of their own: times, pages and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.actions import action_kind, parse_action_time


def session_table(actions: DataFrame) -> DataFrame:
    """One row per session, also if it passes midnight or was loaded in parts.

    Times are wall-clock times without a zone. Unreadable ones are ignored; a session
    without any has neither times nor an entry and exit page. Of several pages at the
    first second the lowest is the entry, of those at the last one the highest the exit.
    """
    at = parse_action_time("action_time")
    timed = F.when(F.col("at").isNotNull(), F.struct("at", "page_id"))
    kinds = [F.count_if(F.col("kind") == kind).alias(name)
             for kind, name in (("search", "searches"), ("click", "clicks"), ("order", "orders"), ("pay", "pays"))]
    sessions = (actions.select("session_id", "user_id", "page_id", at.alias("at"), action_kind(with_search=True).alias("kind"))
                .groupBy("session_id")
                .agg(F.min("user_id").alias("user_id"), F.min(timed).alias("first"), F.max(timed).alias("last"),
                     F.count(F.lit(1)).alias("actions"), *kinds))
    return sessions.select("session_id", "user_id", F.col("first.at").alias("started_at"), F.col("last.at").alias("ended_at"),
                           F.col("first.page_id").alias("entry_page"), F.col("last.page_id").alias("exit_page"),
                           "actions", "searches", "clicks", "orders", "pays")
