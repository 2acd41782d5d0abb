"""Category reports: per-category action counts, top categories and their top sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.actions import action_categories, action_kind

ACTION_KINDS = ("click", "order", "pay")


def rank_order() -> list:
    """Clicks, orders and payments descending, then category id ascending."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"),
            F.asc("category_id")]


def action_category_events(actions: DataFrame) -> DataFrame:
    """One row per category touched by a click, order or payment.

    A click gives its clicked category; an order or payment one row per kept
    id of its list, repeated ids repeated. Searches and other actions give none.
    """
    return (actions
            .select("session_id", "user_id", "date", action_kind().alias("action_kind"),
                    F.explode(action_categories()).alias("category_id")))


def category_action_counts(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Clicks, orders and payments per category (and per ``by`` columns).

    Only categories with at least one action appear. Counting is partial per
    input partition before the shuffle, so a hot category costs one row per task.
    """
    events = actions.select(*by, action_kind().alias("kind"),
                            F.explode(action_categories()).alias("category_id"))
    return (events.groupBy(*by, "category_id")
            .agg(F.count_if(F.col("kind") == "click").alias("click_count"),
                 F.count_if(F.col("kind") == "order").alias("order_count"),
                 F.count_if(F.col("kind") == "pay").alias("pay_count")))


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading categories by clicks, then orders, then payments.

    Ties go to the smaller category id. Columns: rank, category_id and the
    three counts. The global top-n is a per-partition top-n plus a merge.
    """
    counts = category_action_counts(actions)
    leading = counts.orderBy(*rank_order()).limit(n)
    # Numbering the n rows left needs no partitioning.
    ranked = leading.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())))
    return (ranked.select("rank", "category_id", "click_count", "order_count", "pay_count")
            .orderBy("rank"))


def daily_top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading categories of each load date, ranked like ``top_categories``."""
    counts = category_action_counts(actions, by=("date",))
    w = Window.partitionBy("date").orderBy(*rank_order())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("date", "rank", "category_id", "click_count", "order_count", "pay_count"))


def top_sessions_per_category(actions: DataFrame, kinds: tuple[str, ...] = ACTION_KINDS,
                              n_categories: int = 10, n_sessions: int = 10) -> DataFrame:
    """For each top category, the sessions with most actions on it.

    Categories are ranked over all kinds, as in ``top_categories``. Only the
    action kinds in ``kinds`` count toward sessions; an order or payment
    counts once per category however often its list repeats the id. Ties go
    to the smaller session id.
    """
    unknown = set(kinds) - set(ACTION_KINDS)
    if unknown:
        raise ValueError(f"unknown action kinds: {sorted(unknown)}")
    top = top_categories(actions, n_categories).select("category_id")
    touched = (actions
               .select("session_id", action_kind().alias("kind"),
                       F.explode(action_categories(distinct=True)).alias("category_id"))
               .where(F.col("kind").isin(list(kinds))))
    # The top list has at most n_categories rows, so broadcasting it is bounded.
    counts = (touched.join(F.broadcast(top), "category_id", "left_semi")
              .groupBy("category_id", "session_id")
              .agg(F.count(F.lit(1)).alias("action_count")))
    w = Window.partitionBy("category_id").orderBy(F.desc("action_count"), F.asc("session_id"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n_sessions)
            .select("category_id", "rank", "session_id", "action_count"))
