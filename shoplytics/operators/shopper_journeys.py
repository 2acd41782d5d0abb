"""How shoppers move through the shop: session lengths, buying funnels, return visits and products seen together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.actions import action_categories, action_kind, clock_seconds, parse_action_time
from shoplytics.operators.categories import top_categories


def session_lengths(actions: DataFrame) -> DataFrame:
    """Per load date, how many actions and minutes the sessions that began on it have.

    A session counts once, under its earliest date. Percentiles are values that
    occur; sessions without a readable time have no minutes.
    """
    seconds = clock_seconds(parse_action_time("action_time"))
    sessions = (actions.groupBy("session_id")
                .agg(F.min("date").alias("date"), F.count(F.lit(1)).alias("actions"),
                     ((F.max(seconds) - F.min(seconds)) / 60).alias("minutes")))

    def spread(name: str, kind: str) -> list:
        shares = [(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY {name})", f"p{p}") for p in (50, 90, 99)]
        return [F.expr(e).cast(kind).alias(f"{name}_{label}") for e, label in (*shares, (f"max({name})", "max"))]

    return sessions.groupBy("date").agg(F.count(F.lit(1)).alias("sessions"), *spread("actions", "bigint"), *spread("minutes", "double"))


def category_funnel(actions: DataFrame, n: int = 10) -> DataFrame:
    """Per leading category, the sessions that clicked on it, then ordered from it, then paid for it."""
    # At most n rows, so broadcasting them is bounded.
    leading = F.broadcast(top_categories(actions, n).select("rank", "category_id"))
    events = (actions.select("session_id", parse_action_time("action_time").alias("ts"), action_kind().alias("kind"),
                             F.explode(action_categories(distinct=True)).alias("category_id"))
              .where(F.col("ts").isNotNull()).join(leading, "category_id"))
    key = ["rank", "category_id", "session_id"]
    # When each session first took a step, at or after the one before; all steps share one shuffle.
    before = None
    for kind, step in (("click", "clicked"), ("order", "ordered"), ("pay", "paid")):
        counts_here = F.col("kind") == kind
        if before:
            counts_here &= F.col("ts") >= F.col(before)
        events = events.withColumn(step, F.min(F.when(counts_here, F.col("ts"))).over(Window.partitionBy(*key)))
        before = step
    steps = (events.groupBy(*key).agg(*[F.min(s).alias(s) for s in ("clicked", "ordered", "paid")])
             .groupBy("rank").agg(*[F.count(s).alias(f"{s}_sessions") for s in ("clicked", "ordered", "paid")]))
    counts = [F.coalesce(f"{s}_sessions", F.lit(0)).alias(f"{s}_sessions") for s in ("clicked", "ordered", "paid")]
    return leading.join(steps, "rank", "left").select("rank", "category_id", *counts)


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active one, two or more days later."""
    days = (actions.select("user_id", parse_action_time("action_time").cast("date").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    # A user has one row per calendar day here, so the window stays small.
    seen = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    active = (seen.groupBy("first_day", F.datediff("day", "first_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return (active.withColumn("cohort_users", cohort)
            .select("first_day", "days_later", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def related_products(actions: DataFrame, n: int = 10) -> DataFrame:
    """For each product, the ``n`` products whose clicking sessions overlap most with its own.

    Pairs grow with the products of a session, not with its clicks: repeated
    clicks are dropped before products meet.
    """
    seen = (actions.where(F.col("click_product_id") >= 0)
            .select("session_id", F.col("click_product_id").alias("product_id")).distinct())
    sessions = seen.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    # Pairs are many more than clicks, so they carry these counts and are shuffled only once.
    seen = seen.join(sessions, "product_id")
    other = seen.select("session_id", F.col("product_id").alias("related_product_id"), F.col("sessions").alias("others"))
    shared = (seen.join(other, "session_id").where(F.col("product_id") < F.col("related_product_id"))
              .groupBy("product_id", "related_product_id", "sessions", "others").agg(F.count(F.lit(1)).alias("shared_sessions"))
              .withColumn("similarity", F.col("shared_sessions") / (F.col("sessions") + F.col("others") - F.col("shared_sessions"))))
    both = shared.select("product_id", "related_product_id", "shared_sessions", "similarity").unionByName(
        shared.select(F.col("related_product_id").alias("product_id"), F.col("product_id").alias("related_product_id"),
                      "shared_sessions", "similarity"))
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("shared_sessions"), "related_product_id")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("product_id", "rank", "related_product_id", "shared_sessions", "similarity"))
