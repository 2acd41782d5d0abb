"""The user and date cohort every batch report starts from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.schemas import ACTION_COLUMNS


@dataclass(frozen=True)
class CohortBounds:
    """Inclusive cohort bounds. A date bound is skipped when None or empty,
    an age bound when it is 0 or less."""

    start_date: str | None = None
    end_date: str | None = None
    start_age: int = 0
    end_age: int = 0


def cohort_actions(actions: DataFrame, users: DataFrame, bounds: CohortBounds) -> DataFrame:
    """Actions of known users within the bounds.

    Dates compare as text on the load date. Each matching user row yields one
    copy of the action, so repeated user rows multiply actions and unknown
    users drop out; a null age never matches an age bound. The 13 action
    columns come back unchanged.
    """
    if bounds.start_date:
        actions = actions.where(F.col("date") >= F.lit(bounds.start_date))
    if bounds.end_date:
        actions = actions.where(F.col("date") <= F.lit(bounds.end_date))
    if bounds.start_age > 0:
        users = users.where(F.col("age") >= F.lit(bounds.start_age))
    if bounds.end_age > 0:
        users = users.where(F.col("age") <= F.lit(bounds.end_age))
    # The planner broadcasts the user side when its measured size allows and
    # otherwise sort-merge joins, splitting a hot user's partition (AQE skew join).
    return actions.join(users.select("user_id"), "user_id", "inner").select(*ACTION_COLUMNS)


def unknown_user_actions(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Per load date: actions, those whose user is missing from ``users``, and their share.

    Users repeated in ``users`` count as known once; nothing is multiplied.
    Actions are counted per (date, user) before the join, so a hot user costs
    one row per date.
    """
    known = users.select("user_id").distinct().withColumn("known", F.lit(True))
    per_user = actions.groupBy("date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_user
            .join(known, "user_id", "left")
            .groupBy("date")
            .agg(F.sum("n").alias("actions"),
                 F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(F.lit(0)))
                 .alias("unknown_user_actions"))
            .withColumn("unknown_share",
                        F.col("unknown_user_actions").cast("double") / F.col("actions")))
