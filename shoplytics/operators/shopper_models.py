"""Models of shoppers: how likely each is to order soon, and segments of similar behaviour."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.actions import action_kind

COUNTS = ("sessions", "clicks", "orders", "pays")


def user_counts(actions: DataFrame) -> DataFrame:
    """Sessions, clicks, orders and pays per user.

    Sessions are counted from one row per user and session, so a busy user's actions
    are added up before they meet.
    """
    kinds = [F.count_if(F.col("kind") == kind).alias(name) for kind, name in (("click", "clicks"), ("order", "orders"), ("pay", "pays"))]
    sessions = (actions.withColumn("kind", action_kind()).groupBy("user_id", "session_id").agg(*kinds))
    return sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"), *[F.sum(c).alias(c) for c in COUNTS[1:]])


def shopper_segments(actions: DataFrame, segments: int = 5, tries: int = 5) -> DataFrame:
    """Divide all users into ``segments`` by the logarithms of their counts, each scaled to the same spread.

    Of several starts the division with the smallest distances to the segments' centres counts.
    """
    users = user_counts(actions)
    logs = [F.log1p(c).alias(f"log_{c}") for c in COUNTS]
    rows = VectorAssembler(inputCols=[f"log_{c}" for c in COUNTS], outputCol="logs").transform(users.select("*", *logs))
    measures = StandardScaler(inputCol="logs", outputCol="measures", withMean=True).fit(rows).transform(rows)
    measures = measures.select("user_id", *COUNTS, "measures").persist()
    try:
        models = [KMeans(k=segments, seed=seed, maxIter=200, tol=1e-6, featuresCol="measures", predictionCol="segment").fit(measures)
                  for seed in range(tries)]
    finally:
        measures.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(measures).select("user_id", (F.col("segment") + 1).alias("segment"), *COUNTS)


def likely_buyers(actions: DataFrame, first_day: str, days: int = 4) -> DataFrame:
    """How likely each user is to order in the ``days`` from ``first_day`` on, learned from the days before.

    The model learns from the users as they were ``days`` before ``first_day``, and
    from who of them ordered since. Users are described by what they did per day so far,
    so a longer past weighs no more.
    """
    before = actions.where(F.col("date") < first_day)
    learn_day = (dt.date.fromisoformat(first_day) - dt.timedelta(days=days)).isoformat()
    ordered = before.where((F.col("date") >= learn_day) & (action_kind() == "order")).select("user_id", F.lit(1.0).alias("label")).distinct()
    known = _described(before.where(F.col("date") < learn_day)).join(ordered, "user_id", "left").fillna(0.0, ["label"])
    if known.select("label").distinct().count() < 2:
        # Nobody ordered or everybody did, so there is nothing to tell users apart by.
        return before.select("user_id").distinct().select("user_id", F.lit(0.5).alias("chance"))
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001).fit(known)
    return model.transform(_described(before)).select("user_id", F.get(vector_to_array("probability"), 1).alias("chance"))


def _described(actions: DataFrame) -> DataFrame:
    """Each user by their counts per week, as ``features``."""
    past = actions.agg(F.count_distinct("date").alias("past"))  # one row
    weekly = [F.log1p(F.col(c) * 7 / F.col("past")).alias(f"weekly_{c}") for c in COUNTS]
    users = user_counts(actions).join(F.broadcast(past)).select("user_id", *weekly)
    return VectorAssembler(inputCols=[f"weekly_{c}" for c in COUNTS], outputCol="features").transform(users)
