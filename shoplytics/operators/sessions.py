"""Session statistics per load date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_session_stats(actions: DataFrame) -> DataFrame:
    """Per load date: sessions, actions, sessions with an order or payment, and their share.

    Sessions are counted per load date, so a session crossing midnight counts on
    both days. Each (date, session) pair is combined per task before the
    shuffle, and a hot session costs one row per task.
    """
    buys = F.col("order_category_ids").isNotNull() | F.col("pay_category_ids").isNotNull()
    per_session = (actions.groupBy("date", "session_id")
                   .agg(F.count(F.lit(1)).alias("actions"), F.max(buys.cast("int")).alias("bought")))
    return (per_session.groupBy("date")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("actions").alias("actions"),
                 F.sum("bought").cast("bigint").alias("buying_sessions"))
            .withColumn("buying_share", F.col("buying_sessions").cast("double") / F.col("sessions")))
