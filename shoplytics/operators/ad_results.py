"""What ad clicks lead to: click-through rates, and the orders that follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.actions import clock_seconds, is_click, parse_action_time

DAY_SECONDS = 24 * 60 * 60


def ad_click_through(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Clicks and impressions per area and ad, with their ratio; null where an ad was never shown."""
    clicked = clicks.groupBy("area", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    shown = impressions.groupBy("area", "ad_id").agg(F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"))
    both = clicked.join(shown, ["area", "ad_id"], "full").select(
        "area", "ad_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("clicks", "impressions")])
    return both.withColumn("click_through", F.try_divide("clicks", "impressions"))


def ad_order_attribution(clicks: DataFrame, actions: DataFrame, seconds: int = DAY_SECONDS) -> DataFrame:
    """Credit each order to the ad its user clicked last, at most ``seconds`` before it.

    Returns per ad its clicks, the orders credited to it and their distinct
    buyers. A user's events are ordered in slices of one hour, so a user with a
    large share of all clicks is spread over many tasks. An order takes the last
    click before it in its own hour, or else that of the latest earlier hour.
    """
    orders = (actions.where(~is_click() & F.col("order_category_ids").isNotNull())
              .select(F.col("user_id").cast("string").alias("user_id"),
                      (clock_seconds(parse_action_time("action_time")) * 1000).alias("at"))
              .where("user_id is not null and at is not null"))
    clicked = clicks.select("user_id", F.unix_millis("click_ts").alias("at"), "record_id", "ad_id")
    click = F.when(F.col("record_id").isNotNull(), F.struct("at", "record_id", "ad_id"))
    events = (clicked.unionByName(orders, allowMissingColumns=True)
              .withColumn("hour", F.floor(F.col("at") / 3_600_000)).withColumn("click", click))
    # A click at the time of an order counts, so clicks come first.
    before = (Window.partitionBy("user_id", "hour").orderBy("at", F.asc_nulls_last("record_id"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = events.withColumn("last", F.last("click", ignorenulls=True).over(before)).where("record_id is null")
    hours = (events.groupBy("user_id", "hour").agg(F.max("click").alias("latest")))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("user_id", "hour", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    credited = (placed.join(carried, ["user_id", "hour"])
                .select("user_id", "at", F.coalesce("last", "carried").alias("click"))
                .where(F.col("click.at") >= F.col("at") - seconds * 1000)
                .groupBy(F.col("click.ad_id").alias("ad_id"))
                .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers")))
    return (clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks")).join(credited, "ad_id", "left")
            .select("ad_id", "clicks", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("buyers", F.lit(0)).alias("buyers")))
