"""Ad-click analytics on parsed clicks: fraud counters and blacklist, totals,
top ads per area, minute series and the last-hour view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.ads import DECIMAL_INTEGER, click_minute
from shoplytics.operators.ad_clicks import parse_ad_clicks
from shoplytics.functions.formatting import json_pairs
from shoplytics.functions.timeparts import instant_hour_minute
from shoplytics.schemas import AD_CLICK_COLUMNS

DEFAULT_THRESHOLD = 100
USER_AD_DAY_HASH = "day:userID:adsId"
TOTALS_HASH = "day:area:city:ads"
TOP_ADS_HASH_PREFIX = "area:ads:top3:"
LAST_HOUR_HASH = "last_hour_ads_click"


def _day_text(day: str = "day") -> Column:
    return F.date_format(F.col(day), "yyyy-MM-dd")


def user_ad_day_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, user, ad), the counters behind fraud detection."""
    return clicks.groupBy("day", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def user_ad_day_entries(counts: DataFrame, hash_key: str = USER_AD_DAY_HASH) -> DataFrame:
    """Fraud counters as key-value entries: field ``day:user:ad``, absolute count as text."""
    return counts.select(F.lit(hash_key).alias("hash_key"),
                         F.concat_ws(":", _day_text(), F.col("user_id"), F.col("ad_id")).alias("field"),
                         F.col("clicks").cast("string").alias("value"))


def blacklist_detect(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with more than ``threshold`` clicks on one ad in one day.

    One row per such user: the first such day and the largest such count.
    """
    return (user_ad_day_counts(clicks).where(F.col("clicks") > threshold)
            .groupBy("user_id")
            .agg(F.min("day").alias("first_day"), F.max("clicks").alias("max_clicks")))


def blacklist_filter(clicks: DataFrame, banned: DataFrame) -> DataFrame:
    """Clicks whose user id matches no banned id exactly (no trimming or case folding)."""
    banned_ids = banned.select("user_id").where(F.col("user_id").isNotNull())
    return clicks.join(banned_ids, "user_id", "left_anti").select(*AD_CLICK_COLUMNS)


def offending_ban_times(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per user, the earliest time one of their (day, ad) groups passed ``threshold``.

    A group's ban time is the click time of its (threshold+1)-th click in time
    order. Groups are counted first, so only the clicks of the few offending ones
    are sorted. The window keeps at most threshold+1 rows per group and task
    before the shuffle, so a group of any size moves a bounded number of rows.
    """
    group = ["day", "user_id", "ad_id"]
    offending = user_ad_day_counts(clicks).where(F.col("clicks") > threshold).select(*group)
    w = Window.partitionBy(*group).orderBy("click_ts")
    nth = (clicks.select(*group, "click_ts").join(offending, group, "left_semi")
           .withColumn("n", F.row_number().over(w))
           .where(F.col("n") == threshold + 1))
    return nth.groupBy("user_id").agg(F.min("click_ts").alias("banned_ts"))


def blacklist_update(clicks: DataFrame, stored: DataFrame,
                     threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The stored blacklist merged with newly offending users.

    Stored users keep their ban time, even a null one; new users get the
    earliest ban time of their offending groups. Merging again with the same
    clicks changes nothing.
    """
    stored = stored.select("user_id", "banned_ts")
    new = offending_ban_times(clicks, threshold).join(stored.select("user_id"), "user_id", "left_anti")
    return stored.unionByName(new)


def ad_click_totals(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, area, city, ad); late clicks count on their own click day."""
    return clicks.groupBy("day", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def ad_click_total_entries(totals: DataFrame, hash_key: str = TOTALS_HASH) -> DataFrame:
    """Totals as key-value entries: field ``day:area:city:ad``, absolute total as text."""
    return totals.select(
        F.lit(hash_key).alias("hash_key"),
        F.concat_ws(":", _day_text(), F.col("area"), F.col("city"), F.col("ad_id")).alias("field"),
        F.col("clicks").cast("string").alias("value"))


def ad_sort_keys() -> list[Column]:
    """Ad ids ascending as integers; ids that are not integers after, by text."""
    as_int = F.when(F.col("ad_id").rlike(DECIMAL_INTEGER), F.col("ad_id").try_cast("bigint"))
    return [as_int.isNull().asc(), as_int.asc(), F.col("ad_id").asc()]


def rank_area_ads(area_totals: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads per (day, area) from per-(day, area, ad) totals."""
    w = Window.partitionBy("day", "area").orderBy(F.desc("clicks"), *ad_sort_keys())
    return (area_totals.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("day", "area", "rank", "ad_id", "clicks"))


def area_top_ads(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads per day and area, summed over cities."""
    totals = clicks.groupBy("day", "area", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return rank_area_ads(totals, n)


def area_top_ad_entries(ranked: DataFrame, prefix: str = TOP_ADS_HASH_PREFIX) -> DataFrame:
    """One entry per (day, area): hash ``prefix + day``, field the area, JSON of ranked ads."""
    grouped = ranked.groupBy("day", "area").agg(
        F.sort_array(F.collect_list(F.struct("rank", "ad_id", "clicks"))).alias("ads"))
    return grouped.select(F.concat(F.lit(prefix), _day_text()).alias("hash_key"),
                          F.col("area").alias("field"),
                          json_pairs(F.col("ads"), "ad_id", "clicks").alias("value"))


def ad_minute_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per ad and UTC minute over the whole log."""
    return (clicks.groupBy("ad_id", click_minute().alias("minute"))
            .agg(F.count(F.lit(1)).alias("clicks")))


def ad_peak_hours(clicks: DataFrame, pane_seconds: int = 6, minutes: int = 60) -> DataFrame:
    """Each ad's busiest span of ``minutes``, out of all that end at a multiple of ``pane_seconds``.

    Clicks are counted per pane. A pane's clicks enter the span that ends with it and
    leave when it falls out, so the running sum of both gives every span's count, and
    the work does not grow with how many spans overlap.
    """
    seconds = F.unix_seconds("click_ts")
    panes = (clicks.groupBy("ad_id", F.floor(seconds / pane_seconds).alias("pane"))
             .agg(F.count(F.lit(1)).alias("clicks")))
    leaves = minutes * 60 // pane_seconds
    changes = (panes.select("ad_id", F.explode(F.array(F.struct("pane", "clicks"),
                                                       F.struct((F.col("pane") + leaves).alias("pane"), (-F.col("clicks")).alias("clicks")))).alias("change"))
               .groupBy("ad_id", F.col("change.pane").alias("pane")).agg(F.sum("change.clicks").alias("change")))
    so_far = Window.partitionBy("ad_id").orderBy("pane").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    busiest = (changes.withColumn("in_span", F.sum("change").over(so_far))
               .groupBy("ad_id").agg(F.max(F.struct("in_span", (-F.col("pane")).alias("earliest"))).alias("peak")))
    return (busiest.join(panes.groupBy("ad_id").agg(F.sum("clicks").alias("clicks")), "ad_id")
            .select("ad_id", F.col("peak.in_span").alias("peak_clicks"),
                    F.timestamp_seconds((1 - F.col("peak.earliest")) * pane_seconds).alias("hour_end"), "clicks"))


def ad_clicks_by_area_hour(clicks: DataFrame) -> DataFrame:
    """Clicks per message area and UTC hour, the load curve of each area."""
    hour = F.timestamp_millis(F.unix_millis(F.col("click_ts"))
                              - F.pmod(F.unix_millis(F.col("click_ts")), F.lit(3_600_000).cast("bigint")))
    return clicks.groupBy("area", hour.alias("hour")).agg(F.count(F.lit(1)).alias("clicks"))


def _window_bounds(as_of: dt.datetime, minutes: int) -> tuple[Column, Column]:
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return start, end


def last_hour_ad_clicks(clicks: DataFrame, as_of: dt.datetime, minutes: int = 60) -> DataFrame:
    """Clicks per ad and minute with click time in ``[as_of - minutes, as_of)``."""
    start, end = _window_bounds(as_of, minutes)
    recent = clicks.where((F.col("click_ts") >= start) & (F.col("click_ts") < end))
    return (ad_minute_clicks(recent)
            .select("ad_id", "minute", instant_hour_minute(F.col("minute")).alias("label"), "clicks"))


def last_hour_entries(minute_clicks: DataFrame, hash_key: str = LAST_HOUR_HASH) -> DataFrame:
    """One entry per ad: JSON of (``HH:mm``, clicks) in time order.

    A series holds at most one entry per minute of the window, so the
    collected list is bounded.
    """
    series = minute_clicks.groupBy("ad_id").agg(
        F.sort_array(F.collect_list(F.struct("minute", "label", "clicks"))).alias("series"))
    return series.select(F.lit(hash_key).alias("hash_key"), F.col("ad_id").alias("field"),
                         json_pairs(F.col("series"), "label", "clicks").alias("value"))


def last_hour_by_arrival(log: DataFrame, as_of: dt.datetime, minutes: int = 60) -> DataFrame:
    """Messages of the raw log that arrived in ``[as_of - minutes, as_of)``, per ad and click ``HH:mm``.

    The label has no date, so a late click from an earlier day shares a label
    with a recent minute. The arrival filter reaches the Parquet scan.
    """
    start, end = _window_bounds(as_of, minutes)
    arrived = log.where((F.col("arrival_ts") >= start) & (F.col("arrival_ts") < end))
    return (parse_ad_clicks(arrived).groupBy("ad_id", F.col("minute").alias("label"))
            .agg(F.count(F.lit(1)).alias("clicks")))
