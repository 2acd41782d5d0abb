"""Ad-click streams: ingest, running totals, top ads per area, the last-hour series and totals that expire.

Each ``start_*`` function starts one streaming query and returns it; each
``*_view`` function reads the query's current result. ``trigger`` is passed to
``DataStreamWriter.trigger``: ``{"processingTime": "2 seconds"}`` runs
continuously, ``{"availableNow": True}`` processes what is there and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.ads import click_columns, click_minute, parses, reject_reason
from shoplytics.functions.timeparts import instant_hour_minute, utc_day
from shoplytics.operators import ad_analytics
from shoplytics.schemas import AD_CLICK
from shoplytics.streaming.results import StreamFolders, appended_rows, start_appending, start_counting, state_rows

QUARANTINE = "record_id bigint, arrival_ts timestamp, value string, reason string"
TOTALS = "day date, area string, city string, ad_id string, clicks bigint"
TOTAL_KEYS = ["day", "area", "city", "ad_id"]
PANES = "ad_id string, pane_start timestamp, clicks bigint"
PANE_SECONDS = 6


def start_console(df: DataFrame, checkpoint: str, trigger: dict, mode: str = "update",
                  rows: int = 20) -> StreamingQuery:
    """Print each micro-batch of ``df`` (for watching a stream by eye)."""
    return (df.writeStream.outputMode(mode).format("console")
            .option("numRows", str(rows)).option("truncate", "false")
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def parse_stream(log: DataFrame) -> DataFrame:
    """Typed clicks of a raw log stream; unreadable messages dropped."""
    return log.where(parses()).select("record_id", *click_columns())


def admitted_stream(log: DataFrame, banned: DataFrame) -> DataFrame:
    """Parsed clicks of users not on a fixed blacklist (exact text match)."""
    return ad_analytics.blacklist_filter(parse_stream(log), banned)


# --- ingest ---------------------------------------------------------------

def start_ingest(log: DataFrame, folders: StreamFolders, trigger: dict) -> StreamingQuery:
    """Append the parsed clicks of the log to the click table."""
    return start_appending(parse_stream(log), folders, "clicks", trigger)


def start_quarantine(log: DataFrame, folders: StreamFolders, trigger: dict) -> StreamingQuery:
    """Set aside the unreadable messages of a log stream, with the reason.

    Runs beside a query that consumes the parsed clicks, with its own checkpoint.
    """
    rejected = log.where(~parses()).select("record_id", "arrival_ts", "value", reject_reason().alias("reason"))
    return start_appending(rejected, folders, "quarantine", trigger)


def ingested_clicks_view(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return appended_rows(spark, folders, "clicks", AD_CLICK)


def quarantined_view(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return appended_rows(spark, folders, "quarantine", QUARANTINE)


# --- running totals and top ads per area ----------------------------------

def start_totals(clicks: DataFrame, folders: StreamFolders, trigger: dict) -> StreamingQuery:
    """Running clicks per (day, area, city, ad), kept in the query's state; nothing expires."""
    return start_counting(ad_analytics.ad_click_totals(clicks), folders, "totals", trigger)


def totals_view(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The totals now, one row per key with its absolute value."""
    return state_rows(spark, folders, "totals", TOTALS, {**{k: f"key.{k}" for k in TOTAL_KEYS}, "clicks": "value.count"})


def top_ads_view(spark: SparkSession, folders: StreamFolders, top_n: int = 3) -> DataFrame:
    """Served entries of the most clicked ads per day and area, always ranked over all of an area's ads."""
    area_totals = totals_view(spark, folders).groupBy("day", "area", "ad_id").agg(F.sum("clicks").alias("clicks"))
    return ad_analytics.area_top_ad_entries(ad_analytics.rank_area_ads(area_totals, top_n))


# --- last hour ------------------------------------------------------------

def start_last_hour(clicks: DataFrame, folders: StreamFolders, trigger: dict, minutes: int = 60) -> StreamingQuery:
    """Clicks per ad in 6-second panes, for the last-hour series.

    The watermark trails the newest click by the window plus one pane, so a click
    it drops could no longer fall into the window, and older panes leave the state.
    """
    panes = (clicks.withWatermark("click_ts", f"{minutes * 60 + PANE_SECONDS} seconds")
             .groupBy(F.window("click_ts", f"{PANE_SECONDS} seconds").alias("pane"), "ad_id")
             .agg(F.count(F.lit(1)).alias("clicks")))
    return start_counting(panes, folders, "last_hour", trigger)


def last_hour_view(spark: SparkSession, folders: StreamFolders, minutes: int = 60) -> DataFrame:
    """The served snapshot: each ad's clicks per minute in the hour that ends with the newest pane."""
    panes = state_rows(spark, folders, "last_hour", PANES,
                       {"ad_id": "key.ad_id", "pane_start": "key.window.start", "clicks": "value.count"})
    newest = panes.agg(F.max(F.unix_millis("pane_start")).alias("newest"))
    first = F.col("newest") + PANE_SECONDS * 1000 - minutes * 60_000
    per_minute = (panes.crossJoin(F.broadcast(newest)).where(F.unix_millis("pane_start") >= first)
                  .groupBy("ad_id", click_minute("pane_start").alias("minute")).agg(F.sum("clicks").alias("clicks"))
                  .withColumn("label", instant_hour_minute(F.col("minute"))))
    return ad_analytics.last_hour_entries(per_minute)


# --- totals that expire ---------------------------------------------------

def start_expiring_totals(log: DataFrame, folders: StreamFolders, trigger: dict,
                          lateness: str = "1 hour", disorder: str = "6 hours") -> StreamingQuery:
    """Daily totals per (area, city, ad) of clicks that arrive in time; closed days leave the state.

    A click counts if it arrives at most ``lateness`` after its UTC day has ended,
    so what counts follows from the click alone. ``disorder`` says how far records may
    come out of order; a day is closed, and its totals appended to the result, once
    the newest click is past its end by both. Clicks dated over ``disorder`` after
    their arrival come from a wrong clock and are left out.
    """
    clicks = log.where(parses()).select("arrival_ts", *click_columns())
    day_end = F.timestamp_millis(F.unix_date(F.date_add("day", 1)).cast("bigint") * 86_400_000)
    in_time = ((F.col("arrival_ts") <= day_end + F.expr(f"INTERVAL {lateness}"))
               & (F.col("click_ts") <= F.col("arrival_ts") + F.expr(f"INTERVAL {disorder}")))
    daily = (clicks.where(in_time).withWatermark("click_ts", f"{lateness} {disorder}")
             .groupBy(F.window("click_ts", "1 day").alias("span"), "area", "city", "ad_id")
             .agg(F.count(F.lit(1)).alias("clicks"))
             .select(utc_day(F.unix_millis(F.col("span.start"))).alias("day"), "area", "city", "ad_id", "clicks"))
    return start_appending(daily, folders, "expiring_totals", trigger)


def expiring_totals_view(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The totals of closed days, and those of open days so far."""
    open_days = state_rows(spark, folders, "expiring_totals", TOTALS,
                           {"day": "date_from_unix_date(CAST(floor(unix_seconds(key.window.start) / 86400) AS INT))",
                            **{k: f"key.{k}" for k in TOTAL_KEYS[1:]}, "clicks": "value.count"})
    return appended_rows(spark, folders, "expiring_totals", TOTALS).unionByName(open_days)
