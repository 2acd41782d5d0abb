"""Jobs over the raw ad-click log: parsing, fraud detection, totals, rankings
and minute series, each over the whole log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import ad_analytics, ad_clicks, distinct_estimates
from shoplytics.sources.catalog import replace_table
from shoplytics.sources.tables import read_table

# The end of the last-hour view: the close of the log's last day (UTC).
LAST_HOUR_AS_OF = dt.datetime(2025, 3, 16, 0, 0, 0, tzinfo=dt.timezone.utc)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ads_log")


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return ad_clicks.parse_ad_clicks(_log(spark, folder))


def _served(entries: DataFrame, table: str) -> DataFrame:
    """Store entries by hash and return them as stored.

    The table is replaced whole, so values are absolute, a rerun changes nothing, and fields that
    the result no longer has are gone.
    """
    return replace_table(entries.hint("rebalance", "hash_key"), table, partition_by=["hash_key"]).select(*entries.columns)


def run_parse_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clicks; unreadable messages dropped."""
    return _clicks(spark, folder)


def run_quarantine_ad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable messages with the reason."""
    return ad_clicks.quarantine_ad_lines(_log(spark, folder))


def run_parse_ad_clicks_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clicks, failing on the first unreadable message."""
    return ad_clicks.parse_ad_clicks_strict(_log(spark, folder))


def run_encode_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed clicks rendered back to message text."""
    return ad_clicks.encode_ad_clicks(_clicks(spark, folder))


def run_user_ad_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (day, user, ad)."""
    return ad_analytics.user_ad_day_counts(_clicks(spark, folder))


def run_user_ad_day_counts_keyvalue(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud counters as key-value entries."""
    entries = ad_analytics.user_ad_day_entries(ad_analytics.user_ad_day_counts(_clicks(spark, folder)))
    return _served(entries, "served_user_ad_days")


def run_blacklist_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Users over 100 clicks on one ad in one day."""
    return ad_analytics.blacklist_detect(_clicks(spark, folder))


def run_blacklist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks of users not on the stored blacklist."""
    return ad_analytics.blacklist_filter(_clicks(spark, folder), read_table(spark, folder, "banned_users"))


def run_blacklist_update(spark: SparkSession, folder: str) -> DataFrame:
    """The stored blacklist merged with users detected in the log."""
    return ad_analytics.blacklist_update(_clicks(spark, folder), read_table(spark, folder, "banned_users"))


def run_ad_click_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (day, area, city, ad)."""
    return ad_analytics.ad_click_totals(_clicks(spark, folder))


def run_ad_click_totals_keyvalue(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per (day, area, city, ad) as key-value entries."""
    entries = ad_analytics.ad_click_total_entries(ad_analytics.ad_click_totals(_clicks(spark, folder)))
    return _served(entries, "served_ad_totals")


def run_area_top_ads(spark: SparkSession, folder: str) -> DataFrame:
    """The three most clicked ads per day and area."""
    return ad_analytics.area_top_ads(_clicks(spark, folder))


def run_area_top_ads_keyvalue(spark: SparkSession, folder: str) -> DataFrame:
    """The three most clicked ads per day and area, as JSON entries of one hash per day."""
    entries = ad_analytics.area_top_ad_entries(ad_analytics.area_top_ads(_clicks(spark, folder)))
    return _served(entries, "served_top_ads")


def run_ad_minute_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per ad and minute over the whole log."""
    return ad_analytics.ad_minute_clicks(_clicks(spark, folder))


def run_last_hour_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per ad and minute in the hour before the close of the log."""
    return ad_analytics.last_hour_ad_clicks(_clicks(spark, folder), LAST_HOUR_AS_OF)


def run_last_hour_keyvalue(spark: SparkSession, folder: str) -> DataFrame:
    """Each ad's last-hour minute series as a JSON entry."""
    entries = ad_analytics.last_hour_entries(ad_analytics.last_hour_ad_clicks(_clicks(spark, folder), LAST_HOUR_AS_OF))
    return _served(entries, "served_last_hour")


def run_last_hour_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that arrived in the last hour, per ad and click HH:mm."""
    return ad_analytics.last_hour_by_arrival(_log(spark, folder), LAST_HOUR_AS_OF)


def run_approx_unique_users_per_ad_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per ad and day."""
    return distinct_estimates.distinct_estimate(_clicks(spark, folder), ["day", "ad_id"], "user_id",
                                                "users_estimate")


def run_ad_clicks_by_area_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per message area and UTC hour."""
    return ad_analytics.ad_clicks_by_area_hour(_clicks(spark, folder))



def run_ad_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each ad's busiest hour, sliding in steps of six seconds."""
    return ad_analytics.ad_peak_hours(_clicks(spark, folder))
