"""The whole ad stream job, running live.

The log goes through the self-updating blacklist (or, without it, through the
fixed list of banned users); the admitted clicks feed the running totals with
the top ads per area, and the last-hour series. All queries run at once, each
with its own checkpoint, and can be stopped and restarted independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplytics.operators.ad_analytics import ad_click_total_entries
from shoplytics.streaming import ad_streams, blacklist_stream
from shoplytics.streaming.results import StreamFolders

AD_TRIGGER = {"processingTime": "2 seconds"}
REFRESH_TRIGGER = {"processingTime": "6 seconds"}


def start_ad_job(log: DataFrame, banned: DataFrame, folders: StreamFolders,
                 with_blacklist: bool = True, ad_trigger: dict = AD_TRIGGER,
                 refresh_trigger: dict = REFRESH_TRIGGER) -> list[StreamingQuery]:
    """Start the job's queries; returns them, the gate first when there is one."""
    queries: list[StreamingQuery] = []
    if with_blacklist:
        queries.append(blacklist_stream.start_feedback(log, banned, folders, ad_trigger))
        admitted = blacklist_stream.admitted_click_stream(log.sparkSession, folders)
    else:
        admitted = ad_streams.admitted_stream(log, banned)
    queries.append(ad_streams.start_totals(admitted, folders, ad_trigger))
    queries.append(ad_streams.start_last_hour(admitted, folders, refresh_trigger))
    return queries


def served_entries(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Every served entry of the job: totals, top ads per area and day, last-hour series."""
    return (ad_click_total_entries(ad_streams.totals_view(spark, folders))
            .unionByName(ad_streams.top_ads_view(spark, folders))
            .unionByName(ad_streams.last_hour_view(spark, folders)))
