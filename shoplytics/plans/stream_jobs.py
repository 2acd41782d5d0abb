"""Stream jobs run over a folder of raw tables until the input is used up.

Each job starts its streaming queries with an ``availableNow`` trigger in a
fresh run folder under the checkpoint root, waits for them to finish, and
returns the final state of its result. Run with a processing-time trigger
(see ``shoplytics.streaming``) the same queries keep running on live input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.session import new_run_folder, stream_session
from shoplytics.sources.tables import parts_of, read_table, read_table_stream
from shoplytics.streaming import ad_job, ad_streams, blacklist_stream, click_streams, text_streams
from shoplytics.streaming.results import StreamFolders

TO_THE_END = {"availableNow": True}
# Most files that one micro-batch reads, so that a backlog comes in several. Results don't depend on it.
FILES_PER_BATCH = 256
# Bytes of input for each partition of a query's state.
BYTES_PER_PARTITION = 64 << 20
# The same for text whose every word is counted in several windows.
TEXT_BYTES_PER_PARTITION = 1 << 20


class Run:
    """One run of a job: a session for its streams, its folders, and the tables it reads."""

    def __init__(self, spark: SparkSession, folder: str, job: str, largest: str, size: int = BYTES_PER_PARTITION) -> None:
        self.partitions = max(spark.sparkContext.defaultParallelism, parts_of(read_table(spark, folder, largest), size))
        self.spark, self.folder = stream_session(spark, self.partitions), folder
        run = new_run_folder(spark, job)
        self.folders = StreamFolders(checkpoint=f"{run}/checkpoint", output=f"{run}/output")

    def stream(self, name: str) -> DataFrame:
        return read_table_stream(self.spark, self.folder, name, FILES_PER_BATCH)

    def banned(self) -> DataFrame:
        return read_table(self.spark, self.folder, "banned_users")

    def admitted(self) -> DataFrame:
        return ad_streams.admitted_stream(self.stream("ads_log"), self.banned())


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_ad_clicks_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ad log as a stream; the click table after the whole log. Unreadable messages are quarantined."""
    run = Run(spark, folder, "ad_clicks_ingest", "ads_log")
    _finish(ad_streams.start_ingest(run.stream("ads_log"), run.folders, TO_THE_END),
            ad_streams.start_quarantine(run.stream("ads_log"), run.folders, TO_THE_END))
    return ad_streams.ingested_clicks_view(run.spark, run.folders)


def run_ad_click_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per (day, area, city, ad) of admitted clicks; unreadable messages quarantined."""
    run = Run(spark, folder, "ad_click_totals", "ads_log")
    _finish(ad_streams.start_totals(run.admitted(), run.folders, TO_THE_END),
            ad_streams.start_quarantine(run.stream("ads_log"), run.folders, TO_THE_END))
    return ad_streams.totals_view(run.spark, run.folders)


def run_area_top_ads_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Served top-three ads per day and area, from the running totals of admitted clicks."""
    run = Run(spark, folder, "area_top_ads", "ads_log")
    _finish(ad_streams.start_totals(run.admitted(), run.folders, TO_THE_END))
    return ad_streams.top_ads_view(run.spark, run.folders)


def run_last_hour_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Served last-hour minute series per ad, from admitted clicks."""
    run = Run(spark, folder, "last_hour", "ads_log")
    _finish(ad_streams.start_last_hour(run.admitted(), run.folders, TO_THE_END))
    return ad_streams.last_hour_view(run.spark, run.folders)


def run_ad_totals_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per (area, city, ad) of clicks that arrive within an hour of their day's end."""
    run = Run(spark, folder, "ad_totals_watermarked", "ads_log")
    # A stored log can hold its records in any order, so a day stays open for longer than the log can span.
    _finish(ad_streams.start_expiring_totals(run.stream("ads_log"), run.folders, TO_THE_END, disorder=click_streams.DISORDER))
    return ad_streams.expiring_totals_view(run.spark, run.folders)


def run_blacklist_feedback_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The blacklist after streaming the whole log through the feedback loop."""
    run = Run(spark, folder, "blacklist_feedback", "ads_log")
    _finish(blacklist_stream.start_feedback(run.stream("ads_log"), run.banned(), run.folders, TO_THE_END))
    return blacklist_stream.blacklist_view(run.spark, run.banned(), run.folders)


def run_ad_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ad job: the blacklist loop feeds totals, top ads and the last hour.

    The gate query runs over the whole log first; the totals and last-hour
    queries then stream from the clicks it admitted. Returns every
    served entry: totals, top ads per area and day, and the last-hour series.
    """
    run = Run(spark, folder, "ad_stream_job", "ads_log")
    _finish(blacklist_stream.start_feedback(run.stream("ads_log"), run.banned(), run.folders, TO_THE_END))
    admitted = blacklist_stream.admitted_click_stream(run.spark, run.folders)
    _finish(ad_streams.start_totals(admitted, run.folders, TO_THE_END),
            ad_streams.start_last_hour(admitted, run.folders, TO_THE_END))
    return ad_job.served_entries(run.spark, run.folders)


def run_click_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's bursts of clicks on an ad, to show when click fraud ran and how hard."""
    run = Run(spark, folder, "click_bursts", "ads_log")
    _finish(click_streams.start_bursts(ad_streams.parse_stream(run.stream("ads_log")), run.folders, TO_THE_END))
    return click_streams.bursts_view(run.spark, run.folders)


def run_billable_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """What each ad's clicks of a day can be billed for: every click once, and none of banned users."""
    run = Run(spark, folder, "billable_ad_clicks", "ads_log")
    _finish(click_streams.start_billing(run.stream("ads_log"), run.folders, TO_THE_END))
    return click_streams.billing_view(run.spark, run.banned(), run.folders)


def run_clicks_matched_to_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Each click with the impressions of its ad in its area just before, to find clicks that none explains."""
    run = Run(spark, folder, "matched_impressions", "ads_log")
    clicks = ad_streams.parse_stream(run.stream("ads_log"))
    # Each report answers for several minutes; those of an ad's hour come together first, so that they are summed before they move again.
    reports = run.stream("ad_impressions").repartition(run.partitions, "area", "ad_id", F.date_trunc("hour", "minute"))
    _finish(ad_streams.start_ingest(run.stream("ads_log"), run.folders, TO_THE_END),
            click_streams.start_impression_matches(clicks, reports, run.folders, TO_THE_END))
    return click_streams.matched_clicks_view(ad_streams.ingested_clicks_view(run.spark, run.folders), run.folders)


def run_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 12-second window sliding by 4 seconds, from the text stream."""
    run = Run(spark, folder, "sliding_word_count", "text_lines", TEXT_BYTES_PER_PARTITION)
    # Lines are dealt out before they become words, since a single file can hold very many.
    lines = run.stream("text_lines").repartition(run.partitions, "line_id")
    _finish(text_streams.start_sliding_word_count(lines, run.folders, TO_THE_END))
    return text_streams.sliding_word_count_view(run.spark, run.folders)


def run_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts from the text stream."""
    run = Run(spark, folder, "running_word_count", "text_lines")
    _finish(text_streams.start_running_word_count(run.stream("text_lines"), run.folders, TO_THE_END))
    return text_streams.running_word_count_view(run.spark, run.folders)
