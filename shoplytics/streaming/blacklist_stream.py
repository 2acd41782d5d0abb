"""The click-fraud feedback loop: a blacklist that updates itself from the clicks it admits.

Records are grouped into logical batches by arrival time (``BATCH_SECONDS``
each). A click is admitted unless its user was blacklisted before its logical
batch. After each of them, a user whose admitted clicks on one ad in one day
exceed the threshold joins the blacklist, effective from the next one.

Before the ban all of a user's clicks are admitted. So the ban follows the first
logical batch by which one of the user's (day, ad) groups holds one click more than
the threshold, and for each group it is enough to remember the earliest logical
batches of that many clicks. Spark keeps them in one state per user. The
blacklist is the same in whatever order and portions the log is read.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from shoplytics.functions.ads import click_columns, parses
from shoplytics.operators.ad_analytics import DEFAULT_THRESHOLD
from shoplytics.schemas import AD_CLICK, AD_CLICK_COLUMNS
from shoplytics.streaming.results import StreamFolders, appended_rows, start_appending, state_rows

BATCH_SECONDS = 2
#: A click with its logical batch.
JUDGED_CLICK = T.StructType([*AD_CLICK.fields, T.StructField("logical_batch", T.LongType())])


def logical_batch(arrival_ts: str = "arrival_ts", seconds: int = BATCH_SECONDS) -> F.Column:
    """The logical batch of a record: whole ``seconds`` intervals of arrival time since the epoch."""
    micros = F.unix_micros(F.col(arrival_ts))
    span = F.lit(seconds * 1_000_000).cast("bigint")
    return ((micros - F.pmod(micros, span)) / span).cast("bigint")


class Gate(StatefulProcessor):
    """Judges the clicks of one user at a time and returns the admitted ones."""

    def __init__(self, threshold: int) -> None:
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.user = handle.getValueState(
            "user", "last_admitted bigint, earliest array<struct<day: date, ad_id: string, batches: array<bigint>>>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timer_values) -> Iterator[Row]:
        last, earliest = self.user.get() or (None, [])
        groups = {(day, ad): list(batches) for day, ad, batches in earliest}
        waiting: list[Row] = []
        most = 2 * self.threshold
        for row in rows:
            if last is not None and row.logical_batch > last:
                continue
            batches = groups.setdefault((row.day, row.ad_id), [])
            insort(batches, row.logical_batch)
            if len(batches) > self.threshold:
                del batches[self.threshold + 1:]
                last = batches[-1] if last is None else min(last, batches[-1])
            waiting.append(row)
            if len(waiting) > most:
                # Clicks after an earlier ban go at once, so few wait however many a user sends.
                waiting = [r for r in waiting if last is None or r.logical_batch <= last]
                most = max(most, 2 * len(waiting))
        self.user.update((last, [(*group, batches) for group, batches in groups.items()]))
        yield from (row for row in waiting if last is None or row.logical_batch <= last)

    def close(self) -> None:
        pass


def start_feedback(log: DataFrame, banned: DataFrame, folders: StreamFolders, trigger: dict,
                   threshold: int = DEFAULT_THRESHOLD) -> StreamingQuery:
    """Stream the raw log through the self-updating blacklist and append the clicks it admits.

    ``banned`` is the blacklist kept before the stream starts. The session's state
    store must be RocksDB, see ``shoplytics.session.stream_session``.
    """
    clicks = log.where(parses()).select("record_id", *click_columns(), logical_batch().alias("logical_batch"))
    clicks = clicks.join(banned.select("user_id").where("user_id is not null"), "user_id", "left_anti")
    admitted = clicks.select(*JUDGED_CLICK.names).groupBy("user_id").transformWithState(
        Gate(threshold), JUDGED_CLICK, "append", "none")
    return start_appending(admitted, folders, "admitted", trigger)


def _bans(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The users that the stream has banned, each with the last logical batch that was admitted."""
    return state_rows(spark, folders, "admitted", "user_id string, last_admitted bigint",
                      {"user_id": "key.user_id", "last_admitted": "value.last_admitted"}, "user").where("last_admitted is not null")


def blacklist_view(spark: SparkSession, banned: DataFrame, folders: StreamFolders) -> DataFrame:
    """The blacklist now: the users kept before (no start time) and those banned since."""
    before = banned.where("user_id is not null").select("user_id", F.lit(None).cast("timestamp").alias("banned_from"))
    start = F.timestamp_seconds((F.col("last_admitted") + 1) * BATCH_SECONDS)
    return before.unionByName(_bans(spark, folders).select("user_id", start.alias("banned_from")))


def _still_admitted(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    return (clicks.join(bans, "user_id", "left").where("last_admitted is null or logical_batch <= last_admitted")
            .select(*AD_CLICK_COLUMNS))


def admitted_view(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """All admitted clicks by what is known now.

    If older records came in later and moved a ban forward, clicks that had been
    admitted after it are left out again.
    """
    return _still_admitted(appended_rows(spark, folders, "admitted", JUDGED_CLICK), _bans(spark, folders))


def admitted_click_stream(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The clicks that the loop admits, as a stream for the queries that count them, each once.

    Bans known when this stream starts are applied once more, so that it is exact
    over a log that the loop has read to its end.
    """
    clicks = spark.readStream.schema(JUDGED_CLICK).parquet(folders.out("admitted"))
    return _still_admitted(clicks, _bans(spark, folders))
