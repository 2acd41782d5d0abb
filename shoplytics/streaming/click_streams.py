"""Streams that relate single ad clicks to others: bursts, repeated deliveries, and impressions shown before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.ads import MAX_MILLIS, click_columns, parses
from shoplytics.streaming.results import StreamFolders, appended_rows, committed_batches, start_appending, start_counting, state_rows

#: How far records may come out of order before a stream forgets what it would need for them.
DISORDER = "7 days"


# --- bursts ---------------------------------------------------------------

def start_bursts(clicks: DataFrame, folders: StreamFolders, trigger: dict, gap: str = "5 minutes") -> StreamingQuery:
    """Gather each user's clicks on an ad into bursts that end after ``gap`` without a click.

    A late click can join two bursts, however late it is, so bursts stay in the state.
    """
    bursts = (clicks.groupBy("user_id", "ad_id", F.session_window("click_ts", gap).alias("burst"))
              .agg(F.count(F.lit(1)).alias("clicks"), F.max("click_ts").alias("burst_end")))
    return start_counting(bursts, folders, "bursts", trigger, mode="complete")


def bursts_view(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return state_rows(spark, folders, "bursts", "user_id string, ad_id string, burst_start timestamp, burst_end timestamp, clicks bigint",
                      {"user_id": "key.user_id", "ad_id": "key.ad_id", "burst_start": "value.session_window.start",
                       "burst_end": "value.max", "clicks": "value.count"})


# --- billing --------------------------------------------------------------

BILLED = "day date, ad_id string, user_id string, deliveries bigint, clicks bigint"


def start_billing(log: DataFrame, folders: StreamFolders, trigger: dict, within: str = "24 hours", disorder: str = DISORDER) -> StreamingQuery:
    """Tell new clicks from repeated deliveries of the same message.

    Deliveries of equal clicks form a chain while each arrives ``within`` that time
    after the one before; the first is the click and the others repeat it. A chain
    leaves the state when nothing can join it any more, given that records come at most
    ``disorder`` out of order. Then only its numbers are added to a table, by day, ad and user.
    """
    chains = (log.where(parses()).select("arrival_ts", F.substring_index("value", ",", 1).alias("sent"), *click_columns())
              .withWatermark("arrival_ts", disorder)
              .groupBy("sent", "day", "area", "city", "user_id", "ad_id", F.session_window("arrival_ts", within).alias("chain"))
              .agg(F.count(F.lit(1)).alias("deliveries")))

    def add(closed: DataFrame, batch_id: int) -> None:
        # A micro-batch that is run again replaces what it wrote before.
        _billed(closed).write.mode("overwrite").parquet(f"{folders.out('billed')}/batch_id={batch_id}")

    return (chains.writeStream.outputMode("append").foreachBatch(add)
            .option("checkpointLocation", folders.state("billed")).trigger(**trigger).start())


def _billed(chains: DataFrame) -> DataFrame:
    return chains.groupBy("day", "ad_id", "user_id").agg(F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("clicks"))


def billing_view(spark: SparkSession, banned: DataFrame, folders: StreamFolders) -> DataFrame:
    """Per day and ad, all deliveries and how many were repeated, came from banned users, or can be billed."""
    waiting = state_rows(spark, folders, "billed", "day date, ad_id string, user_id string, deliveries bigint",
                         {"day": "key.day", "ad_id": "key.ad_id", "user_id": "key.user_id", "deliveries": "value.count"})
    clicks = _billed(waiting)
    done = committed_batches(spark, folders, "billed")
    if done:
        stored = spark.read.schema(f"{BILLED}, batch_id bigint").parquet(folders.out("billed"))
        clicks = clicks.unionByName(stored.where(F.col("batch_id") <= max(done)).drop("batch_id"))
    users = banned.select("user_id", F.lit(True).alias("is_banned")).where("user_id is not null").distinct()
    return (clicks.join(users, "user_id", "left").groupBy("day", "ad_id")
            .agg(F.sum("deliveries").alias("deliveries"), F.sum(F.col("deliveries") - F.col("clicks")).alias("repeated"),
                 F.coalesce(F.sum(F.when(F.col("is_banned"), F.col("clicks"))), F.lit(0)).alias("banned"),
                 F.coalesce(F.sum(F.when(F.col("is_banned").isNull(), F.col("clicks"))), F.lit(0)).alias("billable")))


# --- impressions before a click -------------------------------------------

MATCHES = "minute timestamp, area string, ad_id string, clicks bigint, impressions bigint, last_shown timestamp"
# Only minutes that have both clicks and impressions tell more than their absence.
MATCHED = "clicks > 0 AND impressions IS NOT NULL"


def _minute_number(instant: str) -> F.Column:
    return F.floor(F.unix_seconds(instant) / 60)


def _minute(number: F.Column) -> F.Column:
    """The instant at which a minute starts, by its number since 1970; null if no timestamp can hold it."""
    return F.when(F.abs(number) <= MAX_MILLIS // 60_000, F.timestamp_seconds(number * 60))


def start_impression_matches(clicks: DataFrame, impressions: DataFrame, folders: StreamFolders, trigger: dict,
                             minutes: int = 10, disorder: str = DISORDER) -> StreamingQuery:
    """Match minutes with clicks to the reports of their ad and area in the ``minutes`` before, whichever stream runs ahead.

    A click asks for its own minute, and a report answers for its minute and those after it.
    Both meet in one sum for each area, ad and minute, so a busy ad costs no more than its minutes,
    however many clicks and reports they hold. A minute leaves the state when ``disorder`` has passed.
    """
    asked = (clicks.select(_minute(_minute_number("click_ts")).alias("minute"), "area", "ad_id", F.lit(1).alias("click"),
                           F.lit(None).cast("bigint").alias("impressions"), F.lit(None).cast("timestamp").alias("shown"))
             .where("minute IS NOT NULL"))
    number = _minute_number("shown")
    answered = (impressions.select("area", "ad_id", "impressions", F.col("minute").alias("shown"))
                .withColumn("number", F.explode(F.sequence(number, number + minutes)))
                .select(_minute(F.col("number")).alias("minute"), "area", "ad_id", F.lit(None).cast("int").alias("click"), "impressions", "shown")
                .where("minute >= shown"))
    matches = (asked.withWatermark("minute", disorder).unionByName(answered.withWatermark("minute", disorder))
               .groupBy("minute", "area", "ad_id")
               .agg(F.count("click").alias("clicks"), F.sum("impressions").alias("impressions"),
                    F.max(F.when(F.col("impressions") > 0, F.col("shown"))).alias("last_shown")))
    return start_appending(matches.where(MATCHED), folders, "matches", trigger)


def matched_clicks_view(clicks: DataFrame, folders: StreamFolders) -> DataFrame:
    """All ``clicks`` with the impressions found for them so far and the last minute that had any."""
    spark = clicks.sparkSession
    waiting = state_rows(spark, folders, "matches", MATCHES,
                         {"minute": "key.minute", "area": "key.area", "ad_id": "key.ad_id", "clicks": "value.count",
                          "impressions": "value.sum", "last_shown": "value.max"})
    matches = appended_rows(spark, folders, "matches", MATCHES).unionByName(waiting.where(MATCHED)).drop("clicks")
    return (clicks.withColumn("minute", _minute(_minute_number("click_ts"))).join(matches, ["minute", "area", "ad_id"], "left")
            .select("record_id", "click_ts", "area", "ad_id", F.coalesce("impressions", F.lit(0)).alias("impressions"), "last_shown"))
