"""The ad-click topic: subscribe as a stream, publish unkeyed message lines.

Both need the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """The topic as a stream shaped like ``ads_log``.

    Read positions live in the query's checkpoint, so a restart resumes where
    it stopped instead of relying on committed consumer offsets.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    # A record's id is its (partition, offset) position, unique per topic.
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("record_id"),
        F.col("partition"), F.col("offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"))


def publish_messages(messages: DataFrame, servers: str, topic: str,
                     options: dict[str, str] | None = None) -> None:
    """Publish the ``value`` column as unkeyed messages to ``topic``."""
    writer = (messages.select(F.col("value").cast("string").alias("value"))
              .write.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
