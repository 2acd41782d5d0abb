"""Word counts over the whole text-line table, the batch form of the text streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import words
from shoplytics.sources.tables import read_table


def run_sliding_word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Words per 12-second window sliding by 4 seconds, over all lines."""
    return words.sliding_word_count(read_table(spark, folder, "text_lines"))


def run_running_word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every whitespace-separated word over all lines."""
    return words.running_word_count(read_table(spark, folder, "text_lines"))
