"""Word counts over text lines, for batch frames and streams alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.text import NON_WORD_RUN, WHITESPACE_RUN, words


def sliding_word_count(lines: DataFrame, window: str = "12 seconds", slide: str = "4 seconds",
                       time_col: str = "ts", line_col: str = "line") -> DataFrame:
    """Occurrences of each word per sliding window of line time.

    Words are split at runs of characters other than ASCII letters, digits and
    underscore; case matters. Windows start at multiples of ``slide`` since
    the epoch, so each line falls into window/slide windows.
    """
    tokens = lines.select(F.col(time_col).alias("ts"),
                          F.explode(words(line_col, NON_WORD_RUN)).alias("word"))
    return (tokens.groupBy(F.window("ts", window, slide).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


def running_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each whitespace-separated word; punctuation stays part of a word."""
    return (lines.select(F.explode(words(line_col, WHITESPACE_RUN)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
