"""Word counts over a stream of text lines: sliding windows and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplytics.operators import words
from shoplytics.streaming.results import StreamFolders, start_counting, state_rows

WINDOW_COUNTS = "window_start timestamp, window_end timestamp, word string, count bigint"


def start_sliding_word_count(lines: DataFrame, folders: StreamFolders, trigger: dict,
                             window: str = "12 seconds", slide: str = "4 seconds") -> StreamingQuery:
    """Word counts per sliding window of line time; lines count in their own windows however late they come."""
    return start_counting(words.sliding_word_count(lines, window, slide), folders, "sliding_words", trigger)


def sliding_word_count_view(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return state_rows(spark, folders, "sliding_words", WINDOW_COUNTS,
                      {"window_start": "key.window.start", "window_end": "key.window.end", "word": "key.word", "count": "value.count"})


def start_running_word_count(lines: DataFrame, folders: StreamFolders, trigger: dict) -> StreamingQuery:
    """Running count of every whitespace-separated word since the start."""
    return start_counting(words.running_word_count(lines), folders, "running_words", trigger)


def running_word_count_view(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return state_rows(spark, folders, "running_words", "word string, count bigint", {"word": "key.word", "count": "value.count"})
