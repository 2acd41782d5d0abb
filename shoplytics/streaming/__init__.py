"""Continuous versions of the ad and text jobs on Structured Streaming.

Every query keeps its read positions and state in a checkpoint folder. Running
results are read from that state; final rows are appended to Parquet folders. A
restart resumes where the last committed micro-batch ended, and a replayed one
changes nothing.

Triggers used when running live: ``{"processingTime": "2 seconds"}`` for the
ad pipeline, ``"6 seconds"`` for the last-hour refresh, ``"5 seconds"`` for the
word counts. Run-to-completion jobs use ``{"availableNow": True}``.
"""
