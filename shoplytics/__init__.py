"""Clickstream and ad-click analytics on Spark DataFrames and Structured Streaming.

Subpackages:

* ``functions`` - column expressions shared by the jobs (id lists, action kinds,
  ad-message parsing, percentages, JSON rendering, word splitting).
* ``sources`` - table readers with schema checks, catalog, JDBC, Kafka and
  key-value sinks.
* ``operators`` - DataFrame-to-DataFrame analytics: cohorts, category and session
  rankings, page conversion, area product rankings, ad-click analytics, word counts.
* ``plans`` - runnable jobs that read a folder of tables and return results,
  including the batch report that replaces the four report tables.
* ``streaming`` - the continuous versions: ad-click ingest, the blacklist feedback
  loop, running totals, top ads per area, the last-hour series and word counts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
