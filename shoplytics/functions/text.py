"""Word splitting for the text-stream counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters other than ASCII letters, digits and underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"
# Runs of whitespace: blank, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"


def words(line: Column | str, separator: str) -> Column:
    """The non-empty words of ``line`` split at every match of ``separator``."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(c, separator, -1), lambda w: w != F.lit(""))
