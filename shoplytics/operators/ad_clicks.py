"""Ad-click messages: parsing, quarantine, strict parsing and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplytics.functions.ads import click_columns, encode_message, parses, reject_reason
from shoplytics.schemas import AD_CLICK_COLUMNS


class MalformedMessage(ValueError):
    """A message in strict mode could not be parsed."""


def parse_ad_clicks(log: DataFrame) -> DataFrame:
    """Typed clicks from ``ads_log`` rows; messages that do not parse are dropped.

    A message parses when it is not null, has at least five comma-separated
    fields and its first field is a decimal integer of epoch milliseconds.
    Extra fields are ignored; repeats under new record ids stay.
    """
    return log.where(parses()).select("record_id", *click_columns())


def quarantine_ad_lines(log: DataFrame) -> DataFrame:
    """The messages that do not parse, with the reason."""
    return (log.where(~parses())
            .select("record_id", "arrival_ts", "value", reject_reason().alias("reason")))


def parse_ad_clicks_strict(log: DataFrame) -> DataFrame:
    """Like ``parse_ad_clicks``, but any unreadable message stops the job.

    The check is a distributed scan for one bad record; when one exists an
    error names it and no rows are returned.
    """
    bad = quarantine_ad_lines(log).select("record_id", "reason", "value").limit(1).collect()
    if bad:
        row = bad[0]
        raise MalformedMessage(
            f"record {row['record_id']} does not parse ({row['reason']}): {row['value']!r}")
    return log.select("record_id", *click_columns()).select(*AD_CLICK_COLUMNS)


def encode_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks back to message text: record_id and value, unquoted and untrimmed."""
    return clicks.select("record_id", encode_message().alias("value"))
