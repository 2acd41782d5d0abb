"""UTC calendar parts of epoch-millisecond instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_MINUTE = 60_000
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, for bigint ``value``.

    The double quotient is exact enough: for |value| below 2**53 its rounding
    error is far smaller than the gap 1/divisor to the next whole number.
    """
    return F.floor(value / F.lit(divisor)).cast("bigint")


def utc_day(millis: Column) -> Column:
    """The UTC date of an epoch-millisecond instant."""
    return F.date_from_unix_date(floor_div(millis, MILLIS_PER_DAY).cast("int"))


def utc_hour_minute(millis: Column) -> Column:
    """``HH:mm`` of an epoch-millisecond instant in UTC."""
    hours = F.pmod(floor_div(millis, MILLIS_PER_HOUR), F.lit(24))
    minutes = F.pmod(floor_div(millis, MILLIS_PER_MINUTE), F.lit(60))
    return F.concat(F.lpad(hours.cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(minutes.cast("string"), 2, "0"))


def minute_start(millis: Column) -> Column:
    """The instant an epoch-millisecond time's UTC minute starts."""
    return F.timestamp_millis(millis - F.pmod(millis, F.lit(MILLIS_PER_MINUTE).cast("bigint")))


def instant_hour_minute(ts: Column) -> Column:
    """``HH:mm`` in UTC of a timestamp column."""
    return utc_hour_minute(F.unix_millis(ts))
