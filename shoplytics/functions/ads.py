"""Ad-click messages: ``ts,area,city,userId,adsId`` lines to typed clicks and back.

``parses`` decides with one anchored pattern and one number check, so the
filter that keeps readable messages stays cheap even when the optimizer
moves it ahead of the parsing projection; ``click_columns`` then splits each
kept message once (Spark shares the split among the output columns).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplytics.functions.timeparts import minute_start, utc_day, utc_hour_minute

# The first field: epoch milliseconds written as a decimal integer.
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"
# A readable message: a decimal integer, then at least four more comma-separated fields.
READABLE_MESSAGE = r"^[+-]?[0-9]+(,[^,]*){4}"
# Instants that a timestamp's 64 bits of microseconds can hold.
MAX_MILLIS = 9_223_372_036_854_775
MIN_MILLIS = -MAX_MILLIS
FIELD_COUNT = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_millis(value: Column | str = "value") -> Column:
    """Epoch milliseconds of the first field when it is a decimal integer in range, else null."""
    first = F.substring_index(_col(value), ",", 1)
    millis = F.when(first.rlike(DECIMAL_INTEGER), first.try_cast("bigint"))
    return F.when(millis.between(MIN_MILLIS, MAX_MILLIS), millis)


def parses(value: Column | str = "value") -> Column:
    """Whether a message parses: not null, five or more fields, a readable time. Never null."""
    v = _col(value)
    first = F.substring_index(v, ",", 1)
    return F.coalesce(v.rlike(READABLE_MESSAGE)
                      & first.try_cast("bigint").between(MIN_MILLIS, MAX_MILLIS), F.lit(False))


def reject_reason(value: Column | str = "value") -> Column:
    """Why a message cannot be parsed, or null when it parses.

    'null_value', else 'too_few_fields' (fewer than five), else 'bad_timestamp'.
    Extra fields are allowed.
    """
    v = _col(value)
    return (F.when(v.isNull(), F.lit("null_value"))
            .when(F.size(F.split(v, ",", -1)) < FIELD_COUNT, F.lit("too_few_fields"))
            .when(message_millis(v).isNull(), F.lit("bad_timestamp")))


def click_columns(value: Column | str = "value") -> list[Column]:
    """Typed click columns of a message that parses: click_ts, day, minute, area, city, user_id, ad_id.

    Day and minute are UTC; the other fields are taken verbatim.
    """
    v = _col(value)
    # try_cast: the optimizer may evaluate these next to the ``parses`` filter,
    # and a message that does not parse must give null rather than fail.
    millis = F.substring_index(v, ",", 1).try_cast("bigint")
    fields = F.split(v, ",", -1)
    return [
        F.timestamp_millis(millis).alias("click_ts"),
        utc_day(millis).alias("day"),
        utc_hour_minute(millis).alias("minute"),
        F.get(fields, 1).alias("area"),
        F.get(fields, 2).alias("city"),
        F.get(fields, 3).alias("user_id"),
        F.get(fields, 4).alias("ad_id"),
    ]


def click_minute(click_ts: Column | str = "click_ts") -> Column:
    """The instant the UTC minute of a click starts."""
    return minute_start(F.unix_millis(_col(click_ts)))


def encode_message(click_ts: str = "click_ts", fields=("area", "city", "user_id", "ad_id")) -> Column:
    """A click back to its message text: epoch milliseconds and the four fields, comma-joined."""
    return F.concat_ws(",", F.unix_millis(F.col(click_ts)).cast("string"),
                       *[F.col(f) for f in fields])
