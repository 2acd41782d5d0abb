"""Expressions over raw user actions: id lists, action kinds and action times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id token after trimming blanks: an optional sign and decimal digits.
INTEGER_TOKEN = r"^[+-]?[0-9]+$"
# action_time as written: date and time separated by a blank or by T.
ACTION_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_token(token: Column) -> Column:
    """``token`` as a bigint when it is an integer literal, else null."""
    return F.when(token.rlike(INTEGER_TOKEN), token.try_cast("bigint"))


def id_list(text: Column | str) -> Column:
    """Comma-joined ids to ``array<bigint>``.

    Tokens are trimmed of blanks; empty and non-integer tokens are dropped;
    order and repeats are kept. Null stays null and empty text gives ``[]``.
    """
    tokens = F.split(_col(text), ",", -1)
    ids = F.transform(tokens, lambda t: integer_token(F.trim(t)))
    return F.filter(ids, lambda i: i.isNotNull())


def is_click(click_category_id: Column | str = "click_category_id") -> Column:
    c = _col(click_category_id)
    return c.isNotNull() & (c != F.lit(-1))


def action_kind(with_search: bool = False) -> Column:
    """Kind of an action: click, else order, else pay.

    With ``with_search`` the remaining actions are 'search' when they carry a
    keyword and 'other' otherwise; without it they are null.
    """
    kind = (F.when(is_click(), F.lit("click"))
            .when(F.col("order_category_ids").isNotNull(), F.lit("order"))
            .when(F.col("pay_category_ids").isNotNull(), F.lit("pay")))
    if with_search:
        kind = (kind.when(F.col("search_keyword").isNotNull(), F.lit("search"))
                .otherwise(F.lit("other")))
    return kind


def action_categories(distinct: bool = False) -> Column:
    """Categories an action touches: its clicked category, or its order or pay list.

    With ``distinct`` a list names each category once.
    """
    def lst(c: str) -> Column:
        ids = id_list(c)
        return F.array_distinct(ids) if distinct else ids
    return (F.when(is_click(), F.array(F.col("click_category_id")))
            .when(F.col("order_category_ids").isNotNull(), lst("order_category_ids"))
            .when(F.col("pay_category_ids").isNotNull(), lst("pay_category_ids")))


def parse_action_time(text: Column | str = "action_time") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or with T for the blank) to ``timestamp_ntz``.

    Anything else, including impossible dates and times, gives null.
    """
    c = _col(text)
    return F.when(c.rlike(ACTION_TIME_TEXT),
                  F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def clock_seconds(time: Column) -> Column:
    """Seconds from 1970 to a ``timestamp_ntz``, on a clock that is never changed; taken as UTC, its epoch seconds."""
    days = F.unix_date(time.cast("date")).cast("bigint")
    return days * 86_400 + F.hour(time) * 3_600 + F.minute(time) * 60 + F.second(time)
