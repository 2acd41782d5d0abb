"""Small hand-made inputs for the tests, shaped like the raw tables."""

from __future__ import annotations

import datetime as dt

from shoplytics.schemas import ACTION_COLUMNS, ADS_LOG, CITY_INFO, PRODUCT_INFO, TEXT_LINES, USER_INFO, USER_VISIT_ACTION

ACTION_DEFAULTS = {
    "date": "2025-03-05", "user_id": 1, "session_id": "s1", "page_id": 1,
    "action_time": "2025-03-05 10:00:00", "search_keyword": None,
    "click_category_id": -1, "click_product_id": -1,
    "order_category_ids": None, "order_product_ids": None,
    "pay_category_ids": None, "pay_product_ids": None, "city_id": 1,
}


def actions(spark, rows: list[dict]):
    data = [tuple({**ACTION_DEFAULTS, **r}[c] for c in ACTION_COLUMNS) for r in rows]
    return spark.createDataFrame(data, USER_VISIT_ACTION)


def users(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, USER_INFO)


def cities(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, CITY_INFO)


def products(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, PRODUCT_INFO)


def ads_log(spark, values: list, start: dt.datetime | None = None, step_seconds: float = 1.0,
            arrivals: list[dt.datetime] | None = None):
    start = start or dt.datetime(2025, 3, 14, tzinfo=dt.timezone.utc)
    rows = []
    for i, v in enumerate(values):
        arrival = arrivals[i] if arrivals else start + dt.timedelta(seconds=i * step_seconds)
        rows.append((i + 1, 0, i, arrival, v))
    return spark.createDataFrame(rows, ADS_LOG)


def text_lines(spark, rows: list[tuple[int, str]]):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    data = [(i + 1, epoch + dt.timedelta(seconds=s), line) for i, (s, line) in enumerate(rows)]
    return spark.createDataFrame(data, TEXT_LINES)


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def millis(ts: dt.datetime) -> int:
    return int(ts.timestamp() * 1000)
