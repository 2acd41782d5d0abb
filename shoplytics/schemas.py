"""Schemas of the raw input tables, as the jobs receive them."""

from __future__ import annotations

from pyspark.sql import types as T

USER_VISIT_ACTION = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("gender", T.StringType()),
])

PRODUCT_INFO = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

CITY_INFO = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

ADS_LOG = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

AD_IMPRESSIONS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("minute", T.TimestampType()),
    T.StructField("area", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("impressions", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

BANNED_USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("banned_ts", T.TimestampType()),
])

TABLES = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ads_log": ADS_LOG,
    "ad_impressions": AD_IMPRESSIONS,
    "text_lines": TEXT_LINES,
    "banned_users": BANNED_USERS,
}

ACTION_COLUMNS = [f.name for f in USER_VISIT_ACTION.fields]

# A parsed ad click, the record every ad analysis works on.
AD_CLICK = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("click_ts", T.TimestampType()),
    T.StructField("day", T.DateType()),
    T.StructField("minute", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
])

AD_CLICK_COLUMNS = [f.name for f in AD_CLICK.fields]
