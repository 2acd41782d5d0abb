"""Ad-message parsing, rankings, the last-hour view and distinct estimates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import ad_analytics, ad_clicks
from shoplytics.operators.distinct_estimates import distinct_estimate
from shoplytics.operators.ad_clicks import MalformedMessage
from shoplytics.plans import ad_reports, action_reports
from tests.builders import ads_log, millis, utc
from tests.compare import data_folder


def test_parse_reasons_and_utc_parts(spark):
    # made-up messages, some deliberately malformed
    log = ads_log(spark, ["1704067199999,N,A,7,2", "1704067200000,N,A,7,2,extra", "x,N,A,7,2", "1,N",
                          None, "", "2024-01-01 10:00:00,N,A,7,2", "-5,N, A ,u,9"])
    clicks = {r.record_id: r for r in ad_clicks.parse_ad_clicks(log).collect()}
    assert sorted(clicks) == [1, 2, 8]
    assert (clicks[1].day, clicks[1].minute) == (dt.date(2023, 12, 31), "23:59")
    assert (clicks[2].day, clicks[2].minute, clicks[2].ad_id) == (dt.date(2024, 1, 1), "00:00", "2")
    assert (clicks[8].day, clicks[8].minute, clicks[8].city) == (dt.date(1969, 12, 31), "23:59", " A ")
    reasons = {r.record_id: r.reason for r in ad_clicks.quarantine_ad_lines(log).collect()}
    assert reasons == {3: "bad_timestamp", 4: "too_few_fields", 5: "null_value", 6: "too_few_fields",
                       7: "bad_timestamp"}


def test_strict_parse_names_the_bad_record(spark):
    # made-up messages; the second is deliberately cut short
    good = ads_log(spark, ["1704067200000,N,A,7,2"])
    assert ad_clicks.parse_ad_clicks_strict(good).count() == 1
    with pytest.raises(MalformedMessage, match="record 2"):
        ad_clicks.parse_ad_clicks_strict(ads_log(spark, ["1704067200000,N,A,7,2", "1,N"]))


def test_encode_round_trips_plain_messages(spark):
    folder = data_folder("sf0.01")
    log = spark.read.parquet(f"{folder}/ads_log.parquet")
    encoded = ad_clicks.encode_ad_clicks(ad_clicks.parse_ad_clicks(log))
    plain = log.where(F.size(F.split("value", ",", -1)) == 5).where(F.col("value").rlike("^[1-9][0-9]*,"))
    mismatched = plain.join(encoded.withColumnRenamed("value", "encoded"), "record_id").where(
        F.col("value") != F.col("encoded"))
    assert plain.count() > 0 and mismatched.count() == 0


def test_top_ads_order_ties_by_integer_id(spark):
    # made-up clicks, including an ad id that is not a number
    t = millis(utc(2025, 3, 14, 10))
    values = ([f"{t},N,A,u,10"] * 5 + [f"{t},N,B,u,9"] * 5 + [f"{t},N,A,u,x"] * 5 + [f"{t},N,A,u,2"] * 4
              + [f"{t},N,A,u,1"] * 3 + [f"{t},S,A,u,1"] * 2)
    clicks = ad_clicks.parse_ad_clicks(ads_log(spark, values))
    rows = ad_analytics.area_top_ads(clicks).orderBy("area", "rank").collect()
    assert [(r.area, r.rank, r.ad_id, r.clicks) for r in rows] == [
        ("N", 1, "9", 5), ("N", 2, "10", 5), ("N", 3, "x", 5), ("S", 1, "1", 2)]
    entries = ad_analytics.area_top_ad_entries(ad_analytics.area_top_ads(clicks)).orderBy("field").collect()
    assert entries[0].hash_key == "area:ads:top3:2025-03-14"
    assert entries[0].value == '[{"9":5},{"10":5},{"x":5}]'


def test_last_hour_series(spark):
    times = [utc(2025, 3, 14, 10, 0, 29), utc(2025, 3, 14, 10, 0, 30), utc(2025, 3, 14, 10, 59, 1),
             utc(2025, 3, 14, 10, 59, 59), utc(2025, 3, 14, 11, 0, 29), utc(2025, 3, 14, 11, 0, 30)]
    clicks = ad_clicks.parse_ad_clicks(ads_log(spark, [f"{millis(t)},N,A,u,7" for t in times]))
    minutes = ad_analytics.last_hour_ad_clicks(clicks, utc(2025, 3, 14, 11, 0, 30))
    entries = ad_analytics.last_hour_entries(minutes).collect()
    assert [(e.field, e.value) for e in entries] == [("7", '[{"10:00":1},{"10:59":2},{"11:00":1}]')]


def test_blacklist_update_keeps_stored_times_and_is_stable(spark):
    t = millis(utc(2025, 3, 14, 10))
    values = [f"{t + i},N,A,u1,1" for i in range(4)] + [f"{t + 9},N,A,u2,1"] * 3 + [f"{t},N,A,u3,1"]
    clicks = ad_clicks.parse_ad_clicks(ads_log(spark, values))
    stored = spark.createDataFrame([("u2", None), ("u9", utc(2025, 3, 1))], "user_id string, banned_ts timestamp")
    merged = ad_analytics.blacklist_update(clicks, stored, threshold=2)
    got = {r.user_id: r.banned_ts for r in merged.collect()}
    assert got == {"u2": None, "u9": dt.datetime(2025, 3, 1), "u1": dt.datetime(2025, 3, 14, 10, 0, 0, 2000)}
    again = {r.user_id: r.banned_ts for r in ad_analytics.blacklist_update(clicks, merged, threshold=2).collect()}
    assert again == got


def _exact(df, keys, value):
    return {tuple(r[:-1]): r[-1] for r in df.select(*keys, value).distinct().groupBy(*keys).count().collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, scale):
    folder = data_folder(scale)
    est = ad_reports.run_approx_unique_users_per_ad_day(spark, folder).collect()
    clicks = ad_clicks.parse_ad_clicks(spark.read.parquet(f"{folder}/ads_log.parquet"))
    exact = _exact(clicks, ["day", "ad_id"], "user_id")
    assert len(est) == len(exact)
    for r in est:
        truth = exact[(r.day, r.ad_id)]
        if truth < 20:
            assert r.users_estimate == truth
        assert abs(r.users_estimate - truth) <= 0.05 * truth
    sessions = action_reports.run_approx_sessions_per_category(spark, folder).collect()
    actions = spark.read.parquet(f"{folder}/user_visit_action.parquet").where(
        F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1))
    exact = _exact(actions, ["click_category_id"], "session_id")
    assert len(sessions) == len(exact)
    for r in sessions:
        truth = exact[(r.click_category_id,)]
        assert abs(r.sessions_estimate - truth) <= 0.05 * truth
        if truth < 20:
            assert r.sessions_estimate == truth


def test_sketch_path_used_for_large_groups(spark):
    # three groups of 1,000, 20,000 and 80,000 distinct values, each seen twice
    sizes = {0: 1_000, 1: 20_000, 2: 80_000}
    parts = [spark.range(0, n).select(F.lit(g).alias("g"), F.col("id").cast("string").alias("v"))
             for g, n in sizes.items()]
    df = parts[0].unionByName(parts[1]).unionByName(parts[2])
    df = df.unionByName(df)
    rows = distinct_estimate(df, ["g"], "v", "n").collect()
    assert len(rows) == 3
    for r in rows:
        assert abs(r.n - sizes[r.g]) <= 0.05 * sizes[r.g], (r.g, r.n)
