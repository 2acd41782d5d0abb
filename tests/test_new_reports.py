"""Reports by session, audience, city share, peak hour and trend on small made-up rows, and in every time zone."""

import datetime as dt
from collections import Counter

import pytest

from shoplytics.functions.share_remark import register_share_remark
from shoplytics.operators import ad_analytics, area_products, trending
from shoplytics.operators.ad_clicks import parse_ad_clicks
from shoplytics.operators.audience import audience_report
from shoplytics.plans import action_reports, ad_reports, shopper_reports, table_jobs
from shoplytics.sources.tables import read_table
from tests.builders import actions, ads_log, cities, millis, products, users, utc
from tests.compare import data_folder


def test_session_reports_need_no_shuffle(spark):
    sessions = table_jobs.run_session_table(spark, data_folder("sf0.001"))
    assert sessions.agg({"actions": "sum"}).first()[0] == read_table(spark, data_folder("sf0.001"), "user_visit_action").count()
    stored = spark.table(table_jobs.SESSION_ACTIONS_TABLE)
    report = stored.groupBy("session_id").count().join(spark.table(table_jobs.SESSIONS_TABLE), "session_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert report.where("count != actions").count() == 0


def test_share_remark_in_sql_matches_the_report(spark):
    register_share_remark(spark)
    names = ("user_visit_action", "city_info", "product_info")
    acts, towns, goods = (read_table(spark, data_folder("sf0.001"), name) for name in names)
    found = spark.sql("""SELECT area, product_name, share_remark(city_name) AS city_remark
        FROM {acts} a JOIN {towns} USING (city_id) JOIN {goods} ON click_product_id = product_id
        WHERE click_product_id >= 0 GROUP BY area, product_name""", acts=acts, towns=towns, goods=goods)
    wanted = area_products.city_share_remark(acts, towns, goods).select("area", "product_name", "city_remark")
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, wanted.collect()))


def test_share_remark_of_odd_groups(spark):
    register_share_remark(spark)
    rows = [("none", None), ("one", "A"), *[("tie", c) for c in "BA"], *[("eighths", c) for c in "AAAAAAAB"], *[("half", c) for c in "A" * 31 + "B"]]
    found = dict(spark.sql("SELECT k, share_remark(v) FROM {t} GROUP BY k", t=spark.createDataFrame(rows, "k string, v string")).collect())
    assert found == {"none": "其他:100.00%", "one": "A:100.00%, 其他:0.00%", "tie": "A:50.00%, B:50.00%, 其他:0.00%",
                     "eighths": "A:87.50%, B:12.50%, 其他:0.00%", "half": "A:96.88%, B:3.12%, 其他:0.00%"}


def test_audience_tells_unknown_values_from_subtotals(spark):
    people = users(spark, [(1, "a", None, 20, " Student", "M"), (1, "a", None, 21, "clerk", "male "), (2, "b", None, 30, None, ""), (2, "b", None, 30, "unknown", "Female")])
    towns = cities(spark, [(1, "X", "North"), (2, "Y", "South"), (3, "Z", "")])
    log = actions(spark, [{"user_id": 1, "city_id": 1, "click_category_id": 5}, {"user_id": 1, "city_id": 2, "order_category_ids": "5"},
                          {"user_id": 2, "city_id": 3, "pay_category_ids": "5"}, {"user_id": 3, "city_id": 99, "click_category_id": 5}])
    found = {tuple(r)[:4]: tuple(r)[4:] for r in audience_report(log, people, towns).collect()}
    assert found["", "all", "all", "all"] == (3, 2, 1, 1)
    assert found["area", "unknown", "all", "all"] == (2, 1, 0, 1)
    assert found["gender", "all", "male", "all"] == (1, 1, 1, 0)
    assert found["gender,professional", "all", "female", "unknown"] == (1, 0, 0, 1)
    assert found["area,gender,professional", "South", "male", "clerk"] == (1, 0, 1, 0)


def test_busiest_hours_match_every_span(spark):
    start = utc(2025, 3, 14, 23, 0, 0)
    at = [start + dt.timedelta(seconds=s) for s in (0, 5, 6, 3599, 3600, 3605, 3606, 7300, 90_000, 90_001)]
    clicks = parse_ad_clicks(ads_log(spark, [f"{millis(t)},a,c,u,{ad}" for ad in "12" for t in (at if ad == "1" else at[-2:])]))
    found = {r.ad_id: (r.peak_clicks, r.hour_end.replace(tzinfo=dt.timezone.utc), r.clicks) for r in ad_analytics.ad_peak_hours(clicks).collect()}

    def busiest(times):
        ends = [start + dt.timedelta(seconds=s) for s in range(6, 100_000, 6)]
        counts = [sum(e - dt.timedelta(hours=1) <= t < e for t in times) for e in ends]
        return max(counts), ends[counts.index(max(counts))], len(times)

    assert found == {"1": busiest(at), "2": busiest(at[-2:])}


def test_trends_of_a_week_from_stored_days(spark):
    acts = read_table(spark, data_folder("sf0.01"), "user_visit_action")
    found = table_jobs.run_weekly_trending_products(spark, data_folder("sf0.01")).collect()
    exact = Counter()
    for r in acts.where("click_product_id >= 0").groupBy("date", "click_product_id").count().collect():
        day = dt.date.fromisoformat(r.date)
        exact.update({(day + dt.timedelta(days=i), r.click_product_id): r["count"] for i in range(7)})
    for day in {r.day for r in found}:
        clicks = {p: n for (d, p), n in exact.items() if d == day}
        listed = {r.product_id: r.clicks_estimate for r in found if r.day == day}
        total = sum(clicks.values())
        assert len(listed) == 20 and all(abs(clicks[p] - n) <= 0.001 * total for p, n in listed.items())
        assert max(n for p, n in clicks.items() if p not in listed) <= min(clicks[p] for p in listed) + 0.002 * total


def test_few_tracked_products_keep_the_stated_error(spark):
    log = actions(spark, [{"click_category_id": 1, "click_product_id": p} for p in range(1, 60) for _ in range(600 // p)])
    clicks = Counter({p: 600 // p for p in range(1, 60)})
    for r in trending.trending_products(trending.daily_product_summaries(log, 24), n=3, tracked=24).where("day = '2025-03-05'").collect():
        assert abs(r.clicks_estimate - clicks[r.product_id]) <= 3.5 / 32 * sum(clicks.values())


def test_loading_a_day_again_replaces_only_that_day(spark):
    def load(rows):
        return {tuple(r) for r in table_jobs.replace_parts(spark.createDataFrame(rows, "day date, n int"), "some_days").select("day", "n").collect()}

    one, two = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    load([(one, 1), (two, 2)])
    assert load([(two, 3)]) == {(one, 1), (two, 3)}


ZONED = [(module, name) for module in (action_reports, ad_reports, shopper_reports) for name in vars(module)
         if name.startswith("run_") and name not in ("run_parse_ad_clicks_strict", "run_product_recommendations", "run_related_products")]


@pytest.mark.parametrize("module,name", ZONED, ids=[name for _, name in ZONED])
def test_reports_are_the_same_in_every_time_zone(spark, module, name):
    def digest(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = getattr(module, name)(spark, data_folder("sf0.001"))
            return df.selectExpr("count(*)", f"sum(CAST(xxhash64({', '.join(f'`{c}`' for c in df.columns)}) AS DECIMAL(38, 0)))").first()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    assert digest("America/New_York") == digest("UTC")
