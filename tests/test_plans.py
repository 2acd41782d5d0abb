"""Physical plans: no Python evaluation, no Cartesian products, filters and
columns reach the scan, and per-group top-n is limited before the shuffle."""

import contextlib
import io

import pytest

from shoplytics.plans import action_reports, ad_reports
from tests.compare import data_folder


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


ALL_BATCH = [(m, n) for m in (action_reports, ad_reports) for n in dir(m)
             if n.startswith("run_") and n != "run_parse_ad_clicks_strict"]


@pytest.mark.parametrize("module,name", ALL_BATCH, ids=[n for _, n in ALL_BATCH])
def test_no_python_or_cartesian_operators(spark, module, name):
    plan = plan_text(getattr(module, name)(spark, data_folder("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} plans {banned}"


def test_arrival_window_reaches_the_scan(spark):
    plan = plan_text(ad_reports.run_last_hour_by_arrival(spark, data_folder("sf0.001")))
    assert "GreaterThanOrEqual(arrival_ts" in plan and "LessThan(arrival_ts" in plan
    assert "ReadSchema: struct<arrival_ts:timestamp,value:string>" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(action_reports.run_top_categories(spark, data_folder("sf0.001")))
    assert "ReadSchema: struct<click_category_id:bigint,order_category_ids:string,pay_category_ids:string>" in plan


@pytest.mark.parametrize("name", ["run_top_sessions_per_category", "run_daily_top_categories"])
def test_top_n_per_group_is_limited_before_the_shuffle(spark, name):
    plan = plan_text(getattr(action_reports, name)(spark, data_folder("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_ad_ranking_and_ban_times_are_limited_before_the_shuffle(spark):
    for fn in (ad_reports.run_area_top_ads, ad_reports.run_blacklist_update):
        plan = plan_text(fn(spark, data_folder("sf0.001")))
        assert "WindowGroupLimit" in plan, fn.__name__
