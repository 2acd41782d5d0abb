"""Shopper models judged on what they have not seen, and on small made-up rows."""

import datetime as dt

import numpy as np

from shoplytics.operators import shopper_models
from shoplytics.plans import shopper_reports, table_jobs
from shoplytics.sources.tables import read_table
from tests.builders import actions
from tests.compare import data_folder


def told_apart(chance, bought):
    """The share of pairs of a buyer and another user in which the buyer has the higher chance; ties count half."""
    order = np.sort(chance[~bought])
    below, upto = np.searchsorted(order, chance[bought], "left"), np.searchsorted(order, chance[bought], "right")
    return float((below + upto).mean() / 2 / len(order))


def test_chances_hold_in_the_days_after(spark):
    log = read_table(spark, data_folder("sf0.1"), "user_visit_action").toPandas()
    found = shopper_reports.run_likely_buyers(spark, data_folder("sf0.1")).toPandas().sort_values(["chance", "user_id"])
    earlier = log[log["date"] < "2025-03-11"]
    orders = (log["click_category_id"].isna() | (log["click_category_id"] == -1)) & log["order_category_ids"].notna()
    buyers = set(log[orders & log["date"].between("2025-03-11", "2025-03-14")]["user_id"])
    assert set(found["user_id"]) == set(earlier["user_id"]) and found["user_id"].is_unique
    bought = found["user_id"].isin(buyers).to_numpy()
    plain = found["user_id"].map(earlier.groupby("user_id")["session_id"].nunique()).to_numpy()
    assert told_apart(found["chance"].to_numpy(), bought) >= told_apart(plain, bought) - 0.03
    gaps = [abs(found["chance"].to_numpy()[g].mean() - bought[g].mean()) for g in np.array_split(np.arange(len(found)), 10)]
    assert max(gaps) <= 0.1, gaps


def test_nobody_or_everybody_ordered(spark):
    log = actions(spark, [{"user_id": u, "date": "2025-03-09", "action_time": None} for u in (1, 2)])
    assert sorted(map(tuple, shopper_models.likely_buyers(log, "2025-03-11").collect())) == [(1, 0.5), (2, 0.5)]


def test_segments_are_compact(spark):
    found = shopper_reports.run_shopper_segments(spark, data_folder("sf0.01")).toPandas()
    logs = np.log1p(found[list(shopper_models.COUNTS)].to_numpy(float))
    measures = (logs - logs.mean(axis=0)) / logs.std(axis=0)
    assert set(found["segment"]) == {1, 2, 3, 4, 5}

    def cost(centres):
        far = ((measures[:, None] - centres) ** 2).sum(axis=2)
        return far.min(axis=1).sum(), far.argmin(axis=1)

    own = np.stack([measures[found["segment"] == s].mean(axis=0) for s in range(1, 6)])
    total, nearest = cost(own)
    assert (nearest + 1 == found["segment"]).mean() >= 0.99
    draw = np.random.default_rng(1)
    for _ in range(30):
        centres = measures[draw.choice(len(measures), 5, replace=False)]
        for _ in range(60):
            _, near = cost(centres)
            centres = np.stack([measures[near == s].mean(axis=0) if (near == s).any() else centres[s] for s in range(5)])
        assert total <= 1.1 * cost(centres)[0]


def test_a_load_that_comes_twice_or_late(spark, monkeypatch):
    for name in ("CATEGORY_LOADS_TABLE", "CATEGORY_TOTALS_TABLE"):
        monkeypatch.setattr(table_jobs, name, f"late_{name.lower()}")
    first = actions(spark, [{"date": "2025-03-05", "click_category_id": 7}, {"date": "2025-03-05", "order_category_ids": "7,7,x"}])
    late = actions(spark, [{"date": "2025-03-06", "click_category_id": 7}, {"date": "2025-03-06", "action_time": "soon", "click_category_id": 7}])
    day = dt.date(2025, 3, 5)
    assert [tuple(r) for r in table_jobs.load_categories(first).collect()] == [(day, 7, 1, 2, 0, "2025-03-05", 0)]
    for load in (late, late, first):
        assert [tuple(r) for r in table_jobs.load_categories(load).collect()] == [(day, 7, 2, 2, 0, "2025-03-06", 1)]


def test_segments_of_equal_users(spark):
    log = actions(spark, [{"user_id": u, "session_id": f"s{u}"} for u in range(8)])
    assert {r.user_id for r in shopper_models.shopper_segments(log).collect()} == set(range(8))
