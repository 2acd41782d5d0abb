"""Results do not depend on row order or on how the input is partitioned."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplytics.operators import categories, conversion
from tests.builders import actions


def action_rows():
    page = st.integers(min_value=1, max_value=8)
    cat = st.one_of(st.just(-1), st.integers(min_value=1, max_value=6), st.none())
    ids = st.one_of(st.none(), st.lists(st.sampled_from(["1", "2", " 3", "x", "", "4 "]), max_size=4)
                    .map(",".join))
    second = st.integers(min_value=0, max_value=7200)
    row = st.fixed_dictionaries({
        "session_id": st.sampled_from(["a", "b", "c"]), "page_id": page, "click_category_id": cat,
        "order_category_ids": ids, "pay_category_ids": ids,
        "action_time": second.map(lambda s: f"2025-03-05 {s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}"),
    })
    return st.lists(row, min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(rows=action_rows(), parts=st.integers(min_value=1, max_value=5))
def test_reports_ignore_order_and_partitioning(spark, rows, parts):
    df = actions(spark, rows)
    shuffled = actions(spark, list(reversed(rows))).repartition(parts)
    for report in (lambda d: categories.top_categories(d, n=3),
                   lambda d: categories.top_sessions_per_category(d, n_categories=3, n_sessions=2),
                   lambda d: conversion.page_conversion(d, (1, 2, 3, 4)),
                   lambda d: conversion.page_transition_counts(d)):
        assert sorted(report(df).collect()) == sorted(report(shuffled).collect())
    counts = categories.category_action_counts(df).agg(F.sum("click_count")).first()[0] or 0
    clicks = sum(1 for r in rows if r["click_category_id"] not in (None, -1))
    assert counts == clicks
