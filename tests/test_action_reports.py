"""Category, session, conversion and area reports on hand-worked inputs."""

from fractions import Fraction

from pyspark.sql import functions as F

from shoplytics.functions.actions import id_list, parse_action_time
from shoplytics.functions.formatting import percent_text
from shoplytics.operators import area_products, categories, cohort, conversion
from shoplytics.operators.cohort import CohortBounds
from tests.builders import actions, cities, products, users


def category_vector(spark):
    return actions(spark, [
        {"session_id": "s1", "click_category_id": 1},                          # plain click
        {"session_id": "s1", "click_category_id": 1, "order_category_ids": "2"},  # click wins over order
        {"session_id": "s2", "order_category_ids": "1,2,2"},                   # repeated id
        {"session_id": "s2", "order_category_ids": "3", "pay_category_ids": "1"},  # order wins over pay
        {"session_id": "s3", "pay_category_ids": "2,3,"},                      # trailing comma
        {"session_id": "s3", "search_keyword": "phone"},                       # search is ignored
    ])


def test_category_counts_follow_action_kind(spark):
    rows = categories.category_action_counts(category_vector(spark)).collect()
    got = {r.category_id: (r.click_count, r.order_count, r.pay_count) for r in rows}
    assert got == {1: (2, 1, 0), 2: (0, 2, 1), 3: (0, 1, 1)}


def test_top_sessions_count_each_category_once_per_action(spark):
    df = category_vector(spark)
    def run(kinds):
        rows = categories.top_sessions_per_category(df, kinds=kinds, n_categories=2).collect()
        return {(r.category_id, r.session_id, r.action_count) for r in rows}
    assert run(("click", "order", "pay")) == {(1, "s1", 2), (1, "s2", 1), (2, "s2", 1), (2, "s3", 1)}
    assert run(("order", "pay")) == {(1, "s2", 1), (2, "s2", 1), (2, "s3", 1)}
    assert run(("click",)) == {(1, "s1", 2)}


def test_top_categories_break_ties_by_id(spark):
    df = actions(spark, [{"click_category_id": c} for c in (5, 3, 5, 3, 9)])
    rows = categories.top_categories(df, n=2).collect()
    assert [(r.rank, r.category_id) for r in rows] == [(1, 3), (2, 5)]


def test_id_lists_drop_blank_and_bad_tokens(spark):
    # made-up id lists with deliberately broken tokens
    df = spark.createDataFrame([(" 1, 2,,x,3 ,",), ("",), (None,), ("+4,-5,99999999999999999999",)], "s string")
    got = [r[0] for r in df.select(id_list("s")).collect()]
    assert got == [[1, 2, 3], [], None, [4, -5]]


def test_action_time_accepts_blank_or_t_only(spark):
    # made-up times, some deliberately impossible
    df = spark.createDataFrame([("2025-03-01 10:00:00",), ("2025-03-01T10:00:00",), ("2025-02-30 10:00:00",),
                                ("2025-03-01 24:00:00",), ("2025-3-1 10:00:00",), (None,)], "s string")
    got = [r[0] is not None for r in df.select(parse_action_time("s")).collect()]
    assert got == [True, True, False, False, False, False]


def test_percent_rounds_half_to_even_exactly(spark):
    pairs = [(n, d) for d in range(1, 161) for n in range(0, d + 1)]
    # large counts with ties and near-ties
    pairs += [(1, 20_000), (3, 80_000), (1_234_567, 987_654_321), (500_000_001, 1_000_000_000),
              (4_999_999, 100_000_000_000), (123_456_789_012, 987_654_321_098), (7, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.p for r in df.select("n", "d", percent_text(F.col("n"), F.col("d")).alias("p")).collect()}
    assert len(got) == len(set(pairs))
    for (n, d), text in got.items():
        hundredths = Fraction(n * 10000, d)
        whole = int(hundredths)
        rest = hundredths - whole
        if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and whole % 2 == 1):
            whole += 1
        assert text == f"{whole // 100}.{whole % 100:02d}%", (n, d, text)
    assert got[(1, 32)] == "3.12%"


def test_conversion_skips_off_flow_pages_unless_strict(spark):
    sessions = {"a": [1, 9, 2, 3], "b": [1, 2, 1], "c": [3, 1]}
    rows = []
    for sid, pages in sessions.items():
        for i, p in enumerate(pages):
            rows.append({"session_id": sid, "page_id": p, "action_time": f"2025-03-05 10:00:{i:02d}"})
    rows.append({"session_id": "a", "page_id": 2, "action_time": None})  # unreadable time: ignored
    df = actions(spark, rows)
    loose = {r.step: (r.transitions, r.from_actions, r.rate)
             for r in conversion.page_conversion(df, (1, 2, 3, 4)).collect()}
    assert loose == {"1->2": (2, 4, "50.00%"), "2->3": (1, 2, "50.00%")}
    strict = {r.step: (r.transitions, r.rate)
              for r in conversion.page_conversion(df, (1, 2, 3, 4), strict=True).collect()}
    assert strict == {"1->2": (1, "25.00%"), "2->3": (1, "50.00%")}


def test_conversion_orders_t_times_with_blank_times(spark):
    df = actions(spark, [{"page_id": 2, "action_time": "2025-03-05T10:00:02"},
                         {"page_id": 1, "action_time": "2025-03-05 10:00:01"}])
    rows = conversion.page_transition_counts(df).collect()
    assert [(r.from_page, r.to_page, r.transitions) for r in rows] == [(1, 2, 1)]


def test_cohort_multiplies_repeated_users_and_drops_unknown(spark):
    df = actions(spark, [{"user_id": 1, "date": "2025-03-03"}, {"user_id": 2, "date": "2025-03-04"},
                         {"user_id": 3, "date": "2025-03-04"}, {"user_id": 1, "date": "2025-03-13"}])
    us = users(spark, [(1, "u1", "n", 30, "p", "g"), (1, "u1", "n", 31, "q", "g"),
                       (2, "u2", "n", None, "p", "g")])
    bounds = CohortBounds("2025-03-03", "2025-03-12", 20, 50)
    got = [r.user_id for r in cohort.cohort_actions(df, us, bounds).collect()]
    assert sorted(got) == [1, 1]
    # without bounds: two actions of user 1 twice each, and user 2 once
    assert cohort.cohort_actions(df, us, CohortBounds()).count() == 5


def share_input(spark, counts: dict):
    rows = []
    for city_id, n in counts.items():
        rows += [{"click_product_id": 7, "click_category_id": 1, "city_id": city_id}] * n
    return actions(spark, rows)


def test_share_remark_vectors(spark):
    cs = cities(spark, [(1, "A", "X"), (2, "B", "X"), (3, "C", "X")])
    ps = products(spark, [(7, "thing", None)])
    cases = [({1: 5, 2: 3, 3: 2}, "A:50.00%, B:30.00%, 其他:20.00%"),
             ({1: 1, 2: 1, 3: 1}, "A:33.33%, B:33.33%, 其他:33.33%"),
             ({1: 4, 2: 1}, "A:80.00%, B:20.00%, 其他:0.00%"),
             ({1: 31, 2: 1}, "A:96.88%, B:3.12%, 其他:0.00%"),
             ({1: 1}, "A:100.00%, 其他:0.00%"),
             ({1: 2, 9: 5}, "A:100.00%, 其他:0.00%")]  # city 9 is unknown and drops out
    for counts, expected in cases:
        rows = area_products.city_share_remark(share_input(spark, counts), cs, ps).collect()
        assert [r.city_remark for r in rows] == [expected], counts


def test_area_rank_keeps_ties(spark):
    cs = cities(spark, [(1, "A", "X")])
    ps = products(spark, [(i, f"p{i}", None) for i in range(1, 6)] + [(6, "p1", None)])
    def run(counts):
        rows = []
        for pid, n in counts.items():
            rows += [{"click_product_id": pid, "city_id": 1}] * n
        return sorted((r.product_name, r.rank) for r in
                      area_products.area_top_products(actions(spark, rows), cs, ps).collect())
    assert run({1: 5, 2: 4, 3: 3, 4: 3, 5: 2}) == [("p1", 1), ("p2", 2), ("p3", 3), ("p4", 3)]
    # products 1 and 6 share a name and merge
    assert run({1: 2, 6: 2, 2: 3, 3: 1}) == [("p1", 1), ("p2", 2), ("p3", 3)]


def test_transitions_across_time_slices_match_brute_force(spark):
    import random
    rng = random.Random(7)
    rows, expected_pairs = [], {}
    for sid in ("long", "short", "gap"):
        times = sorted(rng.randrange(0, 6 * 3600) for _ in range(60 if sid == "long" else 5))
        if sid == "gap":
            times = [10, 20, 5 * 3600 + 1]  # hours 1-4 empty
        seq = []
        for t in times:
            page = rng.randrange(1, 5)
            stamp = f"2025-03-05 {t // 3600:02d}:{t % 3600 // 60:02d}:{t % 60:02d}"
            seq.append((stamp, page))
            rows.append({"session_id": sid, "page_id": page,
                         "action_time": stamp.replace(" ", "T") if page == 3 else stamp})
        seq.sort()
        for (_, a), (_, b) in zip(seq, seq[1:]):
            expected_pairs[(a, b)] = expected_pairs.get((a, b), 0) + 1
    got = {(r.from_page, r.to_page): r.transitions
           for r in conversion.page_transition_counts(actions(spark, rows)).collect()}
    assert got == expected_pairs
