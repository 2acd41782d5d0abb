"""Tables stored in many files, records at the edge of what parses, and stores that outlive a run."""

import os
from collections import Counter

import pytest

from shoplytics import session
from shoplytics.operators import ad_clicks, conversion, shopper_journeys
from shoplytics.plans import stream_jobs, table_jobs
from shoplytics.sources import keyvalue
from tests.builders import actions, ads_log, text_lines
from tests.compare import data_folder


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def in_parts(spark, scratch_dir):
    """The smallest data set with its streamed tables cut into three files each."""
    folder = os.path.join(scratch_dir, "in-parts")
    for name in ("ads_log", "text_lines", "banned_users"):
        spark.read.parquet(f"{data_folder('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", ["running_word_count", "sliding_word_count", "ad_click_totals_stream", "last_hour_stream"])
def test_streams_read_tables_stored_in_parts(spark, in_parts, job, monkeypatch):
    monkeypatch.setattr(stream_jobs, "FILES_PER_BATCH", 1)
    run = getattr(stream_jobs, f"run_{job}")
    found = rows(run(spark, in_parts))
    assert found and found == rows(run(spark, data_folder("sf0.001")))


def test_every_record_is_parsed_or_quarantined(spark):
    far = str(253_402_300_800_000)  # the year 10000
    log = ads_log(spark, ["1" * 20 + ",a,c,u,1", far + ",a,c,u,1", "0,a,c,u,1", None, "x,a,c,u,1", "1,a"])
    assert {r.record_id for r in ad_clicks.parse_ad_clicks(log).select("record_id").collect()} == {2, 3}
    bad = {r.record_id: r.reason for r in ad_clicks.quarantine_ad_lines(log).collect()}
    assert bad == {1: "bad_timestamp", 4: "null_value", 5: "bad_timestamp", 6: "too_few_fields"}
    with pytest.raises(ad_clicks.MalformedMessage):
        ad_clicks.parse_ad_clicks_strict(log.where("record_id = 1"))


def test_views_logged_twice_over_several_hours(spark):
    views = [{"session_id": f"s{s}", "page_id": h, "action_time": f"2025-03-05 {h:02d}:00:00"}
             for s in range(40) for h in range(1, 5) for _ in range(2)]
    found = {(r.from_page, r.to_page): (r.transitions, r.from_actions)
             for r in conversion.page_transition_counts(actions(spark, views)).collect()}
    assert found == {(1, 1): (40, 80), (1, 2): (40, 80), (2, 2): (40, 80), (2, 3): (40, 80),
                     (3, 3): (40, 80), (3, 4): (40, 80), (4, 4): (40, 80)}


def test_hashes_without_entries_are_removed(spark):
    class Store(dict):
        def delete(self, key):
            self.pop(key, None)

        def close(self):
            pass

    store = Store(last_hour={"7": "[]"}, other={"1": "2"})
    nothing = spark.createDataFrame([], "hash_key string, field string, value string")
    keyvalue.publish_entries(nothing, lambda: store, replace=True, hash_keys=["last_hour"])
    assert store == {"other": {"1": "2"}}


def test_bans_of_earlier_logs_stay_stored(spark, scratch_dir):
    def run(name: str, user: str) -> set:
        folder = os.path.join(scratch_dir, name)
        ads_log(spark, [f"{i},a,c,{user},1" for i in range(101)]).write.parquet(f"{folder}/ads_log.parquet")
        spark.read.parquet(f"{data_folder('sf0.001')}/banned_users.parquet").limit(0).write.parquet(f"{folder}/banned_users.parquet")
        return {r.user_id for r in table_jobs.run_blacklist_update(spark, folder).collect()}

    assert run("bans-a", "first-bot") == {"first-bot"}
    assert run("bans-b", "second-bot") == {"second-bot"}
    assert {"first-bot", "second-bot"} <= {r.user_id for r in spark.table(table_jobs.BLACKLIST_TABLE).collect()}


def test_a_cluster_needs_shared_storage():
    class Session:
        def __init__(self, master):
            self.sparkContext = self
            self.master = master
            self.conf = {"spark.sql.warehouse.dir": "file:/somewhere"}

        def getCheckpointDir(self):
            return None

        def setCheckpointDir(self, path):
            self.path = path

    assert session.checkpoint_root(Session("local[4]")) == "file:/somewhere/_checkpoints"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session("yarn"))


def test_running_word_count_of_one_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "one-part")
    text_lines(spark, [(0, "a b a")]).coalesce(1).write.parquet(f"{folder}/text_lines.parquet")
    assert {tuple(r)[0] for r in stream_jobs.run_running_word_count(spark, folder).collect()} == {"a", "b"}


def test_funnel_needs_its_steps_in_order(spark):
    def act(session_id, minute, **what):
        return {"session_id": session_id, "action_time": f"2025-03-05 10:{minute:02d}:00", **what}

    log = [act("a", 1, click_category_id=5), act("a", 2, order_category_ids="5,5,x"), act("a", 3, pay_category_ids="5"),
           act("b", 1, order_category_ids="5"), act("b", 2, click_category_id=5), act("b", 3, pay_category_ids="5"),
           act("c", 1, click_category_id=5), act("c", 2, pay_category_ids="5"), act("c", 3, order_category_ids="5")]
    assert [tuple(r) for r in shopper_journeys.category_funnel(actions(spark, log)).collect()] == [(1, 5, 3, 2, 1)]
