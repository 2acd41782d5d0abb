"""Catalog jobs: replaced tables equal their inputs, reruns change nothing,
and every raw action is either loaded or quarantined."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from shoplytics.plans import batch_report, table_jobs
from shoplytics.sources import keyvalue
from shoplytics.sources.tables import SchemaMismatch, check_schema, read_table
from shoplytics.schemas import USER_INFO
from tests.compare import data_folder


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_accounts_for_every_row_and_reruns_cleanly(spark):
    folder = data_folder("odd")
    raw = read_table(spark, folder, "user_visit_action")
    loaded = table_jobs.run_ingest_user_actions(spark, folder)
    first = multiset(loaded)
    quarantined = spark.table(table_jobs.ACTIONS_QUARANTINE_TABLE)
    assert len(first) + quarantined.count() == raw.count()
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= {
        "missing_action_time", "bad_action_time"}
    assert multiset(table_jobs.run_ingest_user_actions(spark, folder)) == first
    partitions = spark.sql(f"SHOW PARTITIONS {table_jobs.ACTIONS_TABLE}").count()
    assert partitions == raw.select("date").distinct().count()


def test_dimension_tables_equal_inputs(spark):
    folder = data_folder("odd")
    counts = {r.table_name: r.row_count for r in table_jobs.run_refresh_dimension_tables(spark, folder).collect()}
    for name in table_jobs.DIMENSION_TABLES:
        raw = read_table(spark, folder, name)
        assert counts[name] == raw.count()
        assert multiset(spark.table(name)) == multiset(raw)


def test_schema_check_names_the_problem(spark):
    bad = spark.createDataFrame([(1, "u")], "user_id string, username string")
    try:
        check_schema(bad, USER_INFO, "user_info")
    except SchemaMismatch as err:
        assert "user_id is string" in str(err) and "missing column age" in str(err)
    else:
        raise AssertionError("schema mismatch not reported")


def test_blacklist_update_rerun_changes_nothing(spark):
    folder = data_folder("sf0.001")
    first = multiset(table_jobs.run_blacklist_update(spark, folder))
    assert multiset(table_jobs.run_blacklist_update(spark, folder)) == first
    stored = {r.user_id for r in read_table(spark, folder, "banned_users").collect()}
    assert stored <= {r[0] for r in first}


def test_batch_report_replaces_four_tables(spark):
    folder = data_folder("sf0.001")
    summary = {r.table_name: r for r in batch_report.run_report(spark, folder, task_id="t1").collect()}
    assert set(summary) == {batch_report.CATEGORY_TABLE, batch_report.SESSION_TABLE,
                            batch_report.CONVERSION_TABLE, batch_report.AREA_TABLE}
    batch_report.run_report(spark, folder, task_id="t2")
    for name in summary:
        tasks = {r.task_id for r in spark.table(name).select("task_id").distinct().collect()}
        assert tasks == {"t2"}
        assert spark.table(name).count() == summary[name].row_count


class FileHashClient:
    """A stand-in for a key-value server: each call appends a JSON line to a file."""

    def __init__(self, path):
        self.path = path

    def _log(self, *entry):
        with open(self.path, "a", encoding="utf-8") as f:
            f.write(json.dumps(entry) + "\n")

    def hset(self, key, mapping):
        self._log("hset", key, mapping)

    def delete(self, key):
        self._log("delete", key)

    def rename(self, src, dst):
        self._log("rename", src, dst)

    def close(self):
        pass


def replay(path):
    store = {}
    with open(path, encoding="utf-8") as f:
        for line in f:
            op, *args = json.loads(line)
            if op == "hset":
                store.setdefault(args[0], {}).update(args[1])
            elif op == "delete":
                store.pop(args[0], None)
            elif op == "rename":
                store[args[1]] = store.pop(args[0], {})
    return store


def test_publish_entries_replaces_whole_hashes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="kv-"), "log.jsonl")

    def make():
        return FileHashClient(path)

    first = spark.createDataFrame([("h", "a", "1"), ("h", "b", "2")], "hash_key string, field string, value string")
    keyvalue.publish_entries(first, make, replace=True)
    keyvalue.publish_entries(first, make, replace=True)  # a replay leaves the same hash
    assert replay(path) == {"h": {"a": "1", "b": "2"}}
    second = spark.createDataFrame([("h", "b", "3")], "hash_key string, field string, value string")
    keyvalue.publish_entries(second, make, replace=True)
    assert replay(path) == {"h": {"b": "3"}}
    keyvalue.publish_entries(first.where(F.col("field") == "a"), make)
    assert replay(path) == {"h": {"a": "1", "b": "3"}}


def test_publish_members_adds_each_value(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="kv-"), "log.jsonl")

    class SetClient(FileHashClient):
        def sadd(self, key, *members):
            self._log("sadd", key, list(members))

    def make():
        return SetClient(path)

    df = spark.createDataFrame([("u1",), ("u2",), (None,), ("u1",)], "user_id string")
    keyvalue.publish_members(df, "user_id", make)
    members = set()
    with open(path, encoding="utf-8") as f:
        for line in f:
            op, key, values = json.loads(line)
            assert (op, key) == ("sadd", "blacklist")
            members.update(values)
    assert members == {"u1", "u2"}


def test_register_views_for_sql(spark):
    from shoplytics.sources.tables import register_views
    folder = data_folder("sf0.001")
    assert register_views(spark, folder, ["city_info", "banned_users"]) == ["city_info", "banned_users"]
    assert spark.sql("SELECT count(*) FROM city_info").first()[0] == read_table(spark, folder, "city_info").count()


def test_upsert_blacklist_in_place_is_stable(spark):
    from shoplytics.operators import ad_clicks
    from shoplytics.sources.catalog import replace_table
    folder = data_folder("sf0.001")
    replace_table(read_table(spark, folder, "banned_users"), "stored_blacklist")
    clicks = ad_clicks.parse_ad_clicks(read_table(spark, folder, "ads_log"))
    first = multiset(table_jobs.upsert_blacklist(spark, clicks, "stored_blacklist", threshold=5))
    assert len(first) > read_table(spark, folder, "banned_users").count()
    assert multiset(table_jobs.upsert_blacklist(spark, clicks, "stored_blacklist", threshold=5)) == first


def test_read_catalog_table_checks_the_schema(spark):
    from shoplytics.sources.catalog import replace_table
    from shoplytics.sources.tables import read_catalog_table
    folder = data_folder("sf0.001")
    replace_table(read_table(spark, folder, "city_info"), "cities_copy")
    assert read_catalog_table(spark, "cities_copy", "city_info").count() == read_table(spark, folder, "city_info").count()
    try:
        read_catalog_table(spark, "cities_copy", "user_info")
    except SchemaMismatch:
        pass
    else:
        raise AssertionError("a table of another shape was accepted")


def test_jdbc_writer_rejects_unknown_modes(spark):
    import pytest
    from shoplytics.sources.jdbc import JdbcTarget, write_jdbc
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError, match="unknown JDBC delivery mode"):
        write_jdbc(df, JdbcTarget(url="jdbc:none://nowhere"), "t", mode="append")
