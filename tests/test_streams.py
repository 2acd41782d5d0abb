"""Streams over several micro-batches give the batch answer, in whatever order and portions the log is read,
and survive restarts; the blacklist loop matches a step-by-step simulation."""

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shoplytics.functions.ads import MAX_MILLIS
from shoplytics.operators import ad_analytics, ad_clicks, words
from shoplytics.plans import result_sql
from shoplytics.schemas import ADS_LOG
from shoplytics.session import stream_session
from shoplytics.sources.tables import read_table, read_table_stream
from shoplytics.streaming import ad_job, ad_streams, blacklist_stream, click_streams, text_streams
from shoplytics.streaming.results import StreamFolders
from tests.builders import millis, utc
from tests.compare import assert_same_rows, data_folder

TO_THE_END = {"availableNow": True}
LOG_SCHEMA = pa.schema([("record_id", pa.int64()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("arrival_ts", pa.timestamp("us", tz="UTC")), ("value", pa.string())])


@pytest.fixture(scope="module")
def live(spark):
    """The session that streaming queries run in."""
    return stream_session(spark, 4)


def new_folders():
    run = tempfile.mkdtemp(prefix="stream-run-")
    return StreamFolders(os.path.join(run, "checkpoint"), os.path.join(run, "output"))


def split_table(scale: str, name: str, sort_column: str, parts: int) -> list[pa.Table]:
    table = pq.read_table(f"{data_folder(scale)}/{name}.parquet").sort_by(sort_column)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def by_partition(scale: str) -> list[pa.Table]:
    """The log as a queue stores it: one file a partition, each over the whole time."""
    table = pq.read_table(f"{data_folder(scale)}/ads_log.parquet")
    return [table.filter(pc.equal(table["partition"], p)) for p in table["partition"].unique()]


def write_parts(folder: str, name: str, tables, first: int = 0) -> str:
    """Write the parts as files the file source picks up in order (by modification time)."""
    base = 1_700_000_000
    for i, t in enumerate(tables):
        path = os.path.join(folder, f"{name}-{first + i:03d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (base + first + i, base + first + i))
    return folder


def written(name: str, tables) -> str:
    return write_parts(tempfile.mkdtemp(prefix="stream-src-"), name, tables)


def finish(*queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def forget_last_commit(checkpoint: str) -> None:
    """Make the query replay its last micro-batch, as after a crash before the commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def admitted_clicks(spark, scale):
    clicks = ad_clicks.parse_ad_clicks(read_table(spark, data_folder(scale), "ads_log"))
    return ad_analytics.blacklist_filter(clicks, read_table(spark, data_folder(scale), "banned_users"))


def test_totals_and_top_ads_across_batches_a_restart_and_a_replay(spark, live):
    parts = split_table("sf0.01", "ads_log", "arrival_ts", 4)
    folder, folders = written("ads_log", parts[:2]), new_folders()
    banned = read_table(live, data_folder("sf0.01"), "banned_users")

    def run():
        log = read_table_stream(live, folder, "ads_log", max_files_per_trigger=1)
        finish(ad_streams.start_totals(ad_streams.admitted_stream(log, banned), folders, TO_THE_END))

    assert ad_streams.totals_view(live, folders).count() == 0
    run()
    write_parts(folder, "ads_log", parts[2:], first=2)
    run()  # the restart resumes after the first two files
    forget_last_commit(folders.state("totals"))
    run()
    clicks = admitted_clicks(spark, "sf0.01")
    assert rows(ad_streams.totals_view(live, folders)) == rows(ad_analytics.ad_click_totals(clicks))
    assert rows(ad_streams.top_ads_view(live, folders)) == rows(ad_analytics.area_top_ad_entries(ad_analytics.area_top_ads(clicks)))


@pytest.mark.parametrize("cut", [lambda: split_table("sf0.001", "ads_log", "arrival_ts", 4), lambda: by_partition("sf0.001")])
def test_last_hour_stream_uses_the_newest_pane(spark, live, cut):
    folders = new_folders()
    banned = read_table(live, data_folder("sf0.001"), "banned_users")
    log = read_table_stream(live, written("ads_log", cut()), "ads_log", max_files_per_trigger=1)
    finish(ad_streams.start_last_hour(ad_streams.admitted_stream(log, banned), folders, TO_THE_END))
    clicks = admitted_clicks(spark, "sf0.001")
    newest = clicks.selectExpr("max(unix_seconds(click_ts))").first()[0]
    as_of = dt.datetime.fromtimestamp((newest // 6 + 1) * 6, dt.timezone.utc)
    expected = ad_analytics.last_hour_entries(ad_analytics.last_hour_ad_clicks(clicks, as_of))
    assert rows(ad_streams.last_hour_view(live, folders)) == rows(expected)


def simulate_blacklist(records, banned, threshold, seconds=2):
    """Step-by-step model of the loop: one logical batch at a time, in arrival order."""
    by_batch = defaultdict(list)
    for arrival, day, user, ad in records:
        by_batch[int(arrival.timestamp() // seconds)].append((day, user, ad))
    blacklist = {u: None for u in banned}
    counts = defaultdict(int)
    admitted = 0
    for lb in sorted(by_batch):
        for day, user, ad in by_batch[lb]:
            if user not in blacklist:
                counts[(day, user, ad)] += 1
                admitted += 1
        for (day, user, ad), n in counts.items():
            if n > threshold and user not in blacklist:
                blacklist[user] = dt.datetime.fromtimestamp((lb + 1) * seconds, dt.timezone.utc)
    return blacklist, admitted


def feedback_log(start):
    """Made-up clicks: u1 and u2 cross the threshold in different batches, u3 never does."""
    plan = [(0.1, "u1", "a1"), (0.2, "u1", "a1"), (0.3, "u1", "a1"), (0.4, "u2", "a1"), (0.5, "u2", "a1"),
            (0.6, "u2", "a2"), (2.1, "u1", "a2"), (2.2, "u2", "a1"), (3.9, "u2", "a1"), (4.5, "u2", "a3"),
            (4.6, "u3", "a1"), (4.7, "u3", "a1"), (86400.5, "u3", "a1"), (86400.6, "u4", "a9"),
            (86401.0, "u4", "a9"), (86402.0, "u4", "a9"), (86403.0, "u4", "a9"), (86404.0, " u5", "a1")]
    out = []
    for i, (offset, user, ad) in enumerate(plan):
        arrival = start + dt.timedelta(seconds=offset)
        out.append((i + 1, 0, i, arrival, f"{millis(arrival) - 500},N,C,{user},{ad}"))
    out.append((len(plan) + 1, 0, len(plan), start, None))  # a null message is dropped
    return out


@pytest.mark.parametrize("parts,order", [(1, "arrival_ts"), (4, "arrival_ts"), (7, "offset"), (18, "value")])
def test_blacklist_feedback_matches_simulation(live, parts, order):
    records = feedback_log(utc(2025, 3, 14, 0, 0, 0))
    table = pa.Table.from_pylist([dict(zip(ADS_LOG.names, r)) for r in records], schema=LOG_SCHEMA).sort_by([(order, "descending" if order == "value" else "ascending")])
    size = -(-table.num_rows // parts)
    folder = written("ads_log", [table.slice(i, size) for i in range(0, table.num_rows, size)])
    banned = live.createDataFrame([(" u5", None)], "user_id string, banned_ts timestamp")
    folders = new_folders()
    log = read_table_stream(live, folder, "ads_log", max_files_per_trigger=1)
    finish(blacklist_stream.start_feedback(log, banned, folders, TO_THE_END, threshold=2))
    got = {r.user_id: r.banned_from for r in blacklist_stream.blacklist_view(live, banned, folders).collect()}
    parsed = [(r[3], dt.date.fromtimestamp(int(r[4].split(",")[0]) // 1000),
               r[4].split(",")[3], r[4].split(",")[4]) for r in records if r[4]]
    expected, admitted = simulate_blacklist(parsed, [" u5"], threshold=2)
    assert got == {u: (t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t else None) for u, t in expected.items()}
    assert blacklist_stream.admitted_view(live, folders).count() == admitted


def test_the_ad_job_does_not_depend_on_how_the_log_is_stored(live):
    banned = read_table(live, data_folder("sf0.001"), "banned_users")

    def run(tables, files, replay):
        folder, folders = written("ads_log", tables), new_folders()

        def gate():
            log = read_table_stream(live, folder, "ads_log", max_files_per_trigger=files)
            finish(blacklist_stream.start_feedback(log, banned, folders, TO_THE_END, threshold=5))

        gate()
        if replay:
            forget_last_commit(folders.state("admitted"))
            gate()
        admitted = blacklist_stream.admitted_click_stream(live, folders)
        finish(ad_streams.start_totals(admitted, folders, TO_THE_END), ad_streams.start_last_hour(admitted, folders, TO_THE_END))
        log = read_table_stream(live, folder, "ads_log", max_files_per_trigger=files)
        finish(ad_streams.start_expiring_totals(log, folders, TO_THE_END, disorder="7 days"))
        return [rows(df) for df in (blacklist_stream.blacklist_view(live, banned, folders), blacklist_stream.admitted_view(live, folders),
                                    ad_job.served_entries(live, folders), ad_streams.expiring_totals_view(live, folders))]

    whole = run(split_table("sf0.001", "ads_log", "arrival_ts", 1), 1, False)
    assert len(whole[0]) > banned.count()  # the low threshold bans someone in this log
    assert run(by_partition("sf0.001"), 1, True) == whole


def test_few_clicks_of_a_hot_user_wait():
    """One user's million clicks on one ad are judged while they are read."""
    class State:
        value = None

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    class Click:
        day, ad_id = dt.date(2025, 3, 14), "7"

        def __init__(self, n):
            self.logical_batch = n

    gate = blacklist_stream.Gate(100)
    gate.user = State()
    admitted = list(gate.handleInputRows(("u",), (Click(n) for n in range(200_000, 0, -1)), None))
    assert sorted(c.logical_batch for c in admitted) == list(range(1, 102))
    assert gate.user.value[0] == 101 and len(gate.user.value[1][0][2]) == 101


def test_live_ad_job_settles_to_the_batch_answer(live):
    folder = written("ads_log", split_table("sf0.001", "ads_log", "arrival_ts", 2))
    banned = read_table(live, data_folder("sf0.001"), "banned_users")
    folders, often = new_folders(), {"processingTime": "1 second"}
    os.makedirs(folders.out("admitted"))
    queries = ad_job.start_ad_job(read_table_stream(live, folder, "ads_log"), banned, folders, ad_trigger=often, refresh_trigger=often)
    try:
        for q in queries:  # the gate first, then the queries reading what it published
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    published = blacklist_stream.admitted_view(live, folders)
    assert published.count() > 0
    assert rows(ad_streams.totals_view(live, folders)) == rows(ad_analytics.ad_click_totals(published))


def test_word_counts_across_batches(spark, live):
    folder = written("text_lines", split_table("sf0.001", "text_lines", "line_id", 5))
    lines, folders = read_table(spark, data_folder("sf0.001"), "text_lines"), new_folders()
    for files, start in ((1, text_streams.start_sliding_word_count), (2, text_streams.start_running_word_count)):
        finish(start(read_table_stream(live, folder, "text_lines", max_files_per_trigger=files), folders, TO_THE_END))
    assert rows(text_streams.sliding_word_count_view(live, folders)) == rows(words.sliding_word_count(lines))
    assert rows(text_streams.running_word_count_view(live, folders)) == rows(words.running_word_count(lines))


def test_word_split_rules(spark):
    from tests.builders import text_lines
    lines = text_lines(spark, [(1, "a b"), (5, "a"), (13, "b"), (20, "The the café,\tword, Word")])
    got = defaultdict(dict)
    for r in words.sliding_word_count(lines).collect():
        end = int((r.window_end - dt.datetime(1970, 1, 1)).total_seconds())
        got[end][r.word] = r["count"]
    assert got[4] == {"a": 1, "b": 1} and got[8] == {"a": 2, "b": 1} and got[12] == {"a": 2, "b": 1}
    assert got[16] == {"a": 1, "b": 1} and got[20] == {"b": 1} and "caf" in got[24] and "é" not in got[24]
    running = {r.word: r["count"] for r in words.running_word_count(lines).collect()}
    assert running["a"] == 2 and running["word,"] == 1 and running["Word"] == 1 and running["café,"] == 1


def test_ingest_and_quarantine_match_batch(spark, live):
    folder, folders = written("ads_log", split_table("odd", "ads_log", "arrival_ts", 3)), new_folders()
    log = read_table_stream(live, folder, "ads_log", max_files_per_trigger=1)
    finish(ad_streams.start_ingest(log, folders, TO_THE_END), ad_streams.start_quarantine(log, folders, TO_THE_END))
    stored = read_table(spark, data_folder("odd"), "ads_log")
    assert rows(ad_streams.quarantined_view(live, folders)) == rows(ad_clicks.quarantine_ad_lines(stored))
    assert rows(ad_streams.ingested_clicks_view(live, folders)) == rows(ad_clicks.parse_ad_clicks(stored))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bursts_bills_and_matches_do_not_depend_on_the_order_of_files(live, scale):
    parts, folders = by_partition(scale), new_folders()
    folder = written("ads_log", parts[1:])
    source = data_folder(scale)
    write_parts(folder, "ad_impressions", split_table(scale, "ad_impressions", "report_id", 2))

    def run():
        log = read_table_stream(live, folder, "ads_log", max_files_per_trigger=1)
        clicks = ad_streams.parse_stream(log)
        shown = read_table_stream(live, folder, "ad_impressions", max_files_per_trigger=1)
        finish(click_streams.start_bursts(clicks, folders, TO_THE_END), click_streams.start_billing(log, folders, TO_THE_END),
               ad_streams.start_ingest(log, folders, TO_THE_END), click_streams.start_impression_matches(clicks, shown, folders, TO_THE_END))

    run()
    forget_last_commit(folders.state("billed"))
    write_parts(folder, "ads_log", parts[:1], first=len(parts))
    run()
    assert_same_rows(click_streams.bursts_view(live, folders), source, result_sql("click_bursts"))
    assert_same_rows(click_streams.billing_view(live, read_table(live, source, "banned_users"), folders), source, result_sql("billable_ad_clicks"))
    matched = click_streams.matched_clicks_view(ad_streams.ingested_clicks_view(live, folders), folders)
    assert_same_rows(matched, source, result_sql("clicks_matched_to_impressions"))


def log_of(clicks):
    """Made-up messages from (arrival, click time, ad)."""
    return [pa.Table.from_pylist([{"record_id": 10 * i + j, "partition": 0, "offset": 10 * i + j, "arrival_ts": arrival, "value": f"{millis(click)},N,C,u,{ad}"}
                                  for j, (arrival, click, ad) in enumerate(part)], schema=LOG_SCHEMA) for i, part in enumerate(clicks)]


def test_closed_chains_leave_the_state_and_stay_billed(live):
    start = utc(2025, 3, 1)
    day = dt.timedelta(days=1)
    click = (start, "1")
    folder, folders = written("ads_log", log_of([[(start, *click), (start + day, *click)], [(start + 5 * day, *click)],
                                                 [(start + 9 * day, start + 9 * day, "2")], [(start + 9 * day, start + 9 * day, "2")]])), new_folders()
    log = read_table_stream(live, folder, "ads_log", max_files_per_trigger=1)
    finish(click_streams.start_billing(log, folders, TO_THE_END, disorder="1 hour"))
    banned = live.createDataFrame([("u", None), (None, None)], "user_id string, banned_ts timestamp").where("user_id is null")
    assert rows(click_streams.billing_view(live, banned, folders)) == [
        (dt.date(2025, 3, 1), "1", 3, 1, 0, 2), (dt.date(2025, 3, 10), "2", 2, 1, 0, 1)]
    assert live.read.format("statestore").load(folders.state("billed")).count() == 1


def match_impressions(live, log_parts, reports, **options):
    """Match a log to made-up reports of area N, one file a micro-batch; the matched clicks and how many minutes wait."""
    folder, folders = written("ads_log", log_parts), new_folders()
    write_parts(folder, "ad_impressions", [pa.Table.from_pylist(
        [{"report_id": 1000 * i + j, "minute": minute, "area": "N", "ad_id": ad, "impressions": shown} for j, (minute, ad, shown) in enumerate(part)],
        schema=pa.schema([("report_id", pa.int64()), ("minute", pa.timestamp("us", tz="UTC")), ("area", pa.string()), ("ad_id", pa.string()),
                          ("impressions", pa.int64())])) for i, part in enumerate(reports)])
    log = read_table_stream(live, folder, "ads_log", max_files_per_trigger=1)
    matching = click_streams.start_impression_matches(ad_streams.parse_stream(log), read_table_stream(live, folder, "ad_impressions", max_files_per_trigger=1),
                                                      folders, TO_THE_END, **options)
    finish(ad_streams.start_ingest(log, folders, TO_THE_END), matching)
    matched = click_streams.matched_clicks_view(ad_streams.ingested_clicks_view(live, folders), folders)
    return matched, sum(operator["numRowsTotal"] for operator in matching.lastProgress["stateOperators"])


def test_a_busy_ad_costs_its_minutes_and_not_its_pairs(live):
    noon, second = utc(2025, 3, 14, 12), dt.timedelta(seconds=1)
    clicks = [(noon, noon + n % 60 * second, "1") for n in range(300)]
    matched, waiting = match_impressions(live, log_of([clicks]), [[(noon, "1", 2)] * 200])
    assert matched.groupBy("ad_id", "impressions").count().collect() == [("1", 400, 300)]
    assert waiting == 11


def test_closed_minutes_leave_the_state_and_stay_matched(live):
    noon, minute, day = utc(2025, 3, 14, 12), dt.timedelta(minutes=1), dt.timedelta(days=1)
    clicks = [[(noon, noon, "1"), (noon, noon + 10 * minute, "1"), (noon, noon + 11 * minute, "1")], [(noon + day, noon + day, "1")]]
    # The second report is not of a whole minute, so noon's click came before it.
    reports = [[(noon, "1", 5), (noon + minute / 2, "1", 7), (noon + minute, "1", None)], [(noon + day, "1", 0)]]
    matched, waiting = match_impressions(live, log_of(clicks), reports, disorder="1 hour")
    naive = noon.replace(tzinfo=None)
    assert rows(matched.select("record_id", "impressions", "last_shown")) == [
        (0, 5, naive), (1, 12, naive + minute / 2), (10, 0, None), (2, 0, None)]
    assert waiting == 11


def test_clicks_at_the_ends_of_time_find_no_impressions(live):
    noon = utc(2025, 3, 14, 12)
    # Made-up messages with the first and the last instant that a timestamp holds.
    log = pa.Table.from_pylist([{"record_id": n, "partition": 0, "offset": n, "arrival_ts": noon, "value": f"{sign}{MAX_MILLIS},N,C,u,1"}
                                for n, sign in enumerate(("-", ""))], schema=LOG_SCHEMA)
    matched, _ = match_impressions(live, [log], [[(-MAX_MILLIS * 1000, "1", 3), (noon, "1", 3), (MAX_MILLIS * 1000, "1", 3)]])
    assert rows(matched.select("record_id", "impressions", "last_shown")) == [(0, 0, None), (1, 0, None)]


def test_days_close_for_clicks_that_come_too_late(live):
    day, hour = utc(2025, 3, 14), dt.timedelta(hours=1)
    before = day - hour
    folder, folders = written("ads_log", log_of([[(day + hour, before, "in time"), (day + 2 * hour, before, "late")],
                                                 [(day + 30 * hour, day + 30 * hour, "next"), (day, day + 99 * hour, "wrong clock")],
                                                 [(day + 30 * hour, day + hour, "late")], [(day + 31 * hour, day + 31 * hour, "next")]])), new_folders()
    log = read_table_stream(live, folder, "ads_log", max_files_per_trigger=1)
    finish(ad_streams.start_expiring_totals(log, folders, TO_THE_END, lateness="1 hour", disorder="1 hour"))
    assert rows(ad_streams.expiring_totals_view(live, folders).select("day", "ad_id", "clicks")) == [
        (dt.date(2025, 3, 13), "in time", 1), (dt.date(2025, 3, 15), "next", 2)]
    assert live.read.format("statestore").load(folders.state("expiring_totals")).count() == 1


def test_a_stream_can_be_watched_on_the_console(live):
    folder = written("text_lines", split_table("sf0.001", "text_lines", "line_id", 1))
    query = ad_streams.start_console(read_table_stream(live, folder, "text_lines"), new_folders().state("console"), TO_THE_END, "append", rows=3)
    finish(query)
    progress = query.lastProgress
    assert "Console" in progress["sink"]["description"]
    assert progress["numInputRows"] == read_table(live, data_folder("sf0.001"), "text_lines").count()
