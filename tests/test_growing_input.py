"""Jobs deal a longer input into more parts, so that no task grows with it. All rows are made up."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shoplytics.operators.recommendations import product_recommendations
from shoplytics.operators.shopper_journeys import related_products
from shoplytics.plans import stream_jobs, table_jobs
from shoplytics.schemas import TEXT_LINES
from shoplytics.sources.catalog import stored_table
from tests.builders import actions
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def folder(spark):
    """Two megabytes of action and text files that don't compress."""
    found = tempfile.mkdtemp(prefix="shoplytics-growing-")
    noise = F.concat_ws(" ", *[F.sha2(F.concat(F.col("id").cast("string"), F.lit(i)).cast("binary"), 256) for i in range(4)])
    ids = spark.range(0, 20_000, 1, 1)
    (ids.select(F.col("id").alias("line_id"), F.timestamp_seconds("id").alias("ts"), noise.alias("line"))
     .select(*TEXT_LINES.names).write.parquet(f"{found}/text_lines.parquet"))
    one = actions(spark, [{}]).drop("session_id")
    (ids.select(noise.alias("session_id")).join(F.broadcast(one)).select(*actions(spark, []).columns)
     .write.parquet(f"{found}/user_visit_action.parquet"))
    return found


def test_sessions_are_stored_in_small_buckets(spark, folder, monkeypatch):
    monkeypatch.setattr(table_jobs, "BYTES_PER_BUCKET", table_jobs.BYTES_PER_BUCKET >> 7)
    assert table_jobs.run_session_table(spark, folder).count() == 20_000
    files = stored_table(spark, table_jobs.SESSIONS_TABLE).select(F.input_file_name()).distinct().count()
    # A bucket of more than 16 MB of stored actions takes more memory to sort than a task should have.
    assert files >= 7 + (2 << 20) // (16 << 13)


def test_text_streams_have_state_for_every_megabyte(spark, folder, monkeypatch):
    monkeypatch.setattr(spark.sparkContext.__class__, "defaultParallelism", 1)
    run = stream_jobs.Run(spark, folder, "words", "text_lines", stream_jobs.TEXT_BYTES_PER_PARTITION)
    assert run.partitions >= 3 and run.spark.conf.get("spark.sql.shuffle.partitions") == str(run.partitions)


def test_users_are_dealt_into_parts_before_candidates_are_made(spark):
    log = actions(spark, [{"user_id": u, "click_product_id": p, "click_category_id": p % 3} for u in range(20) for p in range(u % 7 + 1)])
    found = product_recommendations(log, 3, parts=37)
    assert "hashpartitioning(user_id#" in plan_text(found) and ", 37), REPARTITION_BY_NUM" in plan_text(found)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, product_recommendations(log, 3).collect()))


def test_pairs_of_products_are_not_joined_again_once_counted(spark):
    log = actions(spark, [{"session_id": f"s{s}", "click_product_id": p} for s in range(9) for p in range(s % 4 + 1)])
    above, _, _ = plan_text(related_products(log)).partition("HashAggregate")
    assert "Window" in above and "Join" not in above
