"""Jobs that maintain catalog tables: the normalised action table and its
quarantine, the dimension tables, the stored blacklist and the ad-line quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import ad_analytics, ad_clicks, ingest
from shoplytics.operators.category_loads import LOADED, category_counts_of_loads, category_totals
from shoplytics.operators.session_table import session_table
from shoplytics.operators.trending import daily_product_summaries, trending_products
from shoplytics.session import checkpoint_root
from shoplytics.sources.catalog import append_table, replace_table, stored_table, table_location
from shoplytics.sources.tables import parts_of, read_table

ACTIONS_TABLE = "user_actions"
ACTIONS_QUARANTINE_TABLE = "user_actions_quarantine"
BAD_ACTIONS_TABLE = "bad_user_actions"
AD_QUARANTINE_TABLE = "ads_log_quarantine"
BLACKLIST_TABLE = "blacklist"
SESSIONS_TABLE = "sessions"
SESSION_ACTIONS_TABLE = "actions_by_session"
PRODUCT_SUMMARIES_TABLE = "daily_product_summaries"
CATEGORY_LOADS_TABLE = "category_loads"
CATEGORY_TOTALS_TABLE = "category_totals"
# Bytes of raw actions for each bucket of the tables stored by session.
BYTES_PER_BUCKET = 16 << 20
DIMENSION_TABLES = ("user_info", "product_info", "city_info")


def run_ingest_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Check, normalise and load the raw actions into the date-partitioned action table.

    Unreadable rows go to the quarantine table. Both tables are replaced
    whole, so a rerun on the same input leaves the same tables.
    """
    raw = read_table(spark, folder, "user_visit_action")
    replace_table(ingest.quarantined_actions(raw), ACTIONS_QUARANTINE_TABLE)
    # Rebalancing by date lets adaptive execution cut each date into tasks of the
    # advisory size, so every date folder gets a few full files instead of one
    # small file per input split.
    normalised = ingest.normalise_actions(raw).hint("rebalance", "date")
    table = replace_table(normalised, ACTIONS_TABLE, partition_by=["date"])
    return table.select(*ingest.NORMALISED_COLUMNS)


def run_quarantine_bad_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the table of bad actions with the raw rows that fail validation.

    Loading actions keeps its own quarantine, so both jobs can run at once.
    """
    raw = read_table(spark, folder, "user_visit_action")
    return replace_table(ingest.quarantined_actions(raw), BAD_ACTIONS_TABLE)


def run_refresh_dimension_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the user, product and city tables with the raw files, unchanged.

    Returns each table's name and the row count the written table holds.
    """
    counts = []
    for name in DIMENSION_TABLES:
        table = replace_table(read_table(spark, folder, name), name)
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def run_quarantine_ad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Append this log's unreadable messages to the ad-line quarantine table; returns them."""
    bad = ad_clicks.quarantine_ad_lines(read_table(spark, folder, "ads_log"))
    append_table(bad, AD_QUARANTINE_TABLE)
    return bad


def run_blacklist_update(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the given ``banned_users`` and users detected in the log into the stored blacklist.

    Returns this run's bans. The stored table also keeps those of earlier runs,
    with their times, so bans never expire and a rerun adds nothing.
    """
    clicks = ad_clicks.parse_ad_clicks(read_table(spark, folder, "ads_log"))
    checkpoint_root(spark)
    merged = ad_analytics.blacklist_update(clicks, read_table(spark, folder, "banned_users")).checkpoint()
    stored = stored_table(spark, BLACKLIST_TABLE)
    if stored is None:
        replace_table(merged, BLACKLIST_TABLE)
    else:
        new = merged.join(stored.select("user_id"), "user_id", "left_anti")
        replace_table(stored.unionByName(new).checkpoint(), BLACKLIST_TABLE)
    return merged


def upsert_blacklist(spark: SparkSession, clicks: DataFrame, table: str = BLACKLIST_TABLE,
                     threshold: int = ad_analytics.DEFAULT_THRESHOLD) -> DataFrame:
    """Merge newly offending users into the stored blacklist table in place.

    The merged list is checkpointed to the shared checkpoint folder first,
    which cuts its lineage to the table it replaces.
    """
    checkpoint_root(spark)
    merged = ad_analytics.blacklist_update(clicks, spark.table(table), threshold).checkpoint(eager=True)
    return replace_table(merged, table)


def run_session_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the table of sessions, and that of single actions, both stored by session.

    The sessions are added up from the stored actions without another shuffle, as
    any later report by session is.
    """
    raw = read_table(spark, folder, "user_visit_action")
    buckets = 7 + parts_of(raw, BYTES_PER_BUCKET)
    actions = replace_table(raw, SESSION_ACTIONS_TABLE, bucket_by="session_id", buckets=buckets)
    return replace_table(session_table(actions), SESSIONS_TABLE, bucket_by="session_id", buckets=buckets)


def run_weekly_trending_products(spark: SparkSession, folder: str) -> DataFrame:
    """The products clicked most in the week up to each day, from a stored summary per day."""
    summaries = daily_product_summaries(read_table(spark, folder, "user_visit_action"))
    return trending_products(replace_parts(summaries, PRODUCT_SUMMARIES_TABLE))


def run_category_totals_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the action log one load date at a time and keep each day's category totals right as late rows come."""
    raw = read_table(spark, folder, "user_visit_action")
    for row in raw.select("date").distinct().orderBy("date").collect():
        totals = load_categories(raw.where(F.col("date") == row.date))
    return totals


def load_categories(actions: DataFrame) -> DataFrame:
    """Add a load of actions to the stored category totals; returns all of them.

    What a load adds is stored by its date, so loading it again replaces that and
    changes nothing. Earlier loads are read as their few counts, not as actions.
    """
    loaded = replace_parts(category_counts_of_loads(actions), CATEGORY_LOADS_TABLE, "load", LOADED)
    return replace_table(category_totals(loaded), CATEGORY_TOTALS_TABLE)


def replace_parts(rows: DataFrame, name: str, by: str = "day", schema: str | None = None) -> DataFrame:
    """Replace those parts of a table stored by column ``by`` that ``rows`` has, and leave the others; returns all."""
    spark, location = rows.sparkSession, table_location(rows.sparkSession, name)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(location)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(location)
