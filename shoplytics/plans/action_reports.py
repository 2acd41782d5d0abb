"""Jobs over the click log and its dimensions: cohorts, category and session
rankings, page conversion and area product rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.actions import action_categories, action_kind
from shoplytics.functions.share_remark import register_share_remark
from shoplytics.operators import area_products, categories, cohort, conversion, distinct_estimates, search, sessions
from shoplytics.operators.audience import audience_report
from shoplytics.operators.cohort import CohortBounds
from shoplytics.sources.tables import read_table

# The cohort of the batch report: load dates and ages, both inclusive.
REPORT_COHORT = CohortBounds(start_date="2025-03-03", end_date="2025-03-12", start_age=20, end_age=50)
# The target page flow of the conversion report.
REPORT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def _actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_visit_action")


def _cohort(spark: SparkSession, folder: str, bounds: CohortBounds = REPORT_COHORT) -> DataFrame:
    return cohort.cohort_actions(_actions(spark, folder), read_table(spark, folder, "user_info"), bounds)


def run_cohort_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Actions of known users in the report cohort."""
    return _cohort(spark, folder)


def run_unknown_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Per load date, the actions the cohort join would drop for unknown users."""
    return cohort.unknown_user_actions(_actions(spark, folder), read_table(spark, folder, "user_info"))


def run_action_category_events(spark: SparkSession, folder: str) -> DataFrame:
    """Actions flattened to one row per category touched."""
    return categories.action_category_events(_actions(spark, folder))


def run_category_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, orders and payments per category over all actions."""
    return categories.category_action_counts(_actions(spark, folder))


def run_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten leading categories over all actions."""
    return categories.top_categories(_actions(spark, folder))


def run_daily_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten leading categories of each load date."""
    return categories.daily_top_categories(_actions(spark, folder))


def run_top_sessions_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten sessions of each top category, counting clicks, orders and payments."""
    return categories.top_sessions_per_category(_actions(spark, folder))


def run_top_sessions_orders_pays(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten sessions of each top category, counting only orders and payments."""
    return categories.top_sessions_per_category(_actions(spark, folder), kinds=("order", "pay"))


def run_top_sessions_clicks_only(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten sessions of each top category, counting only clicks."""
    return categories.top_sessions_per_category(_actions(spark, folder), kinds=("click",))


def run_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion along flow 1..7 over all actions, off-flow pages skipped."""
    return conversion.page_conversion(_actions(spark, folder), REPORT_FLOW)


def run_page_conversion_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion along flow 1..7 counting only directly consecutive views."""
    return conversion.page_conversion(_actions(spark, folder), REPORT_FLOW, strict=True)


def run_page_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The full page-to-next-page transition matrix."""
    return conversion.page_transition_counts(_actions(spark, folder))


def run_area_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's three most clicked products with the city remark (all actions)."""
    return area_products.area_top_products(_actions(spark, folder),
                                           read_table(spark, folder, "city_info"),
                                           read_table(spark, folder, "product_info"))


def run_city_share_remark(spark: SparkSession, folder: str) -> DataFrame:
    """The city remark of every area and product name."""
    return area_products.city_share_remark(_actions(spark, folder),
                                           read_table(spark, folder, "city_info"),
                                           read_table(spark, folder, "product_info"))


def run_cohort_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The report's category table: top ten categories within the cohort."""
    return categories.top_categories(_cohort(spark, folder))


def run_cohort_top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The report's session table: top sessions of the cohort's top categories."""
    return categories.top_sessions_per_category(_cohort(spark, folder))


def run_cohort_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """The report's conversion table: flow 1..7 within the cohort."""
    return conversion.page_conversion(_cohort(spark, folder), REPORT_FLOW)


def run_approx_sessions_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sessions clicking each category."""
    clicks = (_actions(spark, folder)
              .where(F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1)))
    return distinct_estimates.distinct_estimate(clicks, ["click_category_id"], "session_id",
                                                "sessions_estimate")


def run_top_search_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most searched keywords of each load date, ignoring case and padding."""
    return search.top_search_keywords(_actions(spark, folder))


def run_daily_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, actions and buying sessions per load date."""
    return sessions.daily_session_stats(_actions(spark, folder))



def run_audience_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users, clicks, orders and pays by area, gender and profession, with every subtotal."""
    return audience_report(_actions(spark, folder), read_table(spark, folder, "user_info"), read_table(spark, folder, "city_info"))


def run_category_city_remark(spark: SparkSession, folder: str) -> DataFrame:
    """Which cities pay for each category, by an SQL statement that uses the share remark."""
    register_share_remark(spark)
    paid = (_actions(spark, folder).where(action_kind() == "pay")
            .select("city_id", F.explode(action_categories(distinct=True)).alias("category_id")))
    return spark.sql("""
        WITH paid_by_city AS (
            SELECT category_id, city_name, count(*) AS pays
            FROM {paid} LEFT JOIN {cities} USING (city_id) GROUP BY category_id, city_name
        ), totals AS (
            SELECT category_id, sum(pays) AS pays FROM paid_by_city GROUP BY category_id
        ), remarks AS (
            SELECT category_id, share_remark_of_counts(city_name, pays) AS city_remark FROM paid_by_city GROUP BY category_id
        )
        SELECT category_id, pays, city_remark FROM totals JOIN remarks USING (category_id)
    """, paid=paid, cities=read_table(spark, folder, "city_info"))
