"""Reports on shoppers' journeys and on what ads bring, over the raw tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import ad_results, recommendations, shopper_journeys, shopper_models
from shoplytics.operators.ad_clicks import parse_ad_clicks
from shoplytics.sources.tables import parts_of, read_table


#: Bytes of stored actions for each part in which users get their recommendations.
BYTES_PER_PART = 4 << 20


def run_session_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Actions and minutes per session, by load date: what a normal session looks like, and what a bot's."""
    return shopper_journeys.session_lengths(read_table(spark, folder, "user_visit_action"))


def run_category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that clicked, ordered and paid in each leading category: where buyers are lost."""
    return shopper_journeys.category_funnel(read_table(spark, folder, "user_visit_action"))


def run_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of a day's new users come back on later days."""
    return shopper_journeys.user_retention(read_table(spark, folder, "user_visit_action"))


def run_related_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most often seen with each product, for an 'others also viewed' list."""
    return shopper_journeys.related_products(read_table(spark, folder, "user_visit_action"))


#: Clicks from this load date on are kept to judge recommendations by.
JUDGED_FROM = "2025-03-13"


def run_product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten further products for each user, learned from the clicks before ``JUDGED_FROM``."""
    actions = read_table(spark, folder, "user_visit_action")
    return recommendations.product_recommendations(actions.where(F.col("date") < JUDGED_FROM), parts=parts_of(actions, BYTES_PER_PART))


def run_ad_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks against impressions per area and ad."""
    return ad_results.ad_click_through(parse_ad_clicks(read_table(spark, folder, "ads_log")),
                                       read_table(spark, folder, "ad_impressions"))


def run_ad_order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders credited to the ad that their user clicked last in the day before."""
    return ad_results.ad_order_attribution(parse_ad_clicks(read_table(spark, folder, "ads_log")),
                                           read_table(spark, folder, "user_visit_action"))


#: The first day of the campaign that buyers are wanted for.
CAMPAIGN_FROM = "2025-03-11"


def run_likely_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each user is to order in the four days of the campaign."""
    return shopper_models.likely_buyers(read_table(spark, folder, "user_visit_action"), CAMPAIGN_FROM)


def run_shopper_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Five segments of users who browse and buy alike."""
    return shopper_models.shopper_segments(read_table(spark, folder, "user_visit_action"))
