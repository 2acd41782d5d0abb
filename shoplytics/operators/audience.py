"""Who shops where: users and their actions by area, gender and profession, with every subtotal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.actions import action_kind

UNKNOWN = "unknown"
SUMMED = "all"
DIMENSIONS = ("area", "gender", "professional")


def _known(value: Column) -> Column:
    """``value`` unless it says nothing."""
    return F.when(~value.isin("", UNKNOWN), value)


def audience_report(actions: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Users, clicks, orders and pays per area, gender and profession, and for each subtotal over them.

    ``level`` names the columns that a row is not summed over; summed ones hold
    'all'. Gender and profession are trimmed and in lower case; of several versions of a
    user the first in text order counts. What isn't known is 'unknown'.

    Actions are added up per user and city first. A user is then counted once per
    area, and for totals over areas only in one of their rows, so one pass gives all
    subtotals without comparing users again.
    """
    kinds = [F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in ("click", "order", "pay")]
    per_city = actions.select("user_id", "city_id", action_kind().alias("kind")).groupBy("user_id", "city_id").agg(*kinds)
    gender, professional = (F.lower(F.trim(c)) for c in ("gender", "professional"))
    gender = F.when(gender == "m", "male").when(gender == "f", "female").otherwise(gender)
    profiles = users.groupBy("user_id").agg(F.min(_known(gender)).alias("gender"), F.min(_known(professional)).alias("professional"))
    areas = cities.groupBy("city_id").agg(F.min(_known(F.col("area"))).alias("area"))
    per_area = (per_city.join(areas, "city_id", "left")
                .groupBy("user_id", F.coalesce("area", F.lit(UNKNOWN)).alias("area"))
                .agg(*[F.sum(c).alias(c) for c in ("clicks", "orders", "pays")])
                .withColumn("first", F.row_number().over(Window.partitionBy("user_id").orderBy("area")) == 1)
                .join(profiles, "user_id", "left")
                .select("area", *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in DIMENSIONS[1:]], "first", "clicks", "orders", "pays"))
    kept = [F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]
    cube = per_area.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *kept).alias("level"), *[F.grouping(c).alias(f"{c}_summed") for c in DIMENSIONS],
        F.when(F.grouping("area") == 0, F.count(F.lit(1))).otherwise(F.count_if("first")).alias("users"),
        *[F.sum(c).alias(c) for c in ("clicks", "orders", "pays")])
    return cube.select("level", *[F.when(F.col(f"{c}_summed") == 1, F.lit(SUMMED)).otherwise(F.col(c)).alias(c) for c in DIMENSIONS],
                       "users", "clicks", "orders", "pays")
