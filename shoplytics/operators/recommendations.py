"""Products to show each shopper next, learned from what everyone clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A user's leaning to a category counts as much as everybody's once they have clicked this often.
PRIOR_CLICKS = 20.0
#: Stands for all categories together.
EVERYTHING = -1
#: Parts in which equally popular products are numbered.
TIE_PARTS = 64


def product_recommendations(actions: DataFrame, n: int = 10, parts: int | None = None) -> DataFrame:
    """For each user, the ``n`` products they are likeliest to click next among those they haven't clicked.

    A product's chance is its share of its category's clicks, times how often the
    user clicks in that category; the overall share stands in for what is not yet
    known of a user. Users with fewer than ``n`` products left get all of them.

    Of a category in which a user knows ``m`` products, only the ``m + n`` most
    clicked can matter, so candidates grow with the clicks and not with users
    times products. They are many times larger than what they are made from, so
    for a long log users should be dealt into ``parts``, more for more clicks.
    """
    clicks = (actions.where(F.col("click_product_id") >= 0)
              .groupBy("user_id", F.col("click_product_id").alias("product_id"), F.col("click_category_id").alias("category_id"))
              .agg(F.count(F.lit(1)).alias("clicks")))
    per_category = clicks.groupBy("product_id", "category_id").agg(F.sum("clicks").alias("clicks"))
    products = (per_category.groupBy("product_id")
                .agg(F.sum("clicks").alias("clicks"), F.max_by("category_id", F.struct("clicks", "category_id")).alias("category_id")))
    seen = clicks.groupBy("user_id", "product_id").agg(F.sum("clicks").alias("clicks"))
    habits = (seen.join(products.select("product_id", "category_id"), "product_id")
              .select("user_id", "clicks", F.explode(F.array(F.coalesce("category_id", F.lit(EVERYTHING)), F.lit(EVERYTHING))).alias("list"))
              .groupBy("user_id", "list").agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("known")))
    if parts:
        habits = habits.repartition(parts, "user_id")
    wanted = habits.select("user_id", "list", F.when(F.col("list") == EVERYTHING, 0).otherwise(F.col("clicks")).alias("leaning"),
                           F.explode(F.sequence(F.lit(1).cast("long"), F.col("known") + n)).alias("place"))
    score = F.col("leaning") * F.col("share") + PRIOR_CLICKS * F.col("overall_share")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (wanted.join(_lists(products), ["list", "place"])
            .groupBy("user_id", "product_id").agg(F.max(score).alias("score"))
            .join(seen, ["user_id", "product_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("user_id", "rank", "product_id"))


def _lists(products: DataFrame) -> DataFrame:
    """The products of each category, and of all, in order of clicks: ``list``, ``place`` from 1, and shares.

    Places are counted per number of clicks and part, so no task sorts a whole list.
    """
    total = products.agg(F.sum("clicks").alias("total"))  # one row
    entries = (products.join(F.broadcast(total))
               .select("product_id", "clicks", (F.col("clicks") / F.col("total")).alias("overall_share"),
                       F.pmod(F.xxhash64("product_id"), F.lit(TIE_PARTS)).alias("part"),
                       F.explode(F.array_distinct(F.array(F.coalesce("category_id", F.lit(EVERYTHING)), F.lit(EVERYTHING)))).alias("list")))
    sizes = entries.groupBy("list", "clicks", "part").agg(F.count(F.lit(1)).alias("size"))
    better = Window.partitionBy("list").orderBy(F.desc("clicks"), "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("list", "clicks", "part", F.coalesce(F.sum("size").over(better), F.lit(0)).alias("start"),
                          F.sum(F.col("clicks") * F.col("size")).over(Window.partitionBy("list")).alias("list_clicks"))
    among = Window.partitionBy("list", "clicks", "part").orderBy("product_id")
    return (entries.join(starts, ["list", "clicks", "part"])
            .select("list", "product_id", "overall_share", (F.col("clicks") / F.col("list_clicks")).alias("share"),
                    (F.col("start") + F.row_number().over(among)).alias("place")))
