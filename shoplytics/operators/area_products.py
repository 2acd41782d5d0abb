"""Area product ranking with the city-share remark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.formatting import percent_text

OTHER_LABEL = "其他"  # "other": the share of the remaining cities


def _city_clicks(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Product clicks per area, product name and city name.

    Clicks are first counted per (city id, product id), combined per task
    before the shuffle, so the joins to the dimensions see one row per pair
    instead of one per click, and a hot product costs one row per task.
    """
    pairs = (actions.where(F.col("click_product_id").isNotNull() & (F.col("click_product_id") >= 0))
             .groupBy("city_id", F.col("click_product_id").alias("product_id"))
             .agg(F.count(F.lit(1)).alias("pair_clicks")))
    return (pairs
            .join(cities.select("city_id", "city_name", "area"), "city_id", "inner")
            .join(products.select("product_id", "product_name"), "product_id", "inner")
            .groupBy("area", "product_name", "city_name")
            .agg(F.sum("pair_clicks").alias("city_clicks")))


def share_remark(leaders: list[tuple[Column, Column]], total: Column,
                 other_label: str = OTHER_LABEL) -> Column:
    """``'A:50.00%, B:30.00%, 其他:20.00%'`` from the leading (name, clicks) pairs and the total.

    Pairs whose name is null are skipped. The rest is the total minus the
    listed clicks, so shares never go negative.
    """
    parts, listed = [], F.lit(0).cast("bigint")
    for name, clicks in leaders:
        parts.append(F.when(name.isNotNull(),
                            F.concat(name, F.lit(":"), percent_text(clicks, total))))
        listed = listed + F.when(name.isNotNull(), clicks).otherwise(F.lit(0))
    rest = F.concat(F.lit(other_label + ":"), percent_text(total - listed, total))
    return F.concat_ws(", ", *parts, rest)


def _product_remarks(per_city: DataFrame, top_cities: int, other_label: str) -> DataFrame:
    """Per (area, product name): click_count and the remark, in one pass over the city counts.

    A group holds one row per city of its area, so the window over it is
    small whatever the click volume. The group's first row (most clicks,
    ties by name) carries the total and, by looking ahead, the next cities.
    """
    group = Window.partitionBy("area", "product_name")
    ordered = group.orderBy(F.desc("city_clicks"), F.asc("city_name"))
    ranked = (per_city
              .withColumn("pos", F.row_number().over(ordered))
              .withColumn("click_count", F.sum("city_clicks").over(group)))
    leaders = [(F.col("city_name"), F.col("city_clicks"))]
    for i in range(1, top_cities):
        ranked = (ranked.withColumn(f"name_{i}", F.lead("city_name", i).over(ordered))
                  .withColumn(f"clicks_{i}", F.lead("city_clicks", i).over(ordered)))
        leaders.append((F.col(f"name_{i}"), F.col(f"clicks_{i}")))
    if top_cities < 1:
        leaders = []
    return (ranked.where(F.col("pos") == 1)
            .select("area", "product_name", "click_count",
                    share_remark(leaders, F.col("click_count"), other_label).alias("city_remark")))


def city_share_remark(actions: DataFrame, cities: DataFrame, products: DataFrame,
                      top_cities: int = 2, other_label: str = OTHER_LABEL) -> DataFrame:
    """Per area and product name: click_count and the shares of its leading cities.

    Product clicks join cities and products; rows without a match drop out.
    Products sharing a name merge.
    """
    return _product_remarks(_city_clicks(actions, cities, products), top_cities, other_label)


def area_top_products(actions: DataFrame, cities: DataFrame, products: DataFrame,
                      n: int = 3, top_cities: int = 2, other_label: str = OTHER_LABEL) -> DataFrame:
    """Each area's ``n`` most clicked product names, ties kept, with the city remark.

    rank is 1 plus the number of names in the area with more clicks, so ties
    share a rank and more than ``n`` rows can come back.
    """
    remarks = _product_remarks(_city_clicks(actions, cities, products), top_cities, other_label)
    w = Window.partitionBy("area").orderBy(F.desc("click_count"))
    return (remarks.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= n)
            .select("area", "product_name", "click_count", "rank", "city_remark"))
