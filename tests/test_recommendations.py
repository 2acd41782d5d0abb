"""Recommended products are new to their user, complete, and better than half of what mere popularity wins."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplytics.operators.recommendations import product_recommendations
from shoplytics.plans.shopper_reports import JUDGED_FROM, run_product_recommendations
from tests.builders import actions
from tests.compare import data_folder


def click(user, product, category):
    return {"user_id": user, "click_product_id": product, "click_category_id": category}


def test_own_category_comes_first_and_known_products_never(spark):
    log = 30 * [click(1, 10, 1)] + 20 * [click(2, 11, 1)] + 25 * [click(3, 20, 2)] + 10 * [click(3, 21, 2)] + [click(4, 20, None), {"user_id": 5}]
    found = [tuple(r) for r in product_recommendations(actions(spark, log), 2).orderBy("user_id", "rank").collect()]
    # By clicks alone, user 1 would get product 20 first.
    assert found == [(1, 1, 11), (1, 2, 20), (2, 1, 10), (2, 2, 20), (3, 1, 10), (3, 2, 11), (4, 1, 10), (4, 2, 11)]
    every = product_recommendations(actions(spark, log), 10).groupBy("user_id").count().collect()
    assert {r["user_id"]: r["count"] for r in every} == {1: 3, 2: 3, 3: 2, 4: 3}
    assert product_recommendations(actions(spark, []), 2).count() == 0


def test_recommendations_foresee_later_clicks(spark):
    folder = data_folder("sf0.01")
    clicks = spark.read.parquet(f"{folder}/user_visit_action.parquet").where("click_product_id >= 0").withColumnRenamed("click_product_id", "product_id")
    early, later = (clicks.where(part).select("user_id", "product_id").distinct().cache() for part in (f"date < '{JUDGED_FROM}'", f"date >= '{JUDGED_FROM}'"))
    found = run_product_recommendations(spark, folder).cache()
    assert found.join(early, ["user_id", "product_id"]).count() == 0
    assert found.count() == found.select("user_id", "product_id").distinct().count()
    products = early.select("product_id").distinct().count()
    due = early.groupBy("user_id").count().select(F.sum(F.least(F.lit(10), products - F.col("count")))).first()[0]
    assert found.count() == due
    popular = clicks.where(f"date < '{JUDGED_FROM}'").groupBy("product_id").count()
    order = Window.partitionBy("user_id").orderBy(F.desc("count"), "product_id")
    plain = (early.select("user_id").distinct().crossJoin(popular).join(early, ["user_id", "product_id"], "left_anti")
             .withColumn("rank", F.row_number().over(order)).where("rank <= 10"))
    hits, plain_hits = (df.join(later, ["user_id", "product_id"]).count() for df in (found, plain))
    print("hits", hits, "of popularity alone", plain_hits)
    assert hits >= plain_hits / 2
