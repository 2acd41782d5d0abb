"""Normalising raw user actions, and setting aside the rows that cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.actions import action_kind, id_list, parse_action_time
from shoplytics.schemas import ACTION_COLUMNS

NORMALISED_COLUMNS = [
    "date", "user_id", "session_id", "page_id", "action_time", "action_kind", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id",
]


def _time_reason() -> F.Column:
    return (F.when(F.col("action_time").isNull(), F.lit("missing_action_time"))
            .when(parse_action_time("action_time").isNull(), F.lit("bad_action_time")))


def normalise_actions(actions: DataFrame) -> DataFrame:
    """Typed actions: a real date and time, an action kind, id lists as arrays.

    Rows whose action_time is missing or unreadable are left out (see
    ``quarantined_actions``). -1 in the click columns becomes null. Other
    columns pass unchanged, text untouched.
    """
    def no_sentinel(c: str) -> F.Column:
        return F.when(F.col(c) != F.lit(-1), F.col(c))

    return (actions
            .withColumn("_ts", parse_action_time("action_time"))
            .where(F.col("_ts").isNotNull())
            .select(F.col("date").try_cast("date").alias("date"), "user_id", "session_id", "page_id",
                    F.col("_ts").alias("action_time"),
                    action_kind(with_search=True).alias("action_kind"),
                    "search_keyword",
                    no_sentinel("click_category_id").alias("click_category_id"),
                    no_sentinel("click_product_id").alias("click_product_id"),
                    id_list("order_category_ids").alias("order_category_ids"),
                    id_list("order_product_ids").alias("order_product_ids"),
                    id_list("pay_category_ids").alias("pay_category_ids"),
                    id_list("pay_product_ids").alias("pay_product_ids"),
                    "city_id"))


def quarantined_actions(actions: DataFrame) -> DataFrame:
    """Raw rows whose action_time is missing or unreadable, with the reason.

    Together with ``normalise_actions`` every input row is accounted for once.
    """
    return (actions.withColumn("reason", _time_reason())
            .where(F.col("reason").isNotNull())
            .select(*ACTION_COLUMNS, "reason"))
