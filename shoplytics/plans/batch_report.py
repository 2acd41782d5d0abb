"""The batch report: four result tables computed under one task id.

* category table - the cohort's ten leading categories;
* session table - the ten most active sessions of each of those categories;
* conversion table - page-to-page conversion along the target flow in the cohort;
* area table - each area's three most clicked products over all actions.

Every table carries the run's ``task_id``. Tables are replaced whole in the
catalog, or delivered over JDBC with ``deliver_jdbc``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import area_products, categories, conversion
from shoplytics.operators.cohort import CohortBounds, cohort_actions
from shoplytics.plans.action_reports import REPORT_COHORT, REPORT_FLOW
from shoplytics.sources.catalog import replace_table
from shoplytics.sources.jdbc import JdbcTarget, write_jdbc
from shoplytics.sources.tables import read_table

# Result table names.
CATEGORY_TABLE = "category_top10"
SESSION_TABLE = "category_top10_session_count"
CONVERSION_TABLE = "page_conversion_rate"
AREA_TABLE = "area_click_top10"

# Columns the category, session and conversion reports read from the cohort.
_COHORT_COLUMNS = ["session_id", "page_id", "action_time", "click_category_id",
                   "order_category_ids", "pay_category_ids"]


@dataclass(frozen=True)
class ReportParams:
    bounds: CohortBounds = REPORT_COHORT
    flow: Sequence[int] = REPORT_FLOW
    top_categories: int = 10
    top_sessions: int = 10
    top_products: int = 3


@dataclass
class Report:
    """The four report tables and the persisted cohort they share."""

    tables: dict[str, DataFrame]
    cohort: DataFrame

    def release(self) -> None:
        self.cohort.unpersist()


def build_report(actions: DataFrame, users: DataFrame, cities: DataFrame, products: DataFrame,
                 task_id: str, params: ReportParams = ReportParams()) -> Report:
    """The four report tables, each tagged with ``task_id``.

    The cohort is projected to the columns the reports use and persisted,
    since three reports read it; call ``release`` when done. The area report
    reads all actions.
    """
    cohort = cohort_actions(actions, users, params.bounds).select(*_COHORT_COLUMNS)
    cohort = cohort.persist(StorageLevel.MEMORY_AND_DISK)
    tag = F.lit(task_id).alias("task_id")
    return Report({
        CATEGORY_TABLE: categories.top_categories(cohort, params.top_categories).select(tag, "*"),
        SESSION_TABLE: categories.top_sessions_per_category(
            cohort, n_categories=params.top_categories, n_sessions=params.top_sessions).select(tag, "*"),
        CONVERSION_TABLE: conversion.page_conversion(cohort, params.flow).select(tag, "*"),
        AREA_TABLE: area_products.area_top_products(actions, cities, products,
                                                    params.top_products).select(tag, "*"),
    }, cohort)


def run_report(spark: SparkSession, folder: str, task_id: str | None = None,
               params: ReportParams = ReportParams()) -> DataFrame:
    """Compute the report from the raw tables in ``folder`` and replace the four tables.

    Returns one row per table: its name, the task id and its row count.
    """
    task_id = task_id or uuid.uuid4().hex
    actions = read_table(spark, folder, "user_visit_action")
    report = build_report(actions, read_table(spark, folder, "user_info"),
                          read_table(spark, folder, "city_info"),
                          read_table(spark, folder, "product_info"), task_id, params)
    summaries = []
    try:
        for name, df in report.tables.items():
            written = replace_table(df, name)
            summaries.append(written.agg(F.count(F.lit(1)).alias("row_count"))
                             .select(F.lit(name).alias("table_name"), F.lit(task_id).alias("task_id"),
                                     "row_count"))
    finally:
        report.release()
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def run_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """The batch report with a fresh task id; one summary row per replaced table."""
    return run_report(spark, folder)


def deliver_jdbc(tables: dict[str, DataFrame], target: JdbcTarget, mode: str = "truncate") -> None:
    """Deliver report tables to a relational database (see ``shoplytics.sources.jdbc``)."""
    for name, df in tables.items():
        write_jdbc(df, target, name, mode)
