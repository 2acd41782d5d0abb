"""Page-to-page conversion along a target page flow, and the full transition matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.functions.actions import parse_action_time
from shoplytics.functions.formatting import percent_text

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def flow_steps(flow: Sequence[int]) -> list[tuple[int, int]]:
    """The distinct adjacent pairs of a flow, in flow order."""
    steps: list[tuple[int, int]] = []
    for a, b in zip(flow, flow[1:]):
        if (a, b) not in steps:
            steps.append((a, b))
    return steps


def _timed_actions(actions: DataFrame) -> DataFrame:
    """Actions with a readable action time: session, page and time."""
    return (actions
            .select("session_id", "page_id", parse_action_time("action_time").alias("ts"))
            .where(F.col("ts").isNotNull()))


def _next_pages(timed: DataFrame, span: str = "hour") -> DataFrame:
    """Pair each action with the next one in its session, by time then page; the last one with null.

    A session is ordered in slices of one ``span`` of time each, so even a
    session holding a large share of all actions (a crawler, a stuck client)
    is spread over many tasks. Pairs inside a slice come from ``lead`` over
    the slice. Each slice's first and last actions are its edges; ordering a
    session's edges (at most two per slice) pairs every slice's last action
    with the first action of the session's next non-empty slice. Edges keep the
    order they have in their slice, so equal rows can't change places.
    """
    order = ["ts", "page_id"]
    in_slice = Window.partitionBy("session_id", "slice").orderBy(*order)
    ranked = (timed.withColumn("slice", F.date_trunc(span, F.col("ts")))
              .withColumn("pos", F.row_number().over(in_slice))
              .withColumn("next_page", F.lead("page_id").over(in_slice)))
    inner = (ranked.where(F.col("next_page").isNotNull())
             .select(F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page")))
    edges = ranked.where((F.col("pos") == 1) | F.col("next_page").isNull())
    along = Window.partitionBy("session_id").orderBy("slice", "pos")
    across = (edges.withColumn("to_page", F.lead("page_id").over(along))
              .where(F.col("next_page").isNull())
              .select(F.col("page_id").alias("from_page"), "to_page"))
    return inner.unionByName(across)


def _transitions(timed: DataFrame) -> DataFrame:
    """Every (page, next page) pair with its count and the page's actions.

    Each action is the first page of exactly one pair, so the pairs of a page
    also count its actions.
    """
    pairs = _next_pages(timed).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))
    return (pairs.withColumn("from_actions", F.sum("transitions").over(Window.partitionBy("from_page")))
            .where(F.col("to_page").isNotNull())
            .select("from_page", "to_page", "transitions", "from_actions"))


def page_transition_counts(actions: DataFrame) -> DataFrame:
    """Every (page, next page) pair within sessions with its count and the page's actions."""
    return _transitions(_timed_actions(actions))


def page_conversion(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW,
                    strict: bool = False) -> DataFrame:
    """Conversion of each flow step a->b: transitions a->b over actions on page a.

    By default actions off the flow are removed before pairing, so a page
    outside the flow between two flow pages is skipped; with ``strict`` all
    actions are paired and such a page breaks the step. Steps with no
    transition give no row. Steps are independent, not a funnel.
    """
    steps = flow_steps(list(flow))
    if not steps:
        raise ValueError("a flow needs at least two pages")
    spark = SparkSession.getActiveSession() or actions.sparkSession
    step_df = spark.createDataFrame(
        steps, T.StructType([T.StructField("from_page", T.LongType()),
                             T.StructField("to_page", T.LongType())]))
    timed = _timed_actions(actions)
    flow_pages = sorted({p for s in steps for p in s})
    if not strict:
        timed = timed.where(F.col("page_id").isin(flow_pages))
    # The step list is as long as the flow, so broadcasting it is bounded.
    return (_transitions(timed).join(F.broadcast(step_df), ["from_page", "to_page"], "left_semi")
            .select("from_page", "to_page",
                    F.concat_ws("->", F.col("from_page").cast("string"),
                                F.col("to_page").cast("string")).alias("step"),
                    "transitions", "from_actions",
                    percent_text(F.col("transitions"), F.col("from_actions")).alias("rate"))
            # At most one row per step: ordering by the numeric source page is cheap.
            .orderBy("from_page", "to_page"))
