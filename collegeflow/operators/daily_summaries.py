"""Daily summaries of score submissions that answer questions about any range of days.

A day's summary of a home state holds what can be added up: the number of submissions, a sketch of the
distinct applicants, and how often each SAT total occurred. Totals lie within 600-2400, so the counts
stay short and quantiles come out exact; only the number of applicants is estimated.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collegeflow.functions.text import normalise_state
from collegeflow.operators.applicants import utc_day
from collegeflow.operators.matching import APPLICANT_SCORE_COLUMNS, SAT_MAX, SAT_MIN, SECTIONS

#: Base-2 logarithm of the sketches' size; the estimate's standard error is about 0.8 %.
SKETCH_SIZE = 14
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def daily_summaries(applicant_scores: DataFrame) -> DataFrame:
    """``home_state``, ``day``, ``submissions``, ``applicants`` (a sketch) and ``totals`` (``total``, ``n``).

    A repeated ``submission_id`` is one submission. Submissions with a missing or impossible score count, but
    have no total. States are counted per total first, so a large one is not held by one task.
    """
    scores = [F.col(APPLICANT_SCORE_COLUMNS[s]) for s in SECTIONS]
    total = F.when(F.greatest(*scores) <= SAT_MAX, F.when(F.least(*scores) >= SAT_MIN, sum(scores[1:], scores[0])))
    rows = applicant_scores.dropDuplicates(["submission_id"]).select(
        normalise_state("home_state").alias("home_state"), utc_day("submitted_at").alias("day"), "applicant_id", total.alias("total")
    )
    counted = rows.groupBy("home_state", "day", "total").agg(
        F.count("*").alias("n"), F.hll_sketch_agg("applicant_id", SKETCH_SIZE).alias("applicants")
    )
    return counted.groupBy("home_state", "day").agg(
        F.sum("n").alias("submissions"),
        F.hll_union_agg("applicants").alias("applicants"),
        F.collect_list(F.when(F.col("total").isNotNull(), F.struct("total", "n"))).alias("totals"),
    )


def applicants_in_range(summaries: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Per home state, submissions, applicants and quartiles of SAT totals from ``first`` to ``last``, both included."""
    days = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    counts = days.groupBy("home_state").agg(
        F.sum("submissions").alias("submissions"),
        F.hll_sketch_estimate(F.hll_union_agg("applicants")).cast("double").alias("approx_applicants"),
    )
    totals = days.select("home_state", F.inline("totals")).groupBy("home_state", "total").agg(F.sum("n").alias("n"))
    state = Window.partitionBy("home_state")
    totals = totals.withColumn("upto", F.sum("n").over(state.orderBy("total"))).withColumn("all", F.sum("n").over(state))
    quantiles = [F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("total"))).alias(name) for name, q in QUANTILES.items()]
    found = totals.groupBy(F.col("home_state").alias("state")).agg(*quantiles)
    return counts.join(found, F.col("home_state").eqNullSafe(F.col("state")), "left").drop("state")
