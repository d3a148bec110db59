"""Applicant-submission reports: intake by day, score distributions and approximate statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collegeflow.functions.text import normalise_state

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def submissions_by_state_day(applicant_scores: DataFrame) -> DataFrame:
    """Per normalised home state and UTC day: distinct submissions and distinct applicants."""
    return (
        applicant_scores.select(
            normalise_state("home_state").alias("home_state"),
            utc_day("submitted_at").alias("day"),
            "submission_id",
            "applicant_id",
        )
        .dropDuplicates(["submission_id"])
        .groupBy("home_state", "day")
        .agg(F.count(F.lit(1)).alias("submissions"), F.count_distinct("applicant_id").alias("applicants"))
    )


def _sections(applicants: DataFrame) -> DataFrame:
    """One row per applicant and section: (home_state normalised, section, score)."""
    return applicants.select(
        normalise_state("home_state").alias("home_state"),
        F.inline(
            F.array(
                *[F.struct(F.lit(s).alias("section"), F.col(s).alias("score")) for s in ("reading", "writing", "math")]
            )
        ),
    )


def score_histogram(applicants: DataFrame) -> DataFrame:
    """Applicants per (home state, section, score) over scored applicants."""
    return _sections(applicants).groupBy("home_state", "section", "score").agg(F.count(F.lit(1)).alias("applicants"))


def approx_score_quantiles(applicants: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (home state, section): applicants and approximate 25th, 50th and 75th percentile scores.

    ``percentile_approx`` keeps a bounded summary per group and merges summaries across tasks,
    so no group's scores are ever gathered in one place; each result is a score that occurs in
    the group, with rank error at most ``n / accuracy``.
    """
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (
        _sections(applicants)
        .groupBy("home_state", "section")
        .agg(F.count(F.lit(1)).alias("applicants"), q.alias("q"))
        .select(
            "home_state",
            "section",
            "applicants",
            F.col("q")[0].cast("int").alias("p25"),
            F.col("q")[1].cast("int").alias("p50"),
            F.col("q")[2].cast("int").alias("p75"),
        )
    )


def approx_distinct_applicants(applicant_scores: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per normalised home state: HyperLogLog++ estimate of distinct applicants and exact submissions."""
    return applicant_scores.groupBy(normalise_state("home_state").alias("home_state")).agg(
        F.approx_count_distinct("applicant_id", rsd).cast("double").alias("approx_applicants"),
        F.count(F.lit(1)).alias("submissions"),
    )


def score_changes(applicant_scores: DataFrame) -> DataFrame:
    """Applicants with two or more distinct submissions: SAT totals of the first and latest one.

    First and latest are ordered by ``submitted_at`` and then ``submission_id``; copies of a
    submission count once. A total is the sum of the three section scores, null when one is
    missing; ``total_change`` is latest minus first. ``max_by``/``min_by`` combine map-side, so
    an applicant with many redeliveries never gathers its rows in one place.
    """
    total = F.col("sat_reading_score") + F.col("sat_writing_score") + F.col("sat_math_score")
    order = F.struct("submitted_at", "submission_id")
    return (
        applicant_scores.select("applicant_id", "submission_id", total.alias("total"), order.alias("_at"))
        .groupBy("applicant_id")
        .agg(
            F.count_distinct("submission_id").alias("submissions"),
            F.min_by("total", "_at").alias("first_total"),
            F.max_by("total", "_at").alias("latest_total"),
        )
        .where(F.col("submissions") >= 2)
        .withColumn("total_change", F.col("latest_total") - F.col("first_total"))
    )
