"""Named jobs over applicant score submissions, each with SQL stating its result where exact.

The SQL matches applicants against colleges pair by pair, which is fine for checking small
tables; the Spark jobs never form those pairs (see :mod:`collegeflow.operators.matching`).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from collegeflow.operators import applicants as ap
from collegeflow.operators import matching as mt
from collegeflow.operators.daily_summaries import applicants_in_range, daily_summaries
from collegeflow.operators.quality import invalid_applicant_scores as invalid_scores
from collegeflow.plans.sql import MATCHING_CTE, with_ctes
from collegeflow.sources import versions
from collegeflow.sources.files import read_input
from collegeflow.sources.schemas import APPLICANT_SCORES_SCHEMA
from collegeflow.sources.workspace import cut_lineage, publish_table, table_path

_STATE = "upper(trim(home_state))"


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "applicant_scores")


def _applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.scored_applicants(_scores(spark, data_dir))


def _shared_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored applicants materialised once in the shared folder.

    The matching jobs read them in several branches (distinct score triples, reading-score
    slices, and the final per-applicant join); a reliable checkpoint computes the
    latest-submission shuffle once and survives the loss of executors.
    """
    return cut_lineage(_applicants(spark, data_dir))


def _colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.scoreable_colleges(read_input(spark, data_dir, "college_admissions"))


def upsert_submissions(spark: SparkSession, table_root: str, batch: DataFrame) -> None:
    """Merge a batch of delivered submissions into the applicant table, keyed by ``applicant_id``.

    The table keeps each applicant's most recent submission, so older, repeated and redelivered
    batches change nothing that is newer.
    """
    newest = versions.current(spark, table_root)
    stored = None if newest is None else read_latest_submissions(spark, table_root)
    publish_table(mt.merge_submissions(stored, batch), table_root, key="applicant_id")


def read_latest_submissions(spark: SparkSession, table_root: str) -> DataFrame:
    """The applicant table maintained by :func:`upsert_submissions`."""
    return versions.read_version(spark, table_root, schema=APPLICANT_SCORES_SCHEMA)


LATEST_SUBMISSION_SQL = with_ctes(MATCHING_CTE) + """
SELECT submission_id, applicant_id, sat_reading_score, sat_writing_score, sat_math_score, act_composite_score,
       home_state, source, submitted_at, received_at
FROM latest_submission
"""


def applicant_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scored applicant, how many colleges are recommended and high-probability."""
    counts = mt.applicant_match_counts(_shared_applicants(spark, data_dir), _colleges(spark, data_dir))
    return counts.select("applicant_id", "recommended_count", "high_probability_count")


MATCH_PAIRS_CTE = """
match_counts AS (
    SELECT a.applicant_id, a.home_state,
           count(c.unit_id) FILTER (WHERE c.r25 <= a.reading AND c.m25 <= a.math AND c.w25 <= a.writing)
               AS recommended_count,
           count(c.unit_id) FILTER (WHERE c.r75 <= a.reading AND c.m75 <= a.math AND c.w75 <= a.writing)
               AS high_probability_count
    FROM applicants a LEFT JOIN colleges c
      ON (c.r25 <= a.reading AND c.m25 <= a.math AND c.w25 <= a.writing)
      OR (c.r75 <= a.reading AND c.m75 <= a.math AND c.w75 <= a.writing)
    GROUP BY 1, 2
)"""

APPLICANT_MATCH_COUNTS_SQL = with_ctes(MATCHING_CTE, MATCH_PAIRS_CTE) + """
SELECT applicant_id, recommended_count, high_probability_count FROM match_counts
"""


def college_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scoreable college, how many applicants it is recommended to and high-probability for."""
    return mt.college_demand(_applicants(spark, data_dir), _colleges(spark, data_dir))


COLLEGE_DEMAND_SQL = with_ctes(MATCHING_CTE) + """
SELECT c.unit_id, c.Name,
       count(a.applicant_id) FILTER (WHERE c.r25 <= a.reading AND c.m25 <= a.math AND c.w25 <= a.writing)
           AS recommended_applicants,
       count(a.applicant_id) FILTER (WHERE c.r75 <= a.reading AND c.m75 <= a.math AND c.w75 <= a.writing)
           AS high_probability_applicants
FROM colleges c LEFT JOIN applicants a
  ON (c.r25 <= a.reading AND c.m25 <= a.math AND c.w25 <= a.writing)
  OR (c.r75 <= a.reading AND c.m75 <= a.math AND c.w75 <= a.writing)
GROUP BY 1, 2
"""


def applicant_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scored applicant, the ten best recommended colleges."""
    return mt.applicant_top_colleges(_shared_applicants(spark, data_dir), _colleges(spark, data_dir), "25", 10)


def _top_sql(band: str) -> str:
    return with_ctes(MATCHING_CTE) + f"""
SELECT applicant_id, CAST(position AS INT) AS position, unit_id, Name,
       r{band} AS reading_{band}_percentile, w{band} AS writing_{band}_percentile, m{band} AS math_{band}_percentile
FROM (
    SELECT a.applicant_id, c.*, row_number() OVER (
        PARTITION BY a.applicant_id ORDER BY c.r{band} DESC, c.w{band} DESC, c.m{band} DESC, c.unit_id) AS position
    FROM applicants a JOIN colleges c
      ON c.r{band} <= a.reading AND c.m{band} <= a.math AND c.w{band} <= a.writing
) WHERE position <= 10
"""


APPLICANT_TOP_RECOMMENDATIONS_SQL = _top_sql("25")


def applicant_top_high_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scored applicant, the ten high-probability colleges with the highest 75th bands."""
    return mt.applicant_top_colleges(_shared_applicants(spark, data_dir), _colleges(spark, data_dir), "75", 10)


APPLICANT_TOP_HIGH_PROBABILITY_SQL = _top_sql("75")


def state_applicant_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home state: applicants, mean recommended colleges and applicants with none."""
    counts = mt.applicant_match_counts(_shared_applicants(spark, data_dir), _colleges(spark, data_dir))
    return mt.state_match_summary(counts)


STATE_MATCH_SUMMARY_SQL = with_ctes(MATCHING_CTE, MATCH_PAIRS_CTE) + f"""
SELECT {_STATE} AS home_state, count(*) AS applicants, avg(recommended_count) AS mean_recommended,
       count(*) FILTER (WHERE recommended_count = 0) AS without_recommendation
FROM match_counts GROUP BY 1
"""


def applicants_by_state_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily intake of score submissions per normalised home state (UTC days)."""
    return ap.submissions_by_state_day(_scores(spark, data_dir))


APPLICANTS_BY_STATE_DAY_SQL = f"""
SELECT {_STATE} AS home_state, CAST(timezone('UTC', submitted_at) AS DATE) AS day,
       count(DISTINCT submission_id) AS submissions, count(DISTINCT applicant_id) AS applicants
FROM applicant_scores GROUP BY 1, 2
"""


def applicant_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of scored applicants' latest SAT section scores per home state."""
    return ap.score_histogram(_applicants(spark, data_dir))


SCORE_HISTOGRAM_SQL = with_ctes(MATCHING_CTE) + f"""
SELECT home_state, section, score, count(*) AS applicants FROM (
    SELECT {_STATE} AS home_state, 'reading' AS section, reading AS score FROM applicants
    UNION ALL SELECT {_STATE}, 'writing', writing FROM applicants
    UNION ALL SELECT {_STATE}, 'math', math FROM applicants
) GROUP BY 1, 2, 3
"""


def invalid_applicant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine submissions with missing or impossible SAT section scores, one row per failing section."""
    return publish_table(invalid_scores(_scores(spark, data_dir)), table_path(spark, "applicant_scores_quarantine"))


INVALID_SCORES_SQL = """
SELECT * FROM (
    SELECT submission_id, section, applicant_id, score,
           CASE WHEN score IS NULL THEN 'missing'
                WHEN score < 200 OR score > 800 OR score % 10 <> 0 THEN 'out_of_range' END AS problem
    FROM (
        SELECT DISTINCT submission_id, applicant_id, sat_reading_score, sat_writing_score, sat_math_score
        FROM applicant_scores
    )
    UNPIVOT INCLUDE NULLS (score FOR section IN (
        sat_reading_score AS 'reading', sat_writing_score AS 'writing', sat_math_score AS 'math'))
) WHERE problem IS NOT NULL
"""


def approx_distinct_applicants_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct applicants (HyperLogLog++) and exact submissions per home state."""
    return ap.approx_distinct_applicants(_scores(spark, data_dir))


def approx_score_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of scored applicants' SAT section scores per home state."""
    return ap.approx_score_quantiles(_applicants(spark, data_dir))


HOURLY_SUBMISSIONS_SQL = f"""
SELECT {_STATE} AS home_state, date_trunc('hour', timezone('UTC', submitted_at)) AS window_start,
       count(DISTINCT submission_id) AS submissions
FROM applicant_scores GROUP BY 1, 2
"""


def applicant_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants who submitted more than once: first and latest SAT totals and the change."""
    return ap.score_changes(_scores(spark, data_dir))


SCORE_CHANGES_SQL = """
WITH subs AS (
    SELECT DISTINCT submission_id, applicant_id, submitted_at,
           sat_reading_score + sat_writing_score + sat_math_score AS total
    FROM applicant_scores
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY submitted_at, submission_id) AS first_pos,
              row_number() OVER (PARTITION BY applicant_id ORDER BY submitted_at DESC, submission_id DESC) AS last_pos,
              count(*) OVER (PARTITION BY applicant_id) AS submissions
    FROM subs
)
SELECT applicant_id, submissions,
       max(total) FILTER (WHERE first_pos = 1) AS first_total,
       max(total) FILTER (WHERE last_pos = 1) AS latest_total,
       max(total) FILTER (WHERE last_pos = 1) - max(total) FILTER (WHERE first_pos = 1) AS total_change
FROM ordered WHERE submissions >= 2
GROUP BY 1, 2
"""


def applicants_in_date_range(
    spark: SparkSession,
    data_dir: str,
    first: datetime.date = datetime.date(2015, 11, 1),
    last: datetime.date = datetime.date(2015, 12, 31),
) -> DataFrame:
    """Store a summary per home state and day, then answer a range of days from the stored summaries alone."""
    stored = publish_table(daily_summaries(_scores(spark, data_dir)), table_path(spark, "daily_submissions"), key="day")
    return applicants_in_range(stored, first, last)


# Exact; the job estimates the number of applicants.
APPLICANTS_IN_DATE_RANGE_SQL = f"""
WITH submissions AS (
    SELECT *, sat_reading_score + sat_writing_score + sat_math_score AS total,
           least(sat_reading_score, sat_writing_score, sat_math_score) >= 200
               AND greatest(sat_reading_score, sat_writing_score, sat_math_score) <= 800 AND total IS NOT NULL AS usable
    FROM (SELECT DISTINCT * FROM applicant_scores)
    WHERE CAST(submitted_at AS TIMESTAMP)::DATE BETWEEN DATE '2015-11-01' AND DATE '2015-12-31'
)
SELECT {_STATE} AS home_state, count(*) AS submissions, count(DISTINCT applicant_id)::DOUBLE AS approx_applicants,
       quantile_disc(total, 0.25) FILTER (WHERE usable) AS p25, quantile_disc(total, 0.5) FILTER (WHERE usable) AS p50,
       quantile_disc(total, 0.75) FILTER (WHERE usable) AS p75
FROM submissions GROUP BY 1
"""
