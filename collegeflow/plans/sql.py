"""SQL fragments shared by the statements that state each job's result.

The queries are plain SQL over the raw tables registered as views under their own names
(``world_rankings``, ``college_admissions``, ``college_data``, ``applicant_scores``) and are
written for DuckDB, which the tests use as an independent engine.
"""

from collegeflow.functions.text import CLEAN_NAME_PATTERN


def clean_sql(expr: str) -> str:
    """SQL for name cleaning: delete all but ASCII letters, digits and white space, every match."""
    return f"regexp_replace({expr}, '{CLEAN_NAME_PATTERN}', '', 'g')"


# Latest ranking rows: every row of each cleaned institution's greatest non-null year.
LATEST_RANKING_CTE = f"""
cleaned_rankings AS (
    SELECT {clean_sql('institution')} AS institution, year, world_rank, national_rank, country
    FROM world_rankings
    WHERE {clean_sql('institution')} IS NOT NULL AND year IS NOT NULL
),
latest_years AS (
    SELECT institution, max(year) AS year FROM cleaned_rankings GROUP BY institution
),
latest AS (
    SELECT c.institution, c.year, c.world_rank, c.national_rank, c.country
    FROM cleaned_rankings c JOIN latest_years l ON c.institution = l.institution AND c.year = l.year
)"""

# Admissions rows under working names with the name cleaned.
ADMISSIONS_CTE = f"""
admissions AS (
    SELECT unit_id,
           {clean_sql('name')} AS Name,
           applicants_total AS Applicants_total,
           admissions_total AS Admissions_total,
           enrolled_total AS Enrolled_total,
           state_abbreviation AS State_abbreviation,
           sat_reading_25 AS reading_25_percentile,
           sat_reading_75 AS reading_75_percentile,
           sat_math_25 AS math_25_percentile,
           sat_math_75 AS math_75_percentile,
           sat_writing_25 AS writing_25_percentile,
           sat_writing_75 AS writing_75_percentile,
           act_composite_25 AS ACT_25_percentile,
           act_composite_75 AS ACT_75_percentile
    FROM college_admissions
)"""

# Scored applicants (latest submission, three SAT scores within 200-800) and scoreable colleges.
MATCHING_CTE = f"""
latest_submission AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY submitted_at DESC, submission_id DESC) AS pick
        FROM applicant_scores
    ) WHERE pick = 1
),
applicants AS (
    SELECT applicant_id, home_state,
           sat_reading_score AS reading, sat_math_score AS math, sat_writing_score AS writing
    FROM latest_submission
    WHERE sat_reading_score BETWEEN 200 AND 800
      AND sat_math_score BETWEEN 200 AND 800
      AND sat_writing_score BETWEEN 200 AND 800
),
colleges AS (
    SELECT DISTINCT unit_id, {clean_sql('name')} AS Name,
           sat_reading_25 AS r25, sat_reading_75 AS r75, sat_math_25 AS m25, sat_math_75 AS m75,
           sat_writing_25 AS w25, sat_writing_75 AS w75
    FROM college_admissions
    WHERE name IS NOT NULL AND sat_reading_25 IS NOT NULL AND sat_reading_75 IS NOT NULL
      AND sat_math_25 IS NOT NULL AND sat_math_75 IS NOT NULL
      AND sat_writing_25 IS NOT NULL AND sat_writing_75 IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause joining the given CTE fragments."""
    return "WITH " + ",\n".join(c.strip() for c in ctes)
