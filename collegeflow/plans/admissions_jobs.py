"""Named jobs over admissions, college and ranking tables, each with SQL stating its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.operators import matching as mt
from collegeflow.operators import models
from collegeflow.operators import ranking as rk
from collegeflow.operators import trends as tr
from collegeflow.operators.name_links import link_names
from collegeflow.operators.skyline import undominated
from collegeflow.plans.sql import ADMISSIONS_CTE, LATEST_RANKING_CTE, clean_sql, with_ctes
from collegeflow.sources.files import read_input
from collegeflow.sources.workspace import cut_lineage, publish_table, table_path


def _admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.prepare_admissions(read_input(spark, data_dir, "college_admissions"))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.latest_ranking(read_input(spark, data_dir, "world_rankings"))


def _colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.prepare_colleges(read_input(spark, data_dir, "college_data"))


def _materialised_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ranking rows computed once (one shuffle of the ranking rows) and checkpointed,
    for jobs that read them in several joins."""
    return cut_lineage(_latest(spark, data_dir))


def global_rnk_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions figures full-outer-joined with each institution's latest world ranking."""
    return tr.admissions_with_ranking(_admissions(spark, data_dir), _materialised_latest(spark, data_dir))


ADMISSIONS_RANKING_JOIN_CTE = """
trends AS (
    SELECT a.Name, a.Applicants_total, a.Admissions_total, a.Enrolled_total, a.State_abbreviation,
           l.institution, l.year, l.world_rank, l.national_rank, l.country
    FROM admissions a FULL OUTER JOIN latest l ON a.Name = l.institution
)"""

GLOBAL_RANK_TRENDS_SQL = with_ctes(LATEST_RANKING_CTE, ADMISSIONS_CTE, ADMISSIONS_RANKING_JOIN_CTE) + (
    "\nSELECT * FROM trends"
)


def state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total applicants and admissions per state over the admissions snapshot."""
    return tr.state_totals(_admissions(spark, data_dir))


STATE_TRENDS_SQL = """
SELECT state_abbreviation, CAST(sum(applicants_total) AS BIGINT) AS total_applicants,
       CAST(sum(admissions_total) AS BIGINT) AS total_admissions
FROM college_admissions GROUP BY 1
"""


def state_trends_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants and admissions per state and year, stacking 2015 admissions with 2016 college data."""
    return tr.state_totals_by_year(_admissions(spark, data_dir), _colleges(spark, data_dir))


STATE_YEAR_CTE = """
stacked AS (
    SELECT Name, Applicants_total AS applicants, Admissions_total AS admissions,
           State_abbreviation AS state, 2015 AS year
    FROM admissions
    UNION ALL
    SELECT c.Name, c.Apps, c.Accept, p.state, 2016
    FROM (SELECT DISTINCT college_name AS Name, apps AS Apps, accept AS Accept FROM college_data) c
    JOIN (SELECT DISTINCT Name, State_abbreviation AS state FROM admissions) p ON c.Name = p.Name
),
state_year AS (
    SELECT state AS state_abbreviation, CAST(year AS INT) AS year,
           CAST(sum(applicants) AS BIGINT) AS total_applicants,
           CAST(sum(admissions) AS BIGINT) AS total_admissions
    FROM stacked
    WHERE Name IS NOT NULL AND applicants IS NOT NULL AND admissions IS NOT NULL AND state IS NOT NULL
    GROUP BY 1, 2
)"""

STATE_TRENDS_YEAR_SQL = with_ctes(ADMISSIONS_CTE, STATE_YEAR_CTE) + "\nSELECT * FROM state_year"


def state_trends_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side 2015 and 2016 state totals with their change."""
    return tr.year_over_year_state_change(state_trends_year(spark, data_dir))


STATE_TRENDS_YEAR_CHANGE_SQL = with_ctes(ADMISSIONS_CTE, STATE_YEAR_CTE) + """
SELECT state_abbreviation,
       max(total_applicants) FILTER (WHERE year = 2015) AS applicants_2015,
       max(total_applicants) FILTER (WHERE year = 2016) AS applicants_2016,
       max(total_admissions) FILTER (WHERE year = 2015) AS admissions_2015,
       max(total_admissions) FILTER (WHERE year = 2016) AS admissions_2016,
       max(total_applicants) FILTER (WHERE year = 2016) - max(total_applicants) FILTER (WHERE year = 2015)
           AS applicants_change,
       max(total_admissions) FILTER (WHERE year = 2016) - max(total_admissions) FILTER (WHERE year = 2015)
           AS admissions_change
FROM state_year GROUP BY 1
"""


def recommended_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colleges whose 25th percentile bands the default applicant (reading 500, writing 550, math 650) meets, sorted."""
    return mt.recommended_colleges(mt.complete_score_bands(_admissions(spark, data_dir)))


_BANDS = (
    "reading_25_percentile, reading_75_percentile, math_25_percentile, math_75_percentile, "
    "writing_25_percentile, writing_75_percentile"
)
_COMPLETE = (
    "Name IS NOT NULL AND reading_25_percentile IS NOT NULL AND reading_75_percentile IS NOT NULL "
    "AND math_25_percentile IS NOT NULL AND math_75_percentile IS NOT NULL "
    "AND writing_25_percentile IS NOT NULL AND writing_75_percentile IS NOT NULL"
)
_MEETS_25 = "reading_25_percentile <= 500 AND math_25_percentile <= 650 AND writing_25_percentile <= 550"
_MEETS_75 = "reading_75_percentile <= 500 AND math_75_percentile <= 650 AND writing_75_percentile <= 550"

RECOMMENDED_SQL = with_ctes(ADMISSIONS_CTE) + f"""
SELECT Name, {_BANDS}, 1 AS colleges_recommended
FROM admissions WHERE {_COMPLETE} AND {_MEETS_25}
"""


def high_probability_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colleges whose 75th percentile bands the default applicant meets, sorted."""
    return mt.high_probability_colleges(mt.complete_score_bands(_admissions(spark, data_dir)))


HIGH_PROBABILITY_SQL = with_ctes(ADMISSIONS_CTE) + f"""
SELECT Name, {_BANDS}, CASE WHEN {_MEETS_25} THEN 1 ELSE 0 END AS colleges_recommended, 1 AS high_prob_colleges
FROM admissions WHERE {_COMPLETE} AND {_MEETS_75}
"""


def acceptance_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions over applicants per state, from rows reporting both."""
    return tr.acceptance_rate_by_state(read_input(spark, data_dir, "college_admissions"))


ACCEPTANCE_RATE_BY_STATE_SQL = """
SELECT state_abbreviation, CAST(sum(applicants_total) AS BIGINT) AS total_applicants,
       CAST(sum(admissions_total) AS BIGINT) AS total_admissions,
       CASE WHEN sum(applicants_total) = 0 THEN NULL
            ELSE CAST(sum(admissions_total) AS DOUBLE) / sum(applicants_total) END AS acceptance_rate
FROM college_admissions WHERE applicants_total IS NOT NULL AND admissions_total IS NOT NULL
GROUP BY 1
"""


def yield_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled over admitted per state, from rows reporting both."""
    return tr.yield_by_state(read_input(spark, data_dir, "college_admissions"))


YIELD_BY_STATE_SQL = """
SELECT state_abbreviation, CAST(sum(admissions_total) AS BIGINT) AS total_admissions,
       CAST(sum(enrolled_total) AS BIGINT) AS total_enrolled,
       CASE WHEN sum(admissions_total) = 0 THEN NULL
            ELSE CAST(sum(enrolled_total) AS DOUBLE) / sum(admissions_total) END AS yield_rate
FROM college_admissions WHERE admissions_total IS NOT NULL AND enrolled_total IS NOT NULL
GROUP BY 1
"""


def acceptance_rate_by_rank_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance rates per band of 100 latest world ranks, over matching admissions-ranking pairs."""
    return tr.acceptance_rate_by_rank_band(_admissions(spark, data_dir), _latest(spark, data_dir))


ACCEPTANCE_RATE_BY_RANK_BAND_SQL = with_ctes(LATEST_RANKING_CTE, ADMISSIONS_CTE) + """
SELECT CAST(floor((l.world_rank - 1) / 100) + 1 AS INT) AS rank_band, count(*) AS pairs,
       CAST(sum(a.Applicants_total) AS BIGINT) AS total_applicants,
       CAST(sum(a.Admissions_total) AS BIGINT) AS total_admissions,
       CASE WHEN sum(a.Applicants_total) = 0 THEN NULL
            ELSE CAST(sum(a.Admissions_total) AS DOUBLE) / sum(a.Applicants_total) END AS acceptance_rate
FROM admissions a JOIN latest l ON a.Name = l.institution
WHERE a.Name IS NOT NULL AND a.Applicants_total IS NOT NULL AND a.Admissions_total IS NOT NULL
  AND l.world_rank IS NOT NULL
GROUP BY 1
"""


def admissions_ranking_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of matched, admissions-only and ranking-only rows of the admissions-ranking join."""
    return tr.ranking_match_summary(_admissions(spark, data_dir), _latest(spark, data_dir))


MATCH_SUMMARY_SQL = with_ctes(LATEST_RANKING_CTE, ADMISSIONS_CTE, ADMISSIONS_RANKING_JOIN_CTE) + """
SELECT 'matched' AS match_kind, count(*) FILTER (WHERE institution IS NOT NULL AND Name IS NOT NULL) AS row_count
FROM trends
UNION ALL
SELECT 'admissions_only', count(*) FILTER (WHERE institution IS NULL) FROM trends
UNION ALL
SELECT 'ranking_only', count(*) FILTER (WHERE institution IS NOT NULL AND Name IS NULL) FROM trends
"""


def colleges_without_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """2016 college names equal to no cleaned admissions name, so they drop out of yearly totals."""
    return tr.colleges_without_state(read_input(spark, data_dir, "college_data"), _admissions(spark, data_dir))


COLLEGES_WITHOUT_STATE_SQL = f"""
WITH names AS (SELECT DISTINCT {clean_sql('name')} AS n FROM college_admissions WHERE name IS NOT NULL),
colleges AS (SELECT DISTINCT college_name AS Name FROM college_data WHERE college_name IS NOT NULL)
SELECT Name, {clean_sql('Name')} IN (SELECT n FROM names) AS matches_after_cleaning
FROM colleges WHERE Name NOT IN (SELECT n FROM names)
"""


def institutions_in_two_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned admissions names reported in more than one state."""
    return tr.names_in_several_states(_admissions(spark, data_dir))


INSTITUTIONS_IN_TWO_STATES_SQL = f"""
SELECT Name, count(DISTINCT state_abbreviation) AS state_count,
       list_sort(list(DISTINCT state_abbreviation)) AS states
FROM (SELECT {clean_sql('name')} AS Name, state_abbreviation FROM college_admissions)
WHERE Name IS NOT NULL AND state_abbreviation IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT state_abbreviation) >= 2
"""


def state_rank_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: admissions colleges, how many hold a latest world ranking, and the best such rank."""
    return tr.state_rank_presence(_admissions(spark, data_dir), _latest(spark, data_dir))


STATE_RANK_PRESENCE_SQL = with_ctes(LATEST_RANKING_CTE, ADMISSIONS_CTE) + """
, colleges AS (
    SELECT DISTINCT State_abbreviation AS state_abbreviation, Name FROM admissions
    WHERE State_abbreviation IS NOT NULL
),
ranks AS (SELECT institution, min(world_rank) AS best FROM latest GROUP BY 1)
SELECT c.state_abbreviation, count(c.Name) AS colleges, count(r.institution) AS ranked_colleges,
       min(r.best) AS best_world_rank
FROM colleges c LEFT JOIN ranks r ON c.Name = r.institution
GROUP BY 1
"""


def institution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile table keyed by unit_id: one wide row per reporting college."""
    profile = tr.institution_profile(_admissions(spark, data_dir), _latest(spark, data_dir), _colleges(spark, data_dir))
    return publish_table(profile, table_path(spark, "institution_profile"), key="unit_id")


INSTITUTION_PROFILE_SQL = with_ctes(LATEST_RANKING_CTE, ADMISSIONS_CTE) + """
, units AS (
    SELECT DISTINCT unit_id, Name, State_abbreviation AS state, Applicants_total AS applicants,
           Admissions_total AS admissions FROM admissions
),
ranks AS (SELECT institution, min(world_rank) AS best_world_rank, max(year) AS rank_year FROM latest GROUP BY 1),
figures AS (
    SELECT Name, CAST(sum(Apps) AS BIGINT) AS apps_2016, CAST(sum(Accept) AS BIGINT) AS accept_2016
    FROM (SELECT DISTINCT college_name AS Name, apps AS Apps, accept AS Accept FROM college_data) GROUP BY 1
)
SELECT u.unit_id, u.Name, u.state, u.applicants, u.admissions,
       CASE WHEN u.applicants = 0 THEN NULL ELSE CAST(u.admissions AS DOUBLE) / u.applicants END AS acceptance_rate,
       r.best_world_rank, r.rank_year, f.apps_2016, f.accept_2016
FROM units u LEFT JOIN ranks r ON u.Name = r.institution LEFT JOIN figures f ON u.Name = f.Name
"""


def acceptance_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of a college's acceptance rate from its three SAT 25th percentile bands."""
    return models.acceptance_rate_regression(read_input(spark, data_dir, "college_admissions"))


def state_acceptance_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: 2015 and 2016 acceptance rates from the yearly state totals, and the change."""
    return tr.acceptance_rate_change(state_trends_year(spark, data_dir))


STATE_ACCEPTANCE_RATE_CHANGE_SQL = with_ctes(ADMISSIONS_CTE, STATE_YEAR_CTE) + """
, rates AS (
    SELECT state_abbreviation, year,
           CASE WHEN total_applicants = 0 THEN NULL
                ELSE CAST(total_admissions AS DOUBLE) / total_applicants END AS rate
    FROM state_year
)
SELECT state_abbreviation,
       max(rate) FILTER (WHERE year = 2015) AS acceptance_rate_2015,
       max(rate) FILTER (WHERE year = 2016) AS acceptance_rate_2016,
       max(rate) FILTER (WHERE year = 2016) - max(rate) FILTER (WHERE year = 2015) AS rate_change
FROM rates GROUP BY 1
"""


def undominated_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colleges that no other college beats on world rank, acceptance rate and lower-quartile scores at once."""
    profile = tr.institution_profile(_admissions(spark, data_dir), _latest(spark, data_dir), _colleges(spark, data_dir))
    bands = ["sat_reading_25", "sat_math_25", "sat_writing_25"]
    published = read_input(spark, data_dir, "college_admissions").dropDuplicates(["unit_id"]).select("unit_id", *bands)
    colleges = profile.where("acceptance_rate <= 1").join(published, "unit_id")
    colleges = cut_lineage(colleges.select("unit_id", "Name", "best_world_rank", "acceptance_rate", *bands))
    return undominated(colleges.where("Name is not null"), smaller=["best_world_rank", *bands], greater=["acceptance_rate"])


UNDOMINATED_COLLEGES_SQL = f"""
WITH profile AS ({INSTITUTION_PROFILE_SQL}),
colleges AS (
    SELECT DISTINCT p.unit_id, p.Name, best_world_rank, acceptance_rate, sat_reading_25, sat_math_25, sat_writing_25
    FROM profile p JOIN college_admissions USING (unit_id)
    WHERE acceptance_rate <= 1 AND best_world_rank + sat_reading_25 + sat_math_25 + sat_writing_25 IS NOT NULL
)
SELECT * FROM colleges c WHERE NOT EXISTS (
    SELECT 1 FROM colleges b
    WHERE b.best_world_rank <= c.best_world_rank AND b.acceptance_rate >= c.acceptance_rate
      AND b.sat_reading_25 <= c.sat_reading_25 AND b.sat_math_25 <= c.sat_math_25 AND b.sat_writing_25 <= c.sat_writing_25
      AND (b.best_world_rank, b.acceptance_rate, b.sat_reading_25, b.sat_math_25, b.sat_writing_25)
       <> (c.best_world_rank, c.acceptance_rate, c.sat_reading_25, c.sat_math_25, c.sat_writing_25)
)
"""


def college_ranking_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every college name of the two admissions sources, the ranked institution that shares most of its words."""
    names = read_input(spark, data_dir, "college_admissions").select("name")
    names = names.union(read_input(spark, data_dir, "college_data").select("college_name"))
    ranked = read_input(spark, data_dir, "world_rankings").select(F.col("institution").alias("target"))
    return link_names(names, ranked).toDF("college", "institution", "similarity")


COLLEGE_RANKING_LINKS_SQL = """
WITH colleges AS (SELECT name AS college FROM college_admissions WHERE name IS NOT NULL UNION SELECT college_name FROM college_data),
institutions AS (SELECT DISTINCT institution FROM world_rankings WHERE institution IS NOT NULL),
c AS (SELECT college, list_distinct(regexp_extract_all(translate(college, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z]+')) AS w FROM colleges),
i AS (SELECT institution, list_distinct(regexp_extract_all(translate(institution, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z]+')) AS w FROM institutions),
shared AS (
    SELECT college, institution, any_value(a.n) AS n, any_value(b.n) AS m, count(*) AS common
    FROM (SELECT college, len(w) AS n, unnest(w) AS word FROM c) a JOIN (SELECT institution, len(w) AS n, unnest(w) AS word FROM i) b USING (word)
    GROUP BY college, institution
),
best AS (
    SELECT college, institution, common / (n + m - common) AS similarity FROM shared WHERE common / (n + m - common) > 0.5
    QUALIFY row_number() OVER (PARTITION BY college ORDER BY similarity DESC, institution <> college, institution) = 1
)
SELECT college, institution, similarity FROM colleges LEFT JOIN best USING (college)
"""
