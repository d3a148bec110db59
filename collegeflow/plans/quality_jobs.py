"""Named ingest and data-quality jobs over the raw tables, with SQL stating each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from collegeflow.operators import quality as q
from collegeflow.operators import ranking as rk
from collegeflow.operators import trends as tr
from collegeflow.operators.names import one_edit_apart
from collegeflow.plans.sql import ADMISSIONS_CTE, clean_sql, with_ctes
from collegeflow.sources.files import read_input
from collegeflow.sources.workspace import publish_table, table_path
from collegeflow.sources.schemas import INPUT_SCHEMAS

INPUTS = ("world_rankings", "college_admissions", "college_data", "applicant_scores")


def ingest_world_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranking table (raw rows, cleaned institution names), replacing the previous one."""
    rows = rk.clean_institutions(read_input(spark, data_dir, "world_rankings"))
    return publish_table(rows, table_path(spark, "world_rankings"))


INGEST_WORLD_RANKINGS_SQL = f"""
SELECT world_rank, {clean_sql('institution')} AS institution, country, national_rank, quality_of_education,
       alumni_employment, quality_of_faculty, publications, influence, citations, broad_impact, patents,
       score, year
FROM world_rankings
"""


def ingest_college_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the admissions table (working column names, cleaned names), replacing the previous one."""
    rows = tr.prepare_admissions(read_input(spark, data_dir, "college_admissions"))
    return publish_table(rows, table_path(spark, "college_admissions"))


INGEST_COLLEGE_ADMISSIONS_SQL = with_ctes(ADMISSIONS_CTE) + "\nSELECT * FROM admissions"


def ingest_college_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the college table of distinct (Name, Apps, Accept) rows, replacing the previous one."""
    rows = tr.prepare_colleges(read_input(spark, data_dir, "college_data"))
    return publish_table(rows, table_path(spark, "college_data"))


INGEST_COLLEGE_DATA_SQL = "SELECT DISTINCT college_name AS Name, apps AS Apps, accept AS Accept FROM college_data"


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of every input table."""
    return q.missing_value_profile({t: read_input(spark, data_dir, t) for t in INPUTS})


def _missing_sql_expr(name: str, data_type: T.DataType) -> str:
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return f"{name} IS NULL OR isnan({name})"
    if isinstance(data_type, T.StringType):
        return f"{name} IS NULL OR lower(trim({name})) = 'nan'"
    return f"{name} IS NULL"


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {_missing_sql_expr(f.name, f.dataType)}) AS missing_count, count(*) AS row_count "
    f"FROM {t}"
    for t in INPUTS
    for f in INPUT_SCHEMAS[t].fields
)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows per input table."""
    return q.duplicate_report({t: read_input(spark, data_dir, t) for t in INPUTS})


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_row_count, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in INPUTS
)


def _name_sources(spark: SparkSession, data_dir: str, with_colleges: bool) -> DataFrame:
    sources = {
        "institution": read_input(spark, data_dir, "world_rankings"),
        "name": read_input(spark, data_dir, "college_admissions"),
    }
    if with_colleges:
        sources["college_name"] = read_input(spark, data_dir, "college_data")
    return q.raw_names(sources)


def clean_institution_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw institution or college name next to its cleaned form."""
    return q.clean_name_map(_name_sources(spark, data_dir, with_colleges=True))


CLEAN_NAMES_SQL = f"""
SELECT raw_name, {clean_sql('raw_name')} AS clean_name FROM (
    SELECT institution AS raw_name FROM world_rankings
    UNION SELECT name FROM college_admissions
    UNION SELECT college_name FROM college_data
) WHERE raw_name IS NOT NULL
"""


def name_collisions_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned names that two or more distinct raw ranking or admissions names collapse into."""
    return q.name_collisions(_name_sources(spark, data_dir, with_colleges=False))


NAME_COLLISIONS_SQL = f"""
SELECT clean_name, count(*) AS raw_name_count, list_sort(list(raw_name)) AS raw_names FROM (
    SELECT raw_name, {clean_sql('raw_name')} AS clean_name FROM (
        SELECT institution AS raw_name FROM world_rankings UNION SELECT name FROM college_admissions
    ) WHERE raw_name IS NOT NULL
) GROUP BY 1 HAVING count(*) >= 2
"""


def institution_name_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of cleaned institution or college names that are one typing error apart."""
    names = q.clean_name_map(_name_sources(spark, data_dir, with_colleges=True))
    return one_edit_apart(names.select(names["clean_name"].alias("name")))


NAME_NEAR_DUPLICATES_SQL = f"""
WITH names AS (SELECT DISTINCT clean_name AS name FROM ({CLEAN_NAMES_SQL}))
SELECT a.name AS name_a, b.name AS name_b FROM names a JOIN names b
  ON a.name < b.name AND length(b.name) BETWEEN length(a.name) - 1 AND length(a.name) + 1 AND levenshtein(a.name, b.name) = 1
"""


def validate_college_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine admissions units breaking basic rules, one row per (unit_id, rule).

    Failing units go to the quarantine table and passing units to the clean admissions table;
    the quarantine rows are returned.
    """
    failures, passing = q.validate_admissions(read_input(spark, data_dir, "college_admissions"))
    publish_table(passing, table_path(spark, "college_admissions_clean"), key="unit_id")
    return publish_table(failures, table_path(spark, "college_admissions_quarantine"), key="unit_id")


VALIDATE_ADMISSIONS_SQL = f"""
WITH units AS (SELECT DISTINCT * FROM college_admissions),
checks AS (
    SELECT unit_id, 'name_missing' AS rule, name IS NULL OR trim({clean_sql('name')}) = '' AS failed FROM units
    UNION ALL SELECT unit_id, 'count_missing',
        applicants_total IS NULL OR admissions_total IS NULL OR enrolled_total IS NULL FROM units
    UNION ALL SELECT unit_id, 'admitted_over_applied', admissions_total > applicants_total FROM units
    UNION ALL SELECT unit_id, 'enrolled_over_admitted', enrolled_total > admissions_total FROM units
    UNION ALL SELECT unit_id, 'band_inverted',
        coalesce(sat_reading_25 > sat_reading_75, false) OR coalesce(sat_math_25 > sat_math_75, false)
        OR coalesce(sat_writing_25 > sat_writing_75, false) FROM units
    UNION ALL SELECT unit_id, 'band_out_of_range',
        coalesce(sat_reading_25 NOT BETWEEN 200 AND 800, false)
        OR coalesce(sat_reading_75 NOT BETWEEN 200 AND 800, false)
        OR coalesce(sat_math_25 NOT BETWEEN 200 AND 800, false) OR coalesce(sat_math_75 NOT BETWEEN 200 AND 800, false)
        OR coalesce(sat_writing_25 NOT BETWEEN 200 AND 800, false)
        OR coalesce(sat_writing_75 NOT BETWEEN 200 AND 800, false) FROM units
)
SELECT unit_id, rule FROM checks WHERE coalesce(failed, false)
"""


def validate_college_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 2016 college rows breaking each rule; all four rules reported.

    The failing rows, with the rules each breaks, are written to the quarantine table.
    """
    summary, failing = q.validate_college_data(read_input(spark, data_dir, "college_data"))
    publish_table(failing, table_path(spark, "college_data_quarantine"))
    return summary


VALIDATE_COLLEGE_DATA_SQL = """
WITH d AS (SELECT DISTINCT * FROM college_data)
SELECT 'accept_over_apps' AS rule, count(*) FILTER (WHERE accept > apps) AS rows FROM d
UNION ALL SELECT 'enroll_over_accept', count(*) FILTER (WHERE enroll > accept) FROM d
UNION ALL SELECT 'percent_over_100', count(*) FILTER (WHERE coalesce(top10perc > 100, false)
    OR coalesce(top25perc > 100, false) OR coalesce(phd > 100, false) OR coalesce(terminal > 100, false)
    OR coalesce(perc_alumni > 100, false) OR coalesce(grad_rate > 100, false)) FROM d
UNION ALL SELECT 'count_missing', count(*) FILTER (WHERE apps IS NULL OR accept IS NULL) FROM d
"""


def validate_world_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking rows breaking each basic rule; all five rules reported."""
    return q.validate_world_rankings(read_input(spark, data_dir, "world_rankings"))


VALIDATE_WORLD_RANKINGS_SQL = f"""
WITH r AS (SELECT *, {clean_sql('institution')} AS inst FROM world_rankings),
g AS (SELECT inst, year, count(*) AS n FROM r WHERE inst IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2)
SELECT 'institution_missing' AS rule, count(*) FILTER (WHERE institution IS NULL OR trim(inst) = '') AS row_count
FROM r
UNION ALL SELECT 'year_missing', count(*) FILTER (WHERE year IS NULL) FROM r
UNION ALL SELECT 'world_rank_missing', count(*) FILTER (WHERE world_rank IS NULL) FROM r
UNION ALL SELECT 'rank_not_positive', count(*) FILTER (WHERE coalesce(world_rank <= 0, false)
    OR coalesce(national_rank <= 0, false)) FROM r
UNION ALL SELECT 'repeated_institution_year', coalesce(CAST(sum(n) FILTER (WHERE n >= 2) AS BIGINT), 0) FROM g
"""


def incomplete_admissions_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions rows missing the name or any SAT band, with the number missing."""
    return q.incomplete_score_rows(read_input(spark, data_dir, "college_admissions"))


INCOMPLETE_ROWS_SQL = """
SELECT unit_id, CAST((name IS NULL)::INT + (sat_reading_25 IS NULL)::INT + (sat_reading_75 IS NULL)::INT
       + (sat_math_25 IS NULL)::INT + (sat_math_75 IS NULL)::INT + (sat_writing_25 IS NULL)::INT
       + (sat_writing_75 IS NULL)::INT AS INT) AS missing_count
FROM college_admissions WHERE missing_count >= 1
"""


def inverted_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAT bands whose 25th percentile exceeds the 75th, per distinct unit and section."""
    return q.inverted_score_bands(read_input(spark, data_dir, "college_admissions"))


INVERTED_BANDS_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM college_admissions)
SELECT unit_id, 'reading' AS section, {clean_sql('name')} AS Name, sat_reading_25 AS p25, sat_reading_75 AS p75
FROM u WHERE sat_reading_25 > sat_reading_75
UNION ALL SELECT unit_id, 'math', {clean_sql('name')}, sat_math_25, sat_math_75 FROM u WHERE sat_math_25 > sat_math_75
UNION ALL SELECT unit_id, 'writing', {clean_sql('name')}, sat_writing_25, sat_writing_75
FROM u WHERE sat_writing_25 > sat_writing_75
"""
