"""Declared schemas of the raw input tables and the working names of admissions columns."""

from pyspark.sql import types as T

WORLD_RANKINGS_SCHEMA = T.StructType(
    [
        T.StructField("world_rank", T.IntegerType()),
        T.StructField("institution", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("national_rank", T.IntegerType()),
        T.StructField("quality_of_education", T.IntegerType()),
        T.StructField("alumni_employment", T.IntegerType()),
        T.StructField("quality_of_faculty", T.IntegerType()),
        T.StructField("publications", T.IntegerType()),
        T.StructField("influence", T.IntegerType()),
        T.StructField("citations", T.IntegerType()),
        T.StructField("broad_impact", T.IntegerType()),
        T.StructField("patents", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)

COLLEGE_ADMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("applicants_total", T.IntegerType()),
        T.StructField("admissions_total", T.IntegerType()),
        T.StructField("enrolled_total", T.IntegerType()),
        T.StructField("state_abbreviation", T.StringType()),
        T.StructField("sat_reading_25", T.IntegerType()),
        T.StructField("sat_reading_75", T.IntegerType()),
        T.StructField("sat_math_25", T.IntegerType()),
        T.StructField("sat_math_75", T.IntegerType()),
        T.StructField("sat_writing_25", T.IntegerType()),
        T.StructField("sat_writing_75", T.IntegerType()),
        T.StructField("act_composite_25", T.IntegerType()),
        T.StructField("act_composite_75", T.IntegerType()),
    ]
)

COLLEGE_DATA_SCHEMA = T.StructType(
    [T.StructField("college_name", T.StringType()), T.StructField("private", T.StringType())]
    + [
        T.StructField(c, T.IntegerType())
        for c in (
            "apps", "accept", "enroll", "top10perc", "top25perc", "f_undergrad", "p_undergrad",
            "outstate", "room_board", "books", "personal", "phd", "terminal",
        )
    ]
    + [T.StructField("s_f_ratio", T.DoubleType())]
    + [T.StructField(c, T.IntegerType()) for c in ("perc_alumni", "expend", "grad_rate")]
)

APPLICANT_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("applicant_id", T.LongType()),
        T.StructField("sat_reading_score", T.IntegerType()),
        T.StructField("sat_writing_score", T.IntegerType()),
        T.StructField("sat_math_score", T.IntegerType()),
        T.StructField("act_composite_score", T.IntegerType()),
        T.StructField("home_state", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

APPLICANT_OUTCOMES_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("applicant_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("admitted", T.IntegerType()),
        T.StructField("decision_date", T.DateType()),
    ]
)

INPUT_SCHEMAS = {
    "world_rankings": WORLD_RANKINGS_SCHEMA,
    "college_admissions": COLLEGE_ADMISSIONS_SCHEMA,
    "college_data": COLLEGE_DATA_SCHEMA,
    "applicant_scores": APPLICANT_SCORES_SCHEMA,
    "applicant_outcomes": APPLICANT_OUTCOMES_SCHEMA,
}

# Raw admissions column -> working name used by every admissions job.
ADMISSIONS_WORKING_NAMES = {
    "name": "Name",
    "applicants_total": "Applicants_total",
    "admissions_total": "Admissions_total",
    "enrolled_total": "Enrolled_total",
    "state_abbreviation": "State_abbreviation",
    "sat_reading_25": "reading_25_percentile",
    "sat_reading_75": "reading_75_percentile",
    "sat_math_25": "math_25_percentile",
    "sat_math_75": "math_75_percentile",
    "sat_writing_25": "writing_25_percentile",
    "sat_writing_75": "writing_75_percentile",
    "act_composite_25": "ACT_25_percentile",
    "act_composite_75": "ACT_75_percentile",
}

# Spreadsheet-style headers of the admissions export and their working names.
ADMISSIONS_EXPORT_HEADERS = {
    "Applicants total": "Applicants_total",
    "Admissions total": "Admissions_total",
    "Enrolled total": "Enrolled_total",
    "State abbreviation": "State_abbreviation",
    "SAT Critical Reading 25th percentile score": "reading_25_percentile",
    "SAT Critical Reading 75th percentile score": "reading_75_percentile",
    "SAT Math 25th percentile score": "math_25_percentile",
    "SAT Math 75th percentile score": "math_75_percentile",
    "SAT Writing 25th percentile score": "writing_25_percentile",
    "SAT Writing 75th percentile score": "writing_75_percentile",
    "ACT Composite 25th percentile score": "ACT_25_percentile",
    "ACT Composite 75th percentile score": "ACT_75_percentile",
}

# The six SAT band columns in dataset order: reading 25/75, math 25/75, writing 25/75.
SAT_BANDS = (
    "reading_25_percentile",
    "reading_75_percentile",
    "math_25_percentile",
    "math_75_percentile",
    "writing_25_percentile",
    "writing_75_percentile",
)
