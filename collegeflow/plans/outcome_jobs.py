"""Named jobs over applications and their decisions, each with SQL stating its result where exact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.operators import outcomes as oc
from collegeflow.operators.matching import SECTIONS, scoreable_colleges, scored_applicants
from collegeflow.operators.placement import place_applicants
from collegeflow.operators.selectivity import college_selectivity as selectivity
from collegeflow.plans.sql import MATCHING_CTE, with_ctes
from collegeflow.sources.files import read_input
from collegeflow.sources.workspace import cut_lineage, publish_table, stored, table_path


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_input(spark, data_dir, t) for t in ("applicant_outcomes", "applicant_scores", "college_admissions"))


def match_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission rates where a college was recommended, high-probability, both or neither."""
    outcomes, scores, colleges = _inputs(spark, data_dir)
    return oc.match_rule_outcomes(outcomes, scored_applicants(scores), scoreable_colleges(colleges))


_SCORED_APPLICATIONS_CTE = """
scored_applications AS (
    SELECT * FROM (SELECT DISTINCT * FROM applicant_outcomes) JOIN applicants USING (applicant_id) JOIN colleges USING (unit_id)
)"""

MATCH_RULE_OUTCOMES_SQL = with_ctes(MATCHING_CTE, _SCORED_APPLICATIONS_CTE) + """
SELECT CAST(r25 <= reading AND m25 <= math AND w25 <= writing AS INT) AS colleges_recommended,
       CAST(r75 <= reading AND m75 <= math AND w75 <= writing AS INT) AS high_prob_colleges,
       count(*) AS applications, count(*) FILTER (WHERE admitted = 1) AS admissions, avg(CAST(admitted = 1 AS INT)) AS admission_rate
FROM scored_applications WHERE admitted IS NOT NULL GROUP BY 1, 2
"""


def admitted_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each college's SAT bands recomputed from the applicants it admitted, beside the published ones."""
    outcomes, scores, colleges = _inputs(spark, data_dir)
    return oc.admitted_score_bands(outcomes, scored_applicants(scores), colleges)


ADMITTED_SCORE_BANDS_SQL = with_ctes(MATCHING_CTE) + """,
admitted AS (
    SELECT DISTINCT unit_id, applicant_id, reading, math, writing
    FROM applicant_outcomes JOIN applicants USING (applicant_id) WHERE admitted = 1
),
sections AS (
    SELECT unit_id, 'reading' AS section, reading AS score FROM admitted
    UNION ALL SELECT unit_id, 'math', math FROM admitted
    UNION ALL SELECT unit_id, 'writing', writing FROM admitted
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY unit_id, section ORDER BY score) AS place,
           count(*) OVER (PARTITION BY unit_id, section) AS total
    FROM sections
),
published AS (
    SELECT unit_id, 'reading' AS section, sat_reading_25 AS published_25, sat_reading_75 AS published_75 FROM college_admissions
    UNION SELECT unit_id, 'math', sat_math_25, sat_math_75 FROM college_admissions
    UNION SELECT unit_id, 'writing', sat_writing_25, sat_writing_75 FROM college_admissions
)
SELECT unit_id, section, count(*) AS admitted_applicants,
       min(score) FILTER (WHERE 4 * place >= total) AS p25, min(score) FILTER (WHERE 4 * place >= 3 * total) AS p75,
       published_25, published_75
FROM placed JOIN published USING (unit_id, section) GROUP BY ALL
"""


def colleges_applied_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every college, the ten other colleges that most of its applicants also applied to."""
    return oc.colleges_applied_together(oc.known_applications(*_inputs(spark, data_dir)))


_SOUND = """applicant_id IN (SELECT applicant_id FROM applicant_scores)
    AND unit_id IN (SELECT unit_id FROM college_admissions)"""

COLLEGES_APPLIED_TOGETHER_SQL = f"""
WITH applied AS (SELECT DISTINCT applicant_id, unit_id FROM applicant_outcomes WHERE {_SOUND})
SELECT unit_id, CAST(position AS INT) AS position, other_unit_id, shared_applicants FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY shared_applicants DESC, other_unit_id) AS position FROM (
        SELECT a.unit_id, b.unit_id AS other_unit_id, count(*) AS shared_applicants
        FROM applied a JOIN applied b ON a.applicant_id = b.applicant_id AND a.unit_id <> b.unit_id GROUP BY ALL
    )
) WHERE position <= 10
"""


def admit_chance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated chance of admission for every application with usable scores and bands."""
    outcomes, scores, colleges = _inputs(spark, data_dir)
    return oc.admit_chances(outcomes, scored_applicants(scores), scoreable_colleges(colleges))


def admission_outcomes_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six outcome datasets, replacing earlier ones; one row per dataset with its row count.

    They are the sound and the quarantined applications and the results of the four jobs above. The
    applicants' latest scores are computed once for all of them, and so are the applications with scores and bands.
    """
    outcomes, scores, admissions = _inputs(spark, data_dir)
    applicants, colleges = cut_lineage(scored_applicants(scores)), scoreable_colleges(admissions)
    sound, quarantined = oc.split_applications(outcomes, scores, admissions)
    root = table_path(spark, "outcome_datasets")
    sound = publish_table(sound, f"{root}/applications")
    # Scores and bands belong to known applicants and colleges, so the sound applications are all that can have them.
    scored = stored(oc.scored_applications(sound, applicants, colleges), "scored-applications")
    datasets = {
        "applications_quarantine": quarantined,
        "match_rule_outcomes": oc.match_rule_outcomes(outcomes, applicants, colleges, scored),
        "admitted_score_bands": oc.admitted_score_bands(outcomes, applicants, admissions),
        "colleges_applied_together": oc.colleges_applied_together(sound),
        "admit_chance_model": oc.admit_chances(outcomes, applicants, colleges, scored),
    }
    written = {"applications": sound} | {name: publish_table(rows, f"{root}/{name}") for name, rows in datasets.items()}
    counts = [rows.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count")) for name, rows in written.items()]
    return reduce(DataFrame.unionByName, counts)


ADMISSION_OUTCOMES_RUN_SQL = f"""
SELECT 'applications' AS dataset, (SELECT count(DISTINCT application_id) FROM applicant_outcomes WHERE {_SOUND}) AS row_count
UNION ALL SELECT 'applications_quarantine', (SELECT count(DISTINCT application_id) FROM applicant_outcomes WHERE NOT ({_SOUND}))
UNION ALL SELECT 'match_rule_outcomes', (SELECT count(*) FROM ({MATCH_RULE_OUTCOMES_SQL}))
UNION ALL SELECT 'admitted_score_bands', (SELECT count(*) FROM ({ADMITTED_SCORE_BANDS_SQL}))
UNION ALL SELECT 'colleges_applied_together', (SELECT count(*) FROM ({COLLEGES_APPLIED_TOGETHER_SQL}))
UNION ALL SELECT 'admit_chance_model', (SELECT count(*) FROM ({with_ctes(MATCHING_CTE, _SCORED_APPLICATIONS_CTE)} SELECT * FROM scored_applications))
"""


def seat_assignment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place applicants at colleges with limited seats; write the placements, and each college's seats and free seats.

    A college has a seat for every applicant with usable scores whom it admitted. Applicants prefer colleges
    with higher lower-quartile scores (reading, writing, math), colleges prefer applicants with a higher SAT total.
    """
    outcomes, scores, admissions = _inputs(spark, data_dir)
    total = sum((F.col(s) for s in SECTIONS[1:]), F.col(SECTIONS[0]))
    applicants = scored_applicants(scores).select("applicant_id", total.alias("score"))
    bands = [F.col(f"sat_{s}_25") for s in ("reading", "writing", "math")]
    preference = F.struct(*[x for b in bands for x in (b.isNull(), -b)], "unit_id")
    colleges = admissions.dropDuplicates(["unit_id"]).select("unit_id", preference.alias("preference"))
    applied = outcomes.groupBy("applicant_id", "unit_id").agg(F.max(F.coalesce(F.col("admitted") == 1, F.lit(False))).alias("admitted"))
    applied = cut_lineage(applied.join(applicants, "applicant_id").join(colleges, "unit_id"))
    seats = applied.groupBy("unit_id").agg(F.count_if("admitted").alias("seats"))
    placed = place_applicants(applied.drop("admitted"), seats)
    root = table_path(spark, "seat_assignment")
    placed = publish_table(placed.select("applicant_id", "unit_id"), f"{root}/placements", key="applicant_id")
    taken = placed.where("unit_id is not null").groupBy("unit_id").agg(F.count("*").alias("taken"))
    left = colleges.select("unit_id").join(seats, "unit_id", "left").join(taken, "unit_id", "left").na.fill(0, ["seats", "taken"])
    publish_table(left.select("unit_id", "seats", (F.col("seats") - F.col("taken")).alias("free_seats")), f"{root}/colleges", key="unit_id")
    return placed


def scores_at_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application with the scores that the applicant had on file when the college decided."""
    outcomes, scores, _ = _inputs(spark, data_dir)
    return oc.scores_at_decision(outcomes, scores)


SCORES_AT_DECISION_SQL = """
SELECT application_id, a.applicant_id, unit_id, admitted, decision_date,
       submission_id, sat_reading_score, sat_writing_score, sat_math_score
FROM (SELECT DISTINCT * FROM applicant_outcomes) a
LEFT JOIN (SELECT DISTINCT * FROM applicant_scores) s
    ON s.applicant_id = a.applicant_id AND CAST(s.received_at AS TIMESTAMP)::DATE <= a.decision_date
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
"""


def admission_rate_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each college, how the rate of admission rises with an applicant's SAT total."""
    outcomes, scores, colleges = _inputs(spark, data_dir)
    return oc.admission_rate_by_score(outcomes, scored_applicants(scores), colleges)


# The curve at a total: of all runs of totals that start at or before it, the largest of the smallest mean rates up to or beyond it.
ADMISSION_RATE_BY_SCORE_SQL = with_ctes(MATCHING_CTE) + """,
points AS (
    SELECT unit_id, reading + math + writing AS sat_total, count(*) AS applications, count(*) FILTER (WHERE admitted = 1) AS admissions
    FROM (SELECT DISTINCT * FROM applicant_outcomes) JOIN applicants USING (applicant_id)
    WHERE admitted IN (0, 1) AND unit_id IN (SELECT unit_id FROM college_admissions) GROUP BY ALL
),
runs AS (
    SELECT unit_id, a.sat_total AS low, b.sat_total AS high,
           sum(b.admissions) OVER w / sum(b.applications) OVER w AS rate
    FROM points a JOIN points b USING (unit_id) WHERE a.sat_total <= b.sat_total
    WINDOW w AS (PARTITION BY unit_id, a.sat_total ORDER BY b.sat_total)
),
floors AS (
    SELECT unit_id, low, high AS sat_total, min(rate) OVER (PARTITION BY unit_id, low ORDER BY high DESC) AS rate FROM runs
)
SELECT unit_id, sat_total, applications, admissions, max(rate) AS admission_rate
FROM floors JOIN points USING (unit_id, sat_total) GROUP BY ALL
"""


def college_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How hard each college is to get into, from applicants whom one college admitted and another rejected."""
    outcomes, _, colleges = _inputs(spark, data_dir)
    return selectivity(outcomes.join(colleges.select("unit_id").distinct(), "unit_id", "left_semi"))


def applicant_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many applicants seek and win places in which state, by home state."""
    return oc.applicant_state_flows(*_inputs(spark, data_dir))


APPLICANT_STATE_FLOWS_SQL = with_ctes(MATCHING_CTE) + """
SELECT upper(trim(home_state)) AS home_state, upper(trim(state_abbreviation)) AS college_state,
       count(DISTINCT applicant_id) AS applicants, count(*) AS applications, count(*) FILTER (WHERE admitted = 1) AS admissions
FROM (SELECT DISTINCT * FROM applicant_outcomes) JOIN latest_submission USING (applicant_id)
JOIN (SELECT DISTINCT unit_id, state_abbreviation FROM college_admissions) USING (unit_id)
GROUP BY 1, 2
"""


def college_applicant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of colleges that compete for the same applicants, from how many applicants each two share."""
    return oc.college_applicant_groups(oc.known_applications(*_inputs(spark, data_dir)))
