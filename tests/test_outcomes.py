"""Applications, names one typing error apart and rank correlation, on made-up rows and held-out decisions."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from collegeflow.operators import outcomes as oc
from collegeflow.operators.correlation import criteria_correlation
from collegeflow.operators.matching import scoreable_colleges, scored_applicants
from collegeflow.operators.names import one_edit_apart
from collegeflow.operators.outcomes import admit_chances, colleges_applied_together, known_applications, shared_applicants, split_applications
from collegeflow.plans.outcome_jobs import admission_outcomes_run
from collegeflow.sources.files import read_input
from collegeflow.sources.schemas import APPLICANT_OUTCOMES_SCHEMA
from tests.conftest import data_dir


def _edits(a: str, b: str) -> bool:
    """Whether one edit turns the shorter name ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_names_one_edit_apart_match_brute_force(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("aB ", k=rng.randrange(6))) for _ in range(150)} | {"x" * 400, "x" * 399, "x" * 200 + "y" + "x" * 199}
    rows = [(n,) for n in names] + [("aa",), (None,)]
    found = {tuple(r) for r in one_edit_apart(spark.createDataFrame(rows, "name string")).collect()}
    assert ("", "a") in found
    assert found == {(a, b) for a in names for b in names if a < b and _edits(*sorted((a, b), key=len))}


def test_forms_of_names_are_made_and_shuffled_once(spark):
    pairs = one_edit_apart(spark.createDataFrame([("ab",), ("abc",)], "name string"))
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("posexplode") == 1


def test_correlation_with_ties_and_far_apart_values(spark):
    rng = random.Random(7)
    values = [-2_000_000_000, -70_000, -1, 0, 3, 65_535, 65_536, 1_000_000, 2_000_000_000]
    rows = [(rng.choice((2001, 2002)), rng.choice(values), rng.choice([*values, None]), 4) for _ in range(300)]
    rows += [(None, 1, 1, 1), (2003, None, 1, 1), (2004, 5, 6, 7)]
    table = spark.createDataFrame(rows, "year int, world_rank int, citations int, patents int")
    found = {(r.year, r.criterion): (r.row_count, r.rank_correlation) for r in criteria_correlation(table, ("citations", "patents")).collect()}
    assert set(found) == {(y, c) for y in (2001, 2002, 2004) for c in ("citations", "patents")}
    for year in (2001, 2002):
        used = pd.DataFrame([r[1:3] for r in rows if r[0] == year and r[2] is not None], columns=["x", "y"])
        assert found[year, "citations"] == (len(used), pytest.approx(used.x.rank().corr(used.y.rank())))
        assert found[year, "patents"][1] is None
    assert found[2004, "citations"] == (1, None)


def test_applications_to_unknown_colleges_or_by_unknown_applicants_are_set_apart(spark):
    outcomes = spark.createDataFrame(
        [(1, 10, 7, 1, None), (1, 10, 7, 1, None), (2, 10, 99, 0, None), (3, 88, 7, None, None), (4, 88, 99, 1, None)], APPLICANT_OUTCOMES_SCHEMA
    )
    scores = spark.createDataFrame([(10,), (10,)], "applicant_id long")
    colleges = spark.createDataFrame([(7,), (7,)], "unit_id long")
    sound, quarantined = split_applications(outcomes, scores, colleges)
    assert [r.application_id for r in sound.collect()] == [1]
    assert sorted(r.application_id for r in quarantined.collect()) == [2, 3, 4]
    for part in (sound, quarantined):  # split once, not again for each part
        assert "Join" not in part._jdf.queryExecution().optimizedPlan().toString()


def test_colleges_applied_together_break_ties_by_id(spark):
    applied = {1: (5, 6, 7), 2: (5, 7), 3: (8,), 4: (5, 6)}
    rows = [(a, u) for a, units in applied.items() for u in units] + [(1, 5)]
    found = colleges_applied_together(spark.createDataFrame(rows, "applicant_id long, unit_id long"), n=1)
    assert sorted(map(tuple, found.collect())) == [(5, 1, 6, 2), (6, 1, 5, 2), (7, 1, 5, 2)]


def test_shared_applicants_are_counted_without_joining_applications(spark):
    rows = [(1, 5), (1, 6), (1, 6), (2, 6), (2, 5), (2, None), (3, 5), (None, 5), (None, 6)]
    shared = shared_applicants(spark.createDataFrame(rows, "applicant_id long, unit_id long"))
    assert "Join" not in shared._jdf.queryExecution().optimizedPlan().toString()
    assert list(map(tuple, shared.collect())) == [(5, 6, 2)]


def test_known_applications_keep_copies(spark):
    rows = spark.createDataFrame([(10, 7), (10, 7), (10, 99), (88, 7), (None, 7)], "applicant_id long, unit_id long")
    known = known_applications(rows, rows.where("applicant_id = 10"), rows.where("unit_id = 7"))
    assert list(map(tuple, known.collect())) == [(10, 7), (10, 7)]


def test_admit_chances_rank_decisions_they_have_not_seen(spark):
    folder = data_dir("sf0.01")
    outcomes = read_input(spark, folder, "applicant_outcomes").dropDuplicates(["application_id"])
    held_out = F.col("application_id") % 3 == 0
    hidden = outcomes.withColumn("admitted", F.when(~held_out, F.col("admitted")))
    applicants = scored_applicants(read_input(spark, folder, "applicant_scores"))
    colleges = scoreable_colleges(read_input(spark, folder, "college_admissions"))
    truth = outcomes.where(held_out & F.col("admitted").isNotNull()).select("application_id", F.col("admitted").alias("truth"))
    seen = admit_chances(hidden, applicants, colleges).join(truth, "application_id").toPandas()
    ranks, good = seen.admit_chance.rank(), seen.truth == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.75
    assert abs(seen.admit_chance.mean() - seen.truth.mean()) < 0.03


def test_admit_chances_without_decisions_are_null(spark):
    outcomes = spark.createDataFrame([(1, 10, 7, 1, None), (2, 10, 7, None, None)], APPLICANT_OUTCOMES_SCHEMA)
    applicants = spark.createDataFrame([(10, 500, 500, 500)], "applicant_id long, reading int, math int, writing int")
    bands = ", ".join(f"{s}_{b}_percentile int" for s in ("reading", "math", "writing") for b in (25, 75))
    colleges = spark.createDataFrame([(7, *[450] * 6)], f"unit_id long, {bands}")
    assert [r.admit_chance for r in admit_chances(outcomes, applicants, colleges).collect()] == [None, None]


def test_match_rule_outcomes_are_the_same_from_scored_applications(spark):
    rows = [(1, 10, 7, 1, None), (1, 10, 7, 1, None), (2, 10, 7, None, None), (3, 10, 8, 0, None), (4, 88, 7, 1, None), (5, 11, 7, 0, None)]
    outcomes = spark.createDataFrame(rows, APPLICANT_OUTCOMES_SCHEMA)
    applicants = spark.createDataFrame([(10, 500, 500, 500), (11, 300, 500, 500)], "applicant_id long, reading int, math int, writing int")
    bands = ", ".join(f"{s}_{b}_percentile int" for s in ("reading", "math", "writing") for b in (25, 75))
    colleges = spark.createDataFrame([(7, *[450] * 6)], f"unit_id long, {bands}")
    scored = oc.scored_applications(outcomes.distinct(), applicants, colleges)
    for given in (None, scored):
        found = oc.match_rule_outcomes(outcomes, applicants, colleges, given)
        assert sorted(map(tuple, found.collect())) == [(0, 0, 1, 0, 0.0), (1, 1, 1, 1, 1.0)]


def test_outcome_datasets_score_applications_once(spark, monkeypatch):
    calls, scored_applications = [], oc.scored_applications
    monkeypatch.setattr(oc, "scored_applications", lambda *tables: calls.append(tables) or scored_applications(*tables))
    assert admission_outcomes_run(spark, data_dir("sf0.001")).count() == 6
    assert len(calls) == 1
