"""Applications and what the colleges decided: referential checks, admitted applicants, admission chances.

``outcomes`` holds one row per application; rows that repeat an ``application_id`` are copies.
``applicants`` and ``colleges`` are those of :mod:`collegeflow.operators.matching`: each applicant's
latest usable scores, and the colleges with all six SAT bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collegeflow.functions.text import normalise_state
from collegeflow.operators.communities import close_groups
from collegeflow.operators.matching import SECTIONS, latest_submissions
from collegeflow.operators.ranking import top_n_per_group
from collegeflow.sources.schemas import SAT_BANDS
from collegeflow.sources.workspace import stored


def known_applications(outcomes: DataFrame, applicant_scores: DataFrame, college_admissions: DataFrame) -> DataFrame:
    """The rows of ``outcomes`` whose applicant and college are both known, copies included."""
    applicants = applicant_scores.select("applicant_id").distinct()
    colleges = college_admissions.select("unit_id").distinct()
    return outcomes.join(colleges, "unit_id", "left_semi").join(applicants, "applicant_id", "left_semi").select(outcomes.columns)


def split_applications(
    outcomes: DataFrame, applicant_scores: DataFrame, college_admissions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Distinct applications whose applicant and college are both known, and the remaining ones."""
    applicants = applicant_scores.select("applicant_id", F.lit(True).alias("known_applicant")).distinct()
    colleges = college_admissions.select("unit_id", F.lit(True).alias("known_college")).distinct()
    applications = outcomes.dropDuplicates(["application_id"]).join(colleges, "unit_id", "left").join(applicants, "applicant_id", "left")
    applications = stored(applications, "applications")
    known = F.col("known_applicant").isNotNull() & F.col("known_college").isNotNull()
    return applications.where(known).select(outcomes.columns), applications.where(~known).select(outcomes.columns)


def _meets(band: str) -> Column:
    reading, math, writing = (F.col(f"{s}_{band}_percentile") <= F.col(s) for s in SECTIONS)
    return reading & math & writing


def scored_applications(applications: DataFrame, applicants: DataFrame, colleges: DataFrame) -> DataFrame:
    """``applications``, one row each, with the applicant's scores and the college's bands, where both are usable."""
    applications = applications.select("application_id", "applicant_id", "unit_id", "admitted")
    bands = colleges.select("unit_id", *SAT_BANDS)
    return applications.join(applicants.select("applicant_id", *SECTIONS), "applicant_id").join(bands, "unit_id")


def match_rule_outcomes(
    outcomes: DataFrame, applicants: DataFrame, colleges: DataFrame, scored: DataFrame | None = None
) -> DataFrame:
    """Admission rates by whether the college was recommended and whether it was high-probability.

    ``scored`` may pass the :func:`scored_applications` of the distinct ``outcomes`` already computed.
    """
    decided = F.col("admitted").isNotNull()
    if scored is None:
        scored = scored_applications(outcomes.where(decided).dropDuplicates(["application_id"]), applicants, colleges)
    return (
        scored.where(decided)
        .groupBy(
            _meets("25").cast("int").alias("colleges_recommended"), _meets("75").cast("int").alias("high_prob_colleges")
        )
        .agg(F.count(F.lit(1)).alias("applications"), F.count_if(F.col("admitted") == 1).alias("admissions"))
        .withColumn("admission_rate", F.col("admissions") / F.col("applications"))
    )


def admitted_score_bands(outcomes: DataFrame, applicants: DataFrame, college_admissions: DataFrame) -> DataFrame:
    """Per college and section, the 25th and 75th percentile scores of its admitted applicants.

    A percentile is the smallest score that at least that share of them does not exceed. Applicants
    are first counted per score, so a popular college is a few hundred rows however many it admits.
    """
    admitted = outcomes.where("admitted = 1").select("unit_id", "applicant_id").distinct().join(applicants, "applicant_id")
    sections = F.array(*[F.struct(F.lit(s).alias("section"), F.col(s).alias("score")) for s in SECTIONS])
    counts = admitted.select("unit_id", F.inline(sections)).groupBy("unit_id", "section", "score").agg(F.count("*").alias("n"))
    group = Window.partitionBy("unit_id", "section")
    placed = counts.withColumn("upto", F.sum("n").over(group.orderBy("score"))).withColumn("total", F.sum("n").over(group))
    percentile = lambda percent: F.min(F.when(100 * F.col("upto") >= percent * F.col("total"), F.col("score")))
    bands = placed.groupBy("unit_id", "section").agg(
        F.sum("n").alias("admitted_applicants"), percentile(25).alias("p25"), percentile(75).alias("p75")
    )
    published = F.array(
        *[
            F.struct(F.lit(s).alias("section"), F.col(f"sat_{s}_25").alias("published_25"), F.col(f"sat_{s}_75").alias("published_75"))
            for s in SECTIONS
        ]
    )
    published = college_admissions.dropDuplicates(["unit_id"]).select("unit_id", F.inline(published))
    return bands.join(published, ["unit_id", "section"])


def shared_applicants(applications: DataFrame) -> DataFrame:
    """``unit_id`` < ``other_unit_id`` and the number of applicants who applied to both.

    An applicant's colleges are gathered in one list, at most as long as there are colleges, which gives each pair once.
    """
    lists = applications.where("applicant_id is not null").groupBy("applicant_id").agg(F.sort_array(F.collect_set("unit_id")).alias("units"))
    firsts = lists.select("units", F.posexplode("units").alias("at", "unit_id"))
    pairs = firsts.select("unit_id", F.explode(F.expr("slice(units, at + 2, size(units))")).alias("other_unit_id"))
    return pairs.groupBy("unit_id", "other_unit_id").agg(F.count("*").alias("shared_applicants"))


def colleges_applied_together(applications: DataFrame, n: int = 10) -> DataFrame:
    """For every college, the ``n`` other colleges that share most applicants with it, ties by the smaller ``unit_id``."""
    shared = shared_applicants(applications)
    both = F.array(F.struct("unit_id", "other_unit_id"), F.struct(F.col("other_unit_id").alias("unit_id"), F.col("unit_id").alias("other_unit_id")))
    mirrored = shared.select("shared_applicants", F.inline(both))
    order = [F.desc("shared_applicants"), F.asc("other_unit_id")]
    return top_n_per_group(mirrored, ["unit_id"], order, n).select("unit_id", "position", "other_unit_id", "shared_applicants")


def admit_chances(
    outcomes: DataFrame, applicants: DataFrame, colleges: DataFrame, scored: DataFrame | None = None
) -> DataFrame:
    """Estimated chance of admission for every application with usable scores and bands, open ones included.

    A logistic regression learns from the decided applications how far the applicant's scores lie
    above the college's bands, by section. Without decisions of both kinds, all chances are null.

    ``scored`` may pass a stored table of the :func:`scored_applications` of the distinct ``outcomes``.
    """
    if scored is None:  # several steps read them
        scored = stored(scored_applications(outcomes.dropDuplicates(["application_id"]), applicants, colleges), "scored-applications")
    margins = {f"{s}_over_{b}": (F.col(s) - F.col(f"{s}_{b}_percentile")) / 100.0 for s in SECTIONS for b in ("25", "75")}
    scored = scored.select("application_id", "applicant_id", "unit_id", "admitted", *[m.alias(name) for name, m in margins.items()])
    columns = ["application_id", "applicant_id", "unit_id", "admitted"]
    decided = scored.where("admitted in (0, 1)")
    if decided.select("admitted").distinct().count() < 2:
        return scored.select(*columns, F.lit(None).cast("double").alias("admit_chance"))
    features = VectorAssembler(inputCols=list(margins), outputCol="features")
    model = LogisticRegression(labelCol="admitted", regParam=1e-4).fit(features.transform(decided))
    return model.transform(features.transform(scored)).select(
        *columns, vector_to_array("probability")[1].alias("admit_chance")
    )


def scores_at_decision(outcomes: DataFrame, applicant_scores: DataFrame) -> DataFrame:
    """Every application with the scores that were on file for its applicant on the day of the decision.

    On file is the latest submission (by ``submitted_at``, then ``submission_id``) of those that had been received
    by the end of that day (UTC), with whatever scores it has. Without a decision or a submission by then, all are null.
    Submissions and decisions of an applicant are put in one order of days and read once.
    """
    copied = ["submission_id", "sat_reading_score", "sat_writing_score", "sat_math_score"]
    applications = outcomes.dropDuplicates(["application_id"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    filed = F.struct("submitted_at", *copied).alias("filed")
    submissions = applicant_scores.select("applicant_id", day.alias("day"), F.lit(0).alias("kind"), filed)
    decisions = applications.select("applicant_id", F.col("decision_date").alias("day"), F.lit(1).alias("kind"), F.struct(outcomes.columns).alias("row"))
    upto = Window.partitionBy("applicant_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = submissions.unionByName(decisions, allowMissingColumns=True).withColumn("latest", F.max("filed").over(upto))
    columns = ["application_id", "applicant_id", "unit_id", "admitted", "decision_date"]
    return both.where("kind = 1").select(*[f"row.{c}" for c in columns], *[f"latest.{c}" for c in copied])


def rising_rates(applications: np.ndarray, admissions: np.ndarray) -> np.ndarray:
    """The rates closest to ``admissions / applications`` that never fall: neighbours that would fall are pooled."""
    pools: list[list[int]] = []
    for n, k in zip(applications.tolist(), admissions.tolist()):
        pools.append([n, k, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            n, k, width = pools.pop()
            pools[-1] = [pools[-1][0] + n, pools[-1][1] + k, pools[-1][2] + width]
    return np.repeat([k / n for n, k, _ in pools], [width for *_, width in pools])


def admission_rate_by_score(outcomes: DataFrame, applicants: DataFrame, college_admissions: DataFrame) -> DataFrame:
    """Per college and SAT total, the rate of admission as a curve that never falls with the total.

    Of all such curves it is the one with the smallest squared error over the college's applications. They are
    counted per total first, so a college is at most as many rows as there are totals.
    """
    total = sum((F.col(s) for s in SECTIONS[1:]), F.col(SECTIONS[0]))
    decided = outcomes.where("admitted in (0, 1)").dropDuplicates(["application_id"])
    decided = decided.join(applicants.select("applicant_id", total.alias("sat_total")), "applicant_id")
    decided = decided.join(college_admissions.select("unit_id").distinct(), "unit_id", "left_semi")
    counts = decided.groupBy("unit_id", "sat_total").agg(F.count("*").alias("applications"), F.count_if(F.col("admitted") == 1).alias("admissions"))
    curves = counts.groupBy("unit_id").agg(F.sort_array(F.collect_list(F.struct("sat_total", "applications", "admissions"))).alias("points"))

    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [batch.column(i) for i in (2, 3)]
            rates = [rising_rates(*(c[i].values.to_numpy() for c in points)) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates, pa.list_(pa.float64()))], [*batch.schema.names, "rates"])

    columns = curves.select("unit_id", "points.sat_total", "points.applications", "points.admissions")
    schema = "unit_id long, sat_total array<int>, applications array<long>, admissions array<long>, rates array<double>"
    zipped = F.inline(F.arrays_zip("sat_total", "applications", "admissions", "rates"))
    return columns.mapInArrow(smooth, schema).select("unit_id", zipped.alias("sat_total", "applications", "admissions", "admission_rate"))


def applicant_state_flows(outcomes: DataFrame, applicant_scores: DataFrame, college_admissions: DataFrame) -> DataFrame:
    """Applicants, applications and admissions from each home state to each college state; null is a state of its own.

    The home state is that of an applicant's latest submission. An applicant is counted once for each pair of states.
    """
    home = latest_submissions(applicant_scores).select("applicant_id", normalise_state("home_state").alias("home_state"))
    colleges = college_admissions.dropDuplicates(["unit_id"]).select("unit_id", normalise_state("state_abbreviation").alias("college_state"))
    applications = outcomes.dropDuplicates(["application_id"]).join(home, "applicant_id").join(colleges, "unit_id")
    states = ["home_state", "college_state"]
    per_applicant = applications.groupBy(*states, "applicant_id").agg(
        F.count("*").alias("applications"), F.count_if(F.col("admitted") == 1).alias("admissions")
    )
    return per_applicant.groupBy(*states).agg(
        F.count("*").alias("applicants"), F.sum("applications").alias("applications"), F.sum("admissions").alias("admissions")
    )


def college_applicant_groups(applications: DataFrame) -> DataFrame:
    """Groups of colleges that compete for the same applicants.

    Per college with a shared applicant: ``group_id`` (the group's smallest ``unit_id``), ``group_colleges``, the number
    of applicants shared with other colleges (``shared``, once for each of them), and how many of these are
    ``shared_in_group``.
    """
    shared = stored(shared_applicants(applications), "shared-applicants")
    groups = stored(close_groups(shared.toDF("a", "b", "weight")).withColumnRenamed("node", "unit_id"), "college-groups")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_colleges"))
    both = shared.union(shared.select("other_unit_id", "unit_id", "shared_applicants"))
    ties = both.join(groups, "unit_id").join(groups.toDF("other_unit_id", "other_group"), "other_unit_id")
    ties = ties.groupBy("unit_id", "group_id").agg(
        F.sum("shared_applicants").alias("shared"),
        F.sum(F.when(F.col("group_id") == F.col("other_group"), F.col("shared_applicants")).otherwise(0)).alias("shared_in_group"),
    )
    return ties.join(sizes, "group_id").select("unit_id", "group_id", "group_colleges", "shared", "shared_in_group")
