"""Small hand-built examples for each operator, including the edge cases the semantics rest on.

All institutions, colleges and scores here are made up for the test.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from collegeflow.functions.text import clean_name
from collegeflow.operators import matching as mt
from collegeflow.operators import quality as q
from collegeflow.operators import ranking as rk
from collegeflow.operators import trends as tr


def test_latest_ranking_uses_each_institutions_own_last_year(spark):
    rows = [("Harbor Tech", 2014, 310), ("Harbor Tech", 2019, 288), ("Mill Lane", 2016, 57), ("Mill Lane", 2015, 44)]
    df = spark.createDataFrame(rows, "institution string, year int, world_rank int")
    out = rk.latest_ranking(df, df.columns)
    assert {tuple(r) for r in out.collect()} == {("Harbor Tech", 2019, 288), ("Mill Lane", 2016, 57)}


def test_latest_ranking_keeps_ties_copies_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [
            ("A.", 2023, 5, 1, "X"),
            ("A", 2023, 6, 1, "X"),  # equal to the first once punctuation is removed
            ("A", 2023, 6, 1, "X"),  # exact copy
            ("A", 2022, 1, 1, "X"),
            (None, 2023, 1, 1, "X"),
            ("B", None, 2, 1, "Y"),
        ],
        "institution string, year int, world_rank int, national_rank int, country string",
    )
    out = rk.latest_ranking(df).collect()
    assert sorted(r.world_rank for r in out) == [5, 6, 6]
    assert {r.institution for r in out} == {"A"}


def test_rank_history_pivot_has_a_column_per_year_in_order(spark):
    rows = [("Mill Lane", 2018, 71), ("Harbor Tech", 2013, 402), ("Mill Lane", 2013, 95), ("Fenwick", 2016, 12)]
    out = rk.rank_history_pivot(spark.createDataFrame(rows, "institution string, year int, world_rank int"))
    assert out.columns == ["institution", "2013", "2016", "2018"]
    got = {r[0]: tuple(r)[1:] for r in out.collect()}
    assert got == {"Mill Lane": (95, None, 71), "Harbor Tech": (402, None, None), "Fenwick": (None, 12, None)}


def test_rank_history_pivot_null_year_still_gives_a_row(spark):
    df = spark.createDataFrame(
        [("A", 2020, 5), ("A", 2020, 3), ("C", None, 1), (None, 2020, 9)],
        "institution string, year int, world_rank int",
    )
    out = {r[0]: tuple(r)[1:] for r in rk.rank_history_pivot(df, [2020]).collect()}
    assert out == {"A": (3,), "C": (None,), None: (9,)}


def test_top_n_puts_null_ranks_first_and_cuts_exactly(spark):
    df = spark.createDataFrame(
        [("A", 2020, None, 1, "X"), ("B", 2021, 1, 1, "X"), ("C", 2020, 1, 2, "X"), ("D", 2020, 3, 1, "Y")],
        "institution string, year int, world_rank int, national_rank int, country string",
    )
    out = rk.top_n_ranked(df, 3).orderBy("new_world_ranking").collect()
    assert [(r.institution, r.new_world_ranking) for r in out] == [("A", 1), ("B", 2), ("C", 3)]


def test_top_n_plan_is_a_distributed_top_k(spark):
    df = spark.range(100000).select(
        F.col("id").cast("string").alias("institution"),
        F.lit(2020).alias("year"),
        F.col("id").cast("int").alias("world_rank"),
        F.lit(1).alias("national_rank"),
        F.lit("X").alias("country"),
    )
    plan = rk.top_n_ranked(df, 5000)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_clean_name_deletes_punctuation_and_accents_keeps_white_space(spark):
    cases = {
        "Zürich (Süd) 2": "Zrich Sd 2",
        "St. Olga's \u2013 North": "St Olgas  North",
        " two  blanks\t": " two  blanks\t",
        "\u5927\u5b66": "",
    }
    df = spark.createDataFrame([(raw,) for raw in [*cases, None]], "raw string")
    got = {r.raw: r.clean for r in df.select("raw", clean_name("raw").alias("clean")).collect()}
    assert got == {**cases, None: None}


def test_rename_columns_follows_the_mapping_step_by_step(spark):
    df = spark.createDataFrame([(4, 2.5, True)], "apps int, rate double, open boolean")
    assert q.rename_columns(df, {"rate": "share", "open": "is_open"}).columns == ["apps", "share", "is_open"]
    assert q.rename_columns(df, {"apps": "tmp", "tmp": "applications", "absent": "x"}).columns[0] == "applications"


def test_missing_counts_across_types_with_ansi_on(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame(
        [
            (1, "a", 1.0, datetime.datetime(2020, 1, 1)),
            (2, None, float("nan"), None),
            (3, " NaN ", None, datetime.datetime(2020, 1, 2)),
            (4, "", 2.0, datetime.datetime(2020, 1, 3)),
        ],
        "ID long, Name string, v double, ts timestamp",
    )
    row = q.missing_counts(df).collect()[0]
    assert row.asDict() == {"ID": 0, "Name": 2, "v": 2, "ts": 1}


def test_missing_counts_of_a_complete_table_are_zero(spark):
    df = spark.createDataFrame([(0, "x"), (0, "0")], "count int, code string")
    assert q.missing_counts(df).collect()[0].asDict() == {"count": 0, "code": 0}


def _college(name, low, high):
    """A college whose three bands run from ``low`` to ``high`` (reading, math, writing)."""
    return (name, low[0], high[0], low[1], high[1], low[2], high[2])


def test_colleges_are_matched_by_every_band_and_listed_from_the_highest(spark):
    rows = [
        _college("Reach", (610, 610, 610), (720, 720, 720)),  # one band above the applicant
        _college("Fits exactly", (600, 620, 610), (700, 700, 700)),
        _college("Safe", (450, 450, 450), (590, 560, 580)),
        _college("Safe, reversed band", (640, 450, 450), (600, 450, 450)),
    ]
    bands = [f"{s}_{p}_percentile int" for s in ("reading", "math", "writing") for p in (25, 75)]
    df = spark.createDataFrame(rows, "Name string, " + ", ".join(bands)).withColumn("ID", F.lit(1))
    scores = {"sat_reading_score": 600, "sat_math_score": 620, "sat_writing_score": 610}
    assert [r.Name for r in mt.recommended_colleges(df, scores).collect()] == ["Fits exactly", "Safe"]
    high = mt.high_probability_colleges(df, scores).collect()
    assert [(r.Name, r.colleges_recommended, r.high_prob_colleges) for r in high] == [
        ("Safe, reversed band", 0, 1),
        ("Safe", 1, 1),
    ]


def test_state_totals_keep_null_state_and_skip_null_counts(spark):
    df = spark.createDataFrame(
        [("A", 10, 5, "CA"), ("B", None, 1, "CA"), ("C", 3, None, None), ("C", 3, None, None)],
        "Name string, Applicants_total int, Admissions_total int, State_abbreviation string",
    )
    out = {r[0]: (r[1], r[2]) for r in tr.state_totals(df).collect()}
    assert out == {"CA": (10, 6), None: (6, None)}


def test_state_totals_by_year_counts_two_state_names_twice(spark):
    adm = spark.createDataFrame(
        [("A", 10, 5, "CA"), ("A", 20, 8, "NV"), ("B", 7, None, "TX"), (None, 1, 1, "TX")],
        "Name string, Applicants_total int, Admissions_total int, State_abbreviation string",
    )
    colleges = spark.createDataFrame([("A", 100, 50), ("A", 100, 50), ("A.", 9, 9)], "Name string, Apps int, Accept int")
    out = {(r[0], r[1]): (r[2], r[3]) for r in tr.state_totals_by_year(adm, colleges.distinct()).collect()}
    assert out == {("CA", 2015): (10, 5), ("NV", 2015): (20, 8), ("CA", 2016): (100, 50), ("NV", 2016): (100, 50)}


def test_admissions_with_ranking_keeps_both_sides(spark):
    adm = spark.createDataFrame(
        [("A", 1, 1, 1, "CA"), (None, 2, 2, 2, "TX"), ("", 3, 3, 3, "NY")],
        "Name string, Applicants_total int, Admissions_total int, Enrolled_total int, State_abbreviation string",
    )
    latest = spark.createDataFrame(
        [("A", 2020, 1, 1, "X"), ("A", 2020, 2, 1, "X"), ("B", 2021, 3, 1, "Y"), ("", 2019, 4, 1, "Z")],
        "institution string, year int, world_rank int, national_rank int, country string",
    )
    out = tr.admissions_with_ranking(adm, latest).collect()
    assert len(out) == 5
    assert sum(1 for r in out if r.Name is None and r.institution is None) == 1
    assert sum(1 for r in out if r.Name == "" and r.institution == "") == 1


def test_match_summary_counts_repeated_and_missing_names(spark):
    adm = spark.createDataFrame([("A",), ("A",), ("A",), ("B",), (None,), (None,)], "Name string")
    latest = spark.createDataFrame([("A",), ("A",), ("C",)], "institution string")
    got = dict(tuple(r) for r in tr.ranking_match_summary(adm, latest).collect())
    assert got == {"matched": 6, "admissions_only": 3, "ranking_only": 1}


def test_state_without_named_colleges_is_kept(spark):
    adm = spark.createDataFrame([(None, "TX"), ("A", "CA"), (None, "CA"), ("B", None)], "Name string, State_abbreviation string")
    latest = spark.createDataFrame([("A", 2020, 7)], "institution string, year int, world_rank int")
    assert {tuple(r) for r in tr.state_rank_presence(adm, latest).collect()} == {("TX", 0, 0, None), ("CA", 1, 1, 7)}


def test_country_mobility_counts_each_institution_once_per_country(spark):
    rows = [
        ("Up", "X", 2019, 30), ("Up", "X", 2021, 20),
        ("Down", "X", 2020, 5), ("Down.", "X", 2021, 9),
        ("Same", "X", 2020, 7), ("Same", "X", 2021, 7), ("Same", "Y", 2021, 8),  # two countries in one year
        ("New", "Y", 2021, 3), ("New", "Y", 2021, 3), ("Nowhere", None, 2021, 1),
    ]
    df = spark.createDataFrame(rows, "institution string, country string, year int, world_rank int")
    got = {(r.country, r.year): tuple(r)[2:] for r in rk.country_rank_mobility(df).collect()}
    assert got == {("X", 2019): (0, 0, 0, 1), ("X", 2020): (0, 0, 0, 2), ("X", 2021): (1, 1, 1, 0), ("Y", 2021): (0, 0, 1, 1)}


def test_country_mobility_reads_rankings_once_and_keeps_odd_rows(spark, tmp_path):
    rows = [
        ("A", "X", 2019, None), ("A", "Y", 2019, 5), ("A", "Y", 2019, 5),  # ranked in both countries by one rank
        ("A", None, 2020, 3), ("A", "X", 2021, 4),  # a year without country is still the previous one
        ("B", "X", 2020, None), (None, "X", 2020, 1), ("C", "X", None, 1), ("D", "Z", -(2**31), 1),
    ]
    spark.createDataFrame(rows, "institution string, country string, year int, world_rank int").write.parquet(f"{tmp_path}/rankings")
    mobility = rk.country_rank_mobility(spark.read.parquet(f"{tmp_path}/rankings"))
    assert mobility._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    got = {(r.country, r.year): tuple(r)[2:] for r in mobility.collect()}
    first, fell = (0, 0, 0, 1), (0, 1, 0, 0)
    assert got == {("X", 2019): first, ("Y", 2019): first, ("X", 2021): fell, ("Z", -(2**31)): first}


def test_validation_rules_treat_null_comparisons_as_passing(spark):
    rows = [
        (1, "Good", 10, 5, 2, "CA", 400, 500, 400, 500, 400, 500, 20, 25),
        (2, " .", 10, 20, 30, "CA", 600, 500, 100, None, None, None, None, None),
        (3, "Nulls", None, 5, None, "CA", None, None, None, None, None, None, None, None),
    ]
    from collegeflow.sources.schemas import COLLEGE_ADMISSIONS_SCHEMA

    df = spark.createDataFrame(rows, COLLEGE_ADMISSIONS_SCHEMA)
    failures, passing = q.validate_admissions(df)
    got = sorted((r.unit_id, r.rule) for r in failures.collect())
    assert got == [
        (2, "admitted_over_applied"),
        (2, "band_inverted"),
        (2, "band_out_of_range"),
        (2, "enrolled_over_admitted"),
        (2, "name_missing"),
        (3, "count_missing"),
    ]
    assert [r.unit_id for r in passing.collect()] == [1]


def test_safe_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, 2), (None, 2)], "a long, b long")
    assert [r[0] for r in df.select(tr.safe_ratio("a", "b")).collect()] == [None, 0.5, None]


@pytest.mark.parametrize("n", [1, 7])
def test_top_n_per_group_limits_each_group(spark, n):
    df = spark.range(100).select((F.col("id") % 3).alias("g"), F.col("id"))
    out = rk.top_n_per_group(df, ["g"], [F.col("id").desc()], n).collect()
    assert len(out) == 3 * n
    assert all(1 <= r.position <= n for r in out)


def test_rank_change_sign(spark):
    df = spark.createDataFrame(
        [("A", 2020, 10), ("A", 2021, 4), ("A", 2022, None), ("A", 2023, 6)],
        "institution string, year int, world_rank int",
    )
    out = [(r.year, r.prev_year, r.rank_change) for r in rk.rank_year_over_year(df).orderBy("year").collect()]
    assert out == [(2020, None, None), (2021, 2020, 6), (2023, 2021, -2)]


def test_regression_matches_numpy_least_squares(spark):
    import numpy as np

    from collegeflow.operators.models import acceptance_rate_regression
    from collegeflow.sources.schemas import COLLEGE_ADMISSIONS_SCHEMA

    rng = np.random.default_rng(11)
    rows = []
    for i in range(200):
        r, m, w = (int(v) for v in rng.integers(30, 70, size=3) * 10)
        apps = int(rng.integers(1, 5000))
        adm = int(rng.integers(0, apps + 1))
        rows.append((i, f"C{i}", apps, adm, 1, "CA", r, r + 50, m, m + 50, w, w + 50, None, None))
    rows.append(rows[0])  # an exact copy counts once
    rows.append((999, "Zero", 0, 0, 0, "CA", 500, 600, 500, 600, 500, 600, None, None))  # no applicants
    rows.append((998, "Over", 10, 20, 0, "CA", 500, 600, 500, 600, 500, 600, None, None))  # admits more
    rows.append((997, "Gap", 10, 5, 0, "CA", None, 600, 500, 600, 500, 600, None, None))  # missing band
    df = spark.createDataFrame(rows, COLLEGE_ADMISSIONS_SCHEMA)
    got = {r.term: r.coefficient for r in acceptance_rate_regression(df).collect()}
    used = rows[:200]
    a = np.array([[1.0, u[6], u[8], u[10]] for u in used])
    y = np.array([u[3] / u[2] for u in used])
    want = np.linalg.lstsq(a, y, rcond=None)[0]
    for term, value in zip(("intercept", "reading_25", "math_25", "writing_25"), want):
        assert abs(got[term] - value) <= 1e-9 * max(1.0, abs(value))


def test_rank_conflicts_match_brute_force(spark):
    import numpy as np

    from collegeflow.operators.inversions import national_rank_conflicts

    rng = np.random.default_rng(5)
    rows = []
    for country, n, low in (("Big", 1500, -3), ("Small", 40, 0), ("Tiny", 1, 9)):  # zero and negative ranks too
        wr = rng.integers(low, low + n // 2 + 2, size=n)
        nr = rng.integers(low, low + n // 3 + 2, size=n)
        rows += [(country, 2020, int(a), int(b)) for a, b in zip(wr, nr)]
    rows += [("Wide", 2020, 1, 5), ("Wide", 2020, 2**30 + 10, 3), ("Wide", 2020, -(2**31), 2**31 - 1)]
    rows += rows[:10]  # exact copies count as rows
    df = spark.createDataFrame(rows, "country string, year int, world_rank int, national_rank int")
    got = {r.country: (r.row_count, r.inversion_pairs) for r in national_rank_conflicts(df).collect()}
    want = {}
    for country in ("Big", "Small", "Tiny", "Wide"):
        a, b = (np.array([r[c] for r in rows if r[0] == country]) for c in (2, 3))
        pairs = int(np.count_nonzero((a[:, None] < a[None, :]) & (b[:, None] > b[None, :])))
        if pairs:
            want[country] = (len(a), pairs)
    assert got == want


def test_rank_conflicts_send_each_row_to_three_groups_however_high_the_ranks(spark):
    from collegeflow.operators.inversions import national_rank_conflicts, rank_ranges

    rows = spark.range(3000).selectExpr(
        "'A' AS country", "2020 AS year", "CAST(id * 700001 AS INT) AS world_rank", "CAST((2999 - id) * 600011 AS INT) AS national_rank"
    )
    assert rank_ranges(rows).count() <= 3 * 3000
    assert [tuple(r) for r in national_rank_conflicts(rows).collect()] == [("A", 2020, 3000, 3000 * 2999 // 2)]


def test_operators_accept_empty_inputs(spark):
    from collegeflow.operators import applicants as ap
    from collegeflow.operators import inversions as inv
    from collegeflow.sources.schemas import INPUT_SCHEMAS

    empty = {t: spark.createDataFrame([], s) for t, s in INPUT_SCHEMAS.items()}
    applicants = mt.scored_applicants(empty["applicant_scores"])
    colleges = mt.scoreable_colleges(empty["college_admissions"])
    admissions = tr.prepare_admissions(empty["college_admissions"])
    latest = rk.latest_ranking(empty["world_rankings"])
    for df in (
        latest,
        rk.rank_history_pivot(empty["world_rankings"]),
        rk.top_n_ranked(latest, 10),
        rk.ranking_turnover(empty["world_rankings"]),
        tr.admissions_with_ranking(admissions, latest),
        tr.state_totals_by_year(admissions, tr.prepare_colleges(empty["college_data"])),
        mt.applicant_match_counts(applicants, colleges),
        mt.college_demand(applicants, colleges),
        mt.applicant_top_colleges(applicants, colleges),
        inv.national_rank_conflicts(empty["world_rankings"]),
        ap.approx_score_quantiles(applicants),
    ):
        assert df.collect() == []
    assert {r.row_count for r in q.validate_world_rankings(empty["world_rankings"]).collect()} == {0}
    assert {r.row_count for r in q.duplicate_report(empty).collect()} == {0}


def test_utc_day_and_hour_ignore_the_session_time_zone(spark):
    from collegeflow.operators.applicants import utc_day, utc_hour

    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    # 2015-10-01 03:30 UTC is still 2015-09-30 in Los Angeles.
    df = session.sql("SELECT TIMESTAMP'2015-10-01 03:30:00 UTC' AS ts")
    row = df.select(utc_day("ts").alias("d"), F.unix_micros(utc_hour("ts")).alias("h")).first()
    assert row.d == datetime.date(2015, 10, 1)
    assert row.h == int(datetime.datetime(2015, 10, 1, 3, tzinfo=datetime.timezone.utc).timestamp()) * 1_000_000
