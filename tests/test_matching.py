"""Score matching: the bounded-domain counting and top-k against brute force over every pair.

Applicants and colleges are random rows made up for the test.
"""

from __future__ import annotations

import numpy as np
import pytest

from collegeflow.operators import matching as mt

BANDS = "unit_id long, Name string, " + ", ".join(
    f"{s}_{p}_percentile int" for s in ("reading", "math", "writing") for p in ("25", "75")
)


def _random_inputs(spark, seed: int, n_app: int = 400, n_col: int = 120):
    rng = np.random.default_rng(seed)
    applicants = [
        (int(i), "ca" if i % 3 else " CA ", int(r), int(m), int(w))
        for i, (r, m, w) in enumerate(rng.integers(20, 81, size=(n_app, 3)) * 10)
    ]
    # Bands include values below 200 and above 800, inverted bands and repeated triples.
    lo = rng.integers(15, 84, size=(n_col, 3)) * 10
    hi = lo + rng.integers(-5, 15, size=(n_col, 3)) * 10
    lo[: n_col // 4] = lo[0]
    colleges = [
        (int(1000 + j), f"College {j}", int(lo[j, 0]), int(hi[j, 0]), int(lo[j, 1]), int(hi[j, 1]), int(lo[j, 2]), int(hi[j, 2]))
        for j in range(n_col)
    ]
    app = spark.createDataFrame(applicants, "applicant_id long, home_state string, reading int, math int, writing int")
    col = spark.createDataFrame(colleges, BANDS)
    return applicants, colleges, app, col


def _meets(c, a, band):
    i = 0 if band == "25" else 1
    return c[2 + i] <= a[2] and c[4 + i] <= a[3] and c[6 + i] <= a[4]


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_match_brute_force(spark, seed):
    applicants, colleges, app, col = _random_inputs(spark, seed)
    got = {r.applicant_id: (r.recommended_count, r.high_probability_count) for r in mt.applicant_match_counts(app, col).collect()}
    want = {a[0]: (sum(_meets(c, a, "25") for c in colleges), sum(_meets(c, a, "75") for c in colleges)) for a in applicants}
    assert got == want


def test_college_demand_matches_brute_force(spark):
    applicants, colleges, app, col = _random_inputs(spark, 3)
    got = {r.unit_id: (r.recommended_applicants, r.high_probability_applicants) for r in mt.college_demand(app, col).collect()}
    want = {c[0]: (sum(_meets(c, a, "25") for a in applicants), sum(_meets(c, a, "75") for a in applicants)) for c in colleges}
    assert got == want


@pytest.mark.parametrize("band", ["25", "75"])
def test_top_k_matches_brute_force(spark, band):
    applicants, colleges, app, col = _random_inputs(spark, 4)
    k = 5
    got = {}
    for r in mt.applicant_top_colleges(app, col, band, k).collect():
        got.setdefault(r.applicant_id, []).append((r.position, r.unit_id))
    i = 0 if band == "25" else 1
    want = {}
    for a in applicants:
        ok = [c for c in colleges if _meets(c, a, band)]
        ok.sort(key=lambda c: (-c[2 + i], -c[6 + i], -c[4 + i], c[0]))
        if ok:
            want[a[0]] = [(p + 1, c[0]) for p, c in enumerate(ok[:k])]
    assert {a: sorted(v) for a, v in got.items()} == want


def test_state_summary_normalises_state(spark):
    _, _, app, col = _random_inputs(spark, 5, n_app=60, n_col=20)
    out = mt.state_match_summary(mt.applicant_match_counts(app, col)).collect()
    assert [r.home_state for r in out] == ["CA"]
    assert out[0].applicants == 60


def test_latest_submission_breaks_ties_by_submission_id(spark):
    import datetime

    t = datetime.datetime(2015, 10, 1)
    rows = [
        (1, 7, 500, 500, 500, None, "CA", "portal", t, t),
        (2, 7, 600, 600, 600, None, "CA", "portal", t, t),
        (2, 7, 600, 600, 600, None, "CA", "portal", t, t),
        (3, 7, 700, 700, 700, None, "CA", "portal", t - datetime.timedelta(days=1), t),
    ]
    from collegeflow.sources.schemas import APPLICANT_SCORES_SCHEMA

    df = spark.createDataFrame(rows, APPLICANT_SCORES_SCHEMA)
    out = mt.latest_submissions(df).collect()
    assert [(r.applicant_id, r.submission_id) for r in out] == [(7, 2)]
