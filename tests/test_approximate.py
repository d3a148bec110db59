"""Approximate statistics against exact values computed from the same tables."""

from __future__ import annotations

import pytest

from collegeflow.plans import applicant_jobs as app
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_applicants_within_five_percent(spark, scale):
    got = {r.home_state: (r.approx_applicants, r.submissions) for r in app.approx_distinct_applicants_by_state(spark, data_dir(scale)).collect()}
    exact = duck(scale).sql(
        "SELECT upper(trim(home_state)), count(DISTINCT applicant_id), count(*) FROM applicant_scores GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for state, distinct, rows in exact:
        approx, submissions = got[state]
        assert submissions == rows
        assert abs(approx - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, scale):
    got = {(r.home_state, r.section): r for r in app.approx_score_quantiles_by_state(spark, data_dir(scale)).collect()}
    scores = duck(scale).sql(
        app.SCORE_HISTOGRAM_SQL.replace("count(*) AS applicants", "list(score ORDER BY score) AS scores")
        .replace("GROUP BY 1, 2, 3", "GROUP BY 1, 2")
        .replace("SELECT home_state, section, score,", "SELECT home_state, section,")
    ).fetchall()
    assert len(got) == len(scores)
    for state, section, values in scores:
        row = got[(state, section)]
        n = len(values)
        assert row.applicants == n
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert value in values
            # Some occurrence of the value must sit within 0.01 * n of the target rank q * n.
            first = values.index(value) + 1
            last = n - values[::-1].index(value)
            target = q * n
            assert first - 0.01 * n - 1 <= target <= last + 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_date_range_from_stored_summaries(spark, scale):
    got = {r.home_state: r for r in app.applicants_in_date_range(spark, data_dir(scale)).collect()}
    exact = duck(scale).sql(app.APPLICANTS_IN_DATE_RANGE_SQL).fetchall()
    assert len(got) == len(exact)
    for state, submissions, applicants, *quartiles in exact:
        row = got[state]
        assert (row.submissions, row.p25, row.p50, row.p75) == (submissions, *quartiles)
        assert abs(row.approx_applicants - applicants) <= 0.05 * applicants
