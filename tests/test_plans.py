"""Physical plans: no per-row Python, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.test_queries_vs_sql import JOBS

# Jobs whose plans contain a nested-loop join against the (bounded) set of SAT reading scores.
SCORE_SLICING = {
    "applicant_match_counts",
    "college_demand",
    "applicant_top_recommendations",
    "applicant_top_high_probability",
    "state_applicant_match_summary",
}
LAZY = sorted(set(JOBS) - {"admissions_etl_run", "publish_outputs_orc"})


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plans_avoid_row_udfs_and_cartesian_products(spark, name):
    job, _ = JOBS[name]
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if name not in SCORE_SLICING:
        assert "BroadcastNestedLoopJoin" not in plan


def test_latest_ranking_scan_is_pruned_and_filtered(spark):
    job, _ = JOBS["latest_ranking"]
    df = job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(institution), IsNotNull(year)]" in plan
    assert "quality_of_education" not in plan
    assert "score" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_score_slicing_broadcasts_only_score_values(spark):
    job, _ = JOBS["applicant_match_counts"]
    plan = _plan(job(spark, data_dir("sf0.001")))
    # The broadcast side of each nested-loop join is the distinct reading scores (one column).
    for part in plan.split("BroadcastNestedLoopJoin")[1:]:
        assert "slice_x" in part.split("\n")[0]
