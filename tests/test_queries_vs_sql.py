"""Every named job against the SQL that states its result, on two scales and on the odd-rows copy."""

from __future__ import annotations

import pytest

from collegeflow.plans import admissions_jobs as adm
from collegeflow.plans import applicant_jobs as app
from collegeflow.plans import io_jobs as io
from collegeflow.plans import outcome_jobs as out
from collegeflow.plans import quality_jobs as qa
from collegeflow.plans import ranking_jobs as rk
from tests.conftest import close_rows, data_dir, duck, rows_of, sql_rows

JOBS = {
    "latest_ranking": (rk.latest_ranking, rk.LATEST_RANKING_SQL),
    "latest_year_per_institution": (rk.latest_year_per_institution, rk.LATEST_YEAR_PER_INSTITUTION_SQL),
    "top_universities_per_year": (rk.top_universities_per_year, rk.RANK_HISTORY_SQL),
    "top_universities_top1000_pivot": (rk.top_universities_top1000_pivot, rk.TOP1000_RANK_HISTORY_SQL),
    "top_n_ranked_universities": (rk.top_n_ranked_universities, rk.TOP_N_RANKED_SQL),
    "top_n_per_country": (rk.top_n_per_country, rk.TOP_N_PER_COUNTRY_SQL),
    "top_n_per_year": (rk.top_n_per_year, rk.TOP_N_PER_YEAR_SQL),
    "rank_year_over_year_change": (rk.rank_year_over_year_change, rk.RANK_CHANGE_SQL),
    "country_rank_mobility": (rk.country_rank_mobility, rk.COUNTRY_RANK_MOBILITY_SQL),
    "biggest_rank_movers": (rk.biggest_rank_movers, rk.RANK_MOVERS_SQL),
    "country_year_summary": (rk.country_year_summary, rk.COUNTRY_YEAR_SUMMARY_SQL),
    "duplicate_institution_years": (rk.duplicate_institution_years, rk.DUPLICATE_INSTITUTION_YEARS_SQL),
    "country_top_n_share": (rk.country_top_n_share, rk.COUNTRY_TOP_N_SHARE_SQL),
    "national_rank_conflicts": (rk.national_rank_conflicts, rk.NATIONAL_RANK_CONFLICTS_SQL),
    "ranking_turnover": (rk.ranking_turnover, rk.RANKING_TURNOVER_SQL),
    "institution_rank_summary": (rk.institution_rank_summary, rk.INSTITUTION_RANK_SUMMARY_SQL),
    "global_rnk_trends": (adm.global_rnk_trends, adm.GLOBAL_RANK_TRENDS_SQL),
    "state_trends": (adm.state_trends, adm.STATE_TRENDS_SQL),
    "state_trends_year": (adm.state_trends_year, adm.STATE_TRENDS_YEAR_SQL),
    "state_trends_year_change": (adm.state_trends_year_change, adm.STATE_TRENDS_YEAR_CHANGE_SQL),
    "state_acceptance_rate_change": (adm.state_acceptance_rate_change, adm.STATE_ACCEPTANCE_RATE_CHANGE_SQL),
    "recommended_colleges": (adm.recommended_colleges, adm.RECOMMENDED_SQL),
    "high_probability_colleges": (adm.high_probability_colleges, adm.HIGH_PROBABILITY_SQL),
    "acceptance_rate_by_state": (adm.acceptance_rate_by_state, adm.ACCEPTANCE_RATE_BY_STATE_SQL),
    "yield_by_state": (adm.yield_by_state, adm.YIELD_BY_STATE_SQL),
    "acceptance_rate_by_rank_band": (adm.acceptance_rate_by_rank_band, adm.ACCEPTANCE_RATE_BY_RANK_BAND_SQL),
    "admissions_ranking_match_summary": (adm.admissions_ranking_match_summary, adm.MATCH_SUMMARY_SQL),
    "colleges_without_state": (adm.colleges_without_state, adm.COLLEGES_WITHOUT_STATE_SQL),
    "institutions_in_two_states": (adm.institutions_in_two_states, adm.INSTITUTIONS_IN_TWO_STATES_SQL),
    "state_rank_presence": (adm.state_rank_presence, adm.STATE_RANK_PRESENCE_SQL),
    "institution_profile": (adm.institution_profile, adm.INSTITUTION_PROFILE_SQL),
    "applicant_match_counts": (app.applicant_match_counts, app.APPLICANT_MATCH_COUNTS_SQL),
    "college_demand": (app.college_demand, app.COLLEGE_DEMAND_SQL),
    "applicant_top_recommendations": (app.applicant_top_recommendations, app.APPLICANT_TOP_RECOMMENDATIONS_SQL),
    "applicant_top_high_probability": (app.applicant_top_high_probability, app.APPLICANT_TOP_HIGH_PROBABILITY_SQL),
    "state_applicant_match_summary": (app.state_applicant_match_summary, app.STATE_MATCH_SUMMARY_SQL),
    "applicants_by_state_day": (app.applicants_by_state_day, app.APPLICANTS_BY_STATE_DAY_SQL),
    "applicant_score_histogram": (app.applicant_score_histogram, app.SCORE_HISTOGRAM_SQL),
    "invalid_applicant_scores": (app.invalid_applicant_scores, app.INVALID_SCORES_SQL),
    "applicant_score_changes": (app.applicant_score_changes, app.SCORE_CHANGES_SQL),
    "match_rule_outcomes": (out.match_rule_outcomes, out.MATCH_RULE_OUTCOMES_SQL),
    "admitted_score_bands": (out.admitted_score_bands, out.ADMITTED_SCORE_BANDS_SQL),
    "colleges_applied_together": (out.colleges_applied_together, out.COLLEGES_APPLIED_TOGETHER_SQL),
    "admission_outcomes_run": (out.admission_outcomes_run, out.ADMISSION_OUTCOMES_RUN_SQL),
    "applicant_state_flows": (out.applicant_state_flows, out.APPLICANT_STATE_FLOWS_SQL),
    "scores_at_decision": (out.scores_at_decision, out.SCORES_AT_DECISION_SQL),
    "admission_rate_by_score": (out.admission_rate_by_score, out.ADMISSION_RATE_BY_SCORE_SQL),
    "undominated_colleges": (adm.undominated_colleges, adm.UNDOMINATED_COLLEGES_SQL),
    "college_ranking_links": (adm.college_ranking_links, adm.COLLEGE_RANKING_LINKS_SQL),
    "ranking_criteria_correlation": (rk.ranking_criteria_correlation, rk.RANKING_CRITERIA_CORRELATION_SQL),
    "institution_name_near_duplicates": (qa.institution_name_near_duplicates, qa.NAME_NEAR_DUPLICATES_SQL),
    "ingest_world_rankings": (qa.ingest_world_rankings, qa.INGEST_WORLD_RANKINGS_SQL),
    "ingest_college_admissions": (qa.ingest_college_admissions, qa.INGEST_COLLEGE_ADMISSIONS_SQL),
    "ingest_college_data": (qa.ingest_college_data, qa.INGEST_COLLEGE_DATA_SQL),
    "missing_value_profile": (qa.missing_value_profile, qa.MISSING_VALUE_PROFILE_SQL),
    "duplicate_row_report": (qa.duplicate_row_report, qa.DUPLICATE_ROW_REPORT_SQL),
    "clean_institution_names": (qa.clean_institution_names, qa.CLEAN_NAMES_SQL),
    "name_collisions_after_cleaning": (qa.name_collisions_after_cleaning, qa.NAME_COLLISIONS_SQL),
    "validate_college_admissions": (qa.validate_college_admissions, qa.VALIDATE_ADMISSIONS_SQL),
    "validate_college_data": (qa.validate_college_data, qa.VALIDATE_COLLEGE_DATA_SQL),
    "validate_world_rankings": (qa.validate_world_rankings, qa.VALIDATE_WORLD_RANKINGS_SQL),
    "incomplete_admissions_rows": (qa.incomplete_admissions_rows, qa.INCOMPLETE_ROWS_SQL),
    "inverted_score_bands": (qa.inverted_score_bands, qa.INVERTED_BANDS_SQL),
    "rankings_orc_archive": (io.rankings_orc_archive, io.RANKINGS_SQL),
    "rankings_avro_roundtrip": (io.rankings_avro_roundtrip, io.RANKINGS_SQL),
    "admissions_csv_roundtrip": (io.admissions_csv_roundtrip, io.ADMISSIONS_SQL),
    "admissions_etl_run": (io.admissions_etl_run, io.BATCH_ROW_COUNTS_SQL),
    "publish_outputs_orc": (io.publish_outputs_orc, io.BATCH_ROW_COUNTS_SQL),
}

SLOW = {"admissions_etl_run", "publish_outputs_orc"}


def _check(spark, name: str, scale: str) -> None:
    job, sql = JOBS[name]
    df = job(spark, data_dir(scale))
    columns, expected = sql_rows(duck(scale), sql)
    assert df.columns == columns, name
    got = rows_of(df)
    assert close_rows(got, expected), f"{name} on {scale}: {len(got)} rows vs {len(expected)}"


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_sf001(spark, name):
    _check(spark, name, "sf0.01")


@pytest.mark.parametrize("name", sorted(set(JOBS) - SLOW))
def test_job_matches_sql_on_odd_rows(spark, name):
    _check(spark, name, "odd")


@pytest.mark.parametrize("name", ["latest_ranking", "global_rnk_trends", "top_n_ranked_universities"])
def test_job_matches_sql_smallest(spark, name):
    _check(spark, name, "sf0.001")
