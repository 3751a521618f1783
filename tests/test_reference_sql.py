"""Every named job with a fixed answer agrees with its reference SQL in DuckDB,
on the dirty ``odd`` tables and on the smallest generated data set."""

from __future__ import annotations

import pytest

from loanlens.plans import cleaning, distribution, raw_files, scorecards, totals
from tests.oracle import assert_same_rows, duck_connection

CASES = {
    "load_small_loans": (cleaning.load_small_loans, cleaning.LOAD_SMALL_LOANS_SQL),
    "load_large_loans": (cleaning.load_large_loans, cleaning.LOAD_LARGE_LOANS_SQL),
    "table_shape": (raw_files.table_shape, raw_files.TABLE_SHAPE_SQL),
    "column_profile_small_loans": (raw_files.column_profile_small_loans, raw_files.COLUMN_PROFILE_SMALL_LOANS_SQL),
    "column_profile_large_loans": (raw_files.column_profile_large_loans, raw_files.COLUMN_PROFILE_LARGE_LOANS_SQL),
    "profile_compare": (raw_files.profile_compare, raw_files.PROFILE_COMPARE_SQL),
    "distinct_business_types": (raw_files.distinct_business_types, raw_files.DISTINCT_BUSINESS_TYPES_SQL),
    "loan_range_counts": (raw_files.loan_range_counts, raw_files.LOAN_RANGE_COUNTS_SQL),
    "preview_large_loans": (raw_files.preview_large_loans, raw_files.PREVIEW_LARGE_LOANS_SQL),
    "repeated_loan_rows": (raw_files.repeated_loan_rows, raw_files.REPEATED_LOAN_ROWS_SQL),
    "loan_amount_histogram": (raw_files.loan_amount_histogram, raw_files.LOAN_AMOUNT_HISTOGRAM_SQL),
    "amount_jobs_density": (raw_files.amount_jobs_density, raw_files.AMOUNT_JOBS_DENSITY_SQL),
    "combined_state_loan_counts": (raw_files.combined_state_loan_counts, raw_files.COMBINED_STATE_LOAN_COUNTS_SQL),
    "large_loans_by_range_and_state": (raw_files.large_loans_by_range_and_state, raw_files.LARGE_LOANS_BY_RANGE_AND_STATE_SQL),
    "lookup_key_audit": (cleaning.lookup_key_audit, cleaning.LOOKUP_KEY_AUDIT_SQL),
    "industry_hierarchy": (cleaning.industry_hierarchy, cleaning.INDUSTRY_HIERARCHY_SQL),
    "business_count_rollup_check": (cleaning.business_count_rollup_check, cleaning.BUSINESS_COUNT_ROLLUP_CHECK_SQL),
    "clean_loans": (cleaning.clean_loans, cleaning.CLEAN_LOANS_SQL),
    "rejected_loans": (cleaning.rejected_loans, cleaning.REJECTED_LOANS_SQL),
    "cleaning_funnel": (cleaning.cleaning_funnel, cleaning.CLEANING_FUNNEL_SQL),
    "clean_large_loans": (cleaning.clean_large_loans, cleaning.CLEAN_LARGE_LOANS_SQL),
    "large_loans_by_sector_and_range": (cleaning.large_loans_by_sector_and_range, cleaning.LARGE_LOANS_BY_SECTOR_AND_RANGE_SQL),
    "loans_in_scope_states": (cleaning.loans_in_scope_states, cleaning.LOANS_IN_SCOPE_STATES_SQL),
    "unused_codes": (cleaning.unused_codes, cleaning.UNUSED_CODES_SQL),
    "denominator_misses": (cleaning.denominator_misses, cleaning.DENOMINATOR_MISSES_SQL),
    "state_totals": (totals.state_totals, totals.STATE_TOTALS_SQL),
    "city_totals": (totals.city_totals, totals.CITY_TOTALS_SQL),
    "zip_totals": (totals.zip_totals, totals.ZIP_TOTALS_SQL),
    "district_totals": (totals.district_totals, totals.DISTRICT_TOTALS_SQL),
    "state_sector_totals": (totals.state_sector_totals, totals.STATE_SECTOR_TOTALS_SQL),
    "lender_totals": (totals.lender_totals, totals.LENDER_TOTALS_SQL),
    "race_totals": (totals.race_totals, totals.RACE_TOTALS_SQL),
    "gender_totals": (totals.gender_totals, totals.GENDER_TOTALS_SQL),
    "veteran_totals": (totals.veteran_totals, totals.VETERAN_TOTALS_SQL),
    "nonprofit_split": (totals.nonprofit_split, totals.NONPROFIT_SPLIT_SQL),
    "business_type_report": (totals.business_type_report, totals.BUSINESS_TYPE_REPORT_SQL),
    "top_business_types": (totals.top_business_types, totals.TOP_BUSINESS_TYPES_SQL),
    "top_business_types_coverage": (totals.top_business_types_coverage, totals.TOP_BUSINESS_TYPES_COVERAGE_SQL),
    "approvals_by_date": (totals.approvals_by_date, totals.APPROVALS_BY_DATE_SQL),
    "state_daily_approvals": (totals.state_daily_approvals, totals.STATE_DAILY_APPROVALS_SQL),
    "lender_concentration": (totals.lender_concentration, totals.LENDER_CONCENTRATION_SQL),
    "distinct_counts": (totals.distinct_counts, totals.DISTINCT_COUNTS_SQL),
    "unanswered_rates": (totals.unanswered_rates, totals.UNANSWERED_RATES_SQL),
    "state_amount_histograms": (totals.state_amount_histograms, totals.STATE_AMOUNT_HISTOGRAMS_SQL),
    "state_scorecard": (scorecards.state_scorecard, scorecards.STATE_SCORECARD_SQL),
    "sector_scorecard": (scorecards.sector_scorecard, scorecards.SECTOR_SCORECARD_SQL),
    "industry_group_scorecard": (scorecards.industry_group_scorecard, scorecards.INDUSTRY_GROUP_SCORECARD_SQL),
    "industry_scorecard": (scorecards.industry_scorecard, scorecards.INDUSTRY_SCORECARD_SQL),
    "sector_index_split": (scorecards.sector_index_split, scorecards.SECTOR_INDEX_SPLIT_SQL),
    "top_bottom_industry_groups": (scorecards.top_bottom_industry_groups, scorecards.TOP_BOTTOM_INDUSTRY_GROUPS_SQL),
    "top_bottom_industries": (scorecards.top_bottom_industries, scorecards.TOP_BOTTOM_INDUSTRIES_SQL),
    "state_scatter_points": (scorecards.state_scatter_points, scorecards.STATE_SCATTER_POINTS_SQL),
    "linear_relationship": (scorecards.linear_relationship, scorecards.LINEAR_RELATIONSHIP_SQL),
    "state_jobs_per_dollar_vs_mean": (scorecards.state_jobs_per_dollar_vs_mean, scorecards.STATE_JOBS_PER_DOLLAR_VS_MEAN_SQL),
    "state_percent_funded_vs_mean": (scorecards.state_percent_funded_vs_mean, scorecards.STATE_PERCENT_FUNDED_VS_MEAN_SQL),
    "state_metric_normal_fit": (distribution.state_metric_normal_fit, distribution.STATE_METRIC_NORMAL_FIT_SQL),
    "state_metric_normal_curve": (distribution.state_metric_normal_curve, distribution.STATE_METRIC_NORMAL_CURVE_SQL),
    "state_metric_density": (distribution.state_metric_density, distribution.STATE_METRIC_DENSITY_SQL),
    "state_tail_probabilities": (distribution.state_tail_probabilities, distribution.STATE_TAIL_PROBABILITIES_SQL),
    "percent_funded_outliers": (distribution.percent_funded_outliers, distribution.PERCENT_FUNDED_OUTLIERS_SQL),
    "jobs_per_dollar_outliers": (distribution.jobs_per_dollar_outliers, distribution.JOBS_PER_DOLLAR_OUTLIERS_SQL),
    "industry_group_jobs_per_dollar_outliers": (
        distribution.industry_group_jobs_per_dollar_outliers,
        distribution.INDUSTRY_GROUP_JOBS_PER_DOLLAR_OUTLIERS_SQL,
    ),
    "large_loan_band_estimates": (totals.large_loan_band_estimates, totals.LARGE_LOAN_BAND_ESTIMATES_SQL),
    "lender_state_coverage": (totals.lender_state_coverage, totals.LENDER_STATE_COVERAGE_SQL),
    "state_business_type_mix": (totals.state_business_type_mix, totals.STATE_BUSINESS_TYPE_MIX_SQL),
    "zip5_totals": (totals.zip5_totals, totals.ZIP5_TOTALS_SQL),
    "lender_name_variants": (totals.lender_name_variants, totals.LENDER_NAME_VARIANTS_SQL),
    "city_spelling_groups": (totals.city_spelling_groups, totals.CITY_SPELLING_GROUPS_SQL),
}


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


@pytest.fixture(scope="module")
def duck_small(sf_small_dir):
    return duck_connection(sf_small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck_odd.sql(sql).to_arrow_table())


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_generated_rows(spark, sf_small_dir, duck_small, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_small_dir), duck_small.sql(sql).to_arrow_table())
