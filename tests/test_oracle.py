"""DataFrame plans against independent DuckDB statements, on the generated tables.

The clean scale-factor tables and the ``odd`` copy (NULLs, repeated rows and
repeated keys) are both checked.
"""

from __future__ import annotations

import os

import pytest

from tests.oracle_compare import assert_same
from unspent.operators import backtest, breakage, checks, cohort_search, cycles, dashboard, models, profiles, rates, staging
from unspent.plans import build, guarded, jobs
from unspent.streaming import jobs as stream_jobs
from unspent.sources import payment_exports

CASES = {
    "current_payments": (jobs.current_payments, staging.CURRENT_PAYMENTS_SQL),
    "current_lessons": (jobs.current_lessons, staging.CURRENT_LESSONS_SQL),
    "student_dimension": (jobs.student_dimension, staging.STUDENT_DIMENSION_SQL),
    "payment_cycles": (jobs.payment_cycles, cycles.PAYMENT_CYCLES_SQL),
    "lesson_cycle_attribution": (jobs.lesson_cycle_attribution, cycles.LESSON_CYCLE_ATTRIBUTION_SQL),
    "hours_booked_in_cycle": (jobs.hours_booked_in_cycle, cycles.HOURS_BOOKED_IN_CYCLE_SQL),
    "breakage_actual": (jobs.breakage_actual, breakage.BREAKAGE_ACTUAL_SQL),
    "breakage_estimated": (jobs.breakage_estimated, breakage.BREAKAGE_ESTIMATED_SQL),
    "breakage_mart": (jobs.breakage_mart, breakage.BREAKAGE_MART_SQL),
    "global_rate": (jobs.global_rate, breakage.GLOBAL_RATE_SQL),
    "check_unique": (jobs.check_unique, checks.CHECK_UNIQUE_SQL),
    "check_not_null": (jobs.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_accepted_values": (jobs.check_accepted_values, checks.CHECK_ACCEPTED_VALUES_SQL),
    "check_coverage": (jobs.check_coverage, checks.CHECK_COVERAGE_SQL),
    "check_off_cycle": (jobs.check_off_cycle, checks.CHECK_OFF_CYCLE_SQL),
    "check_orphans": (jobs.check_orphans, checks.CHECK_ORPHANS_SQL),
    "unattributed_lessons": (jobs.unattributed_lessons, checks.UNATTRIBUTED_LESSONS_SQL),
    "empty_cycles": (jobs.empty_cycles, profiles.EMPTY_CYCLES_SQL),
    "overbooked_cycles": (jobs.overbooked_cycles, profiles.OVERBOOKED_CYCLES_SQL),
    "cycle_length_profile": (jobs.cycle_length_profile, profiles.CYCLE_LENGTH_PROFILE_SQL),
    "active_students_by_month": (jobs.active_students_by_month, profiles.ACTIVE_STUDENTS_BY_MONTH_SQL),
    "lateness_profile": (jobs.lateness_profile, profiles.LATENESS_PROFILE_SQL),
    "breakage_rate_trend": (jobs.breakage_rate_trend, profiles.BREAKAGE_RATE_TREND_SQL),
    "utilization_distribution": (jobs.utilization_distribution, profiles.UTILIZATION_DISTRIBUTION_SQL),
    "open_balance_by_month": (jobs.open_balance_by_month, profiles.OPEN_BALANCE_BY_MONTH_SQL),
    "breakage_by_cycle_end_month": (jobs.breakage_by_cycle_end_month, profiles.BREAKAGE_BY_CYCLE_END_MONTH_SQL),
    "student_breakage_summary": (jobs.student_breakage_summary, profiles.STUDENT_BREAKAGE_SUMMARY_SQL),
    "revenue_rollup": (jobs.revenue_rollup, profiles.REVENUE_ROLLUP_SQL),
    "backtest_scorecard": (jobs.backtest_scorecard, backtest.BACKTEST_SCORECARD_SQL),
    "backtest_predictions": (jobs.backtest_predictions, backtest.BACKTEST_PREDICTIONS_SQL),
    "backtest_by_snapshot": (jobs.backtest_by_snapshot, backtest.BACKTEST_BY_SNAPSHOT_SQL),
    "backtest_pooled": (jobs.backtest_pooled, backtest.BACKTEST_POOLED_SQL),
    "stage_students": (jobs.stage_students, staging.STAGE_STUDENTS_SQL),
    "stage_payments": (jobs.stage_payments, staging.STAGE_PAYMENTS_SQL),
    "stage_lessons": (jobs.stage_lessons, staging.STAGE_LESSONS_SQL),
    "cycle_status": (jobs.cycle_status, cycles.CYCLE_STATUS_SQL),
    "hours_booked_to_date": (jobs.hours_booked_to_date, cycles.HOURS_BOOKED_TO_DATE_SQL),
    "training_cycles": (jobs.training_cycles, rates.TRAINING_CYCLES_SQL),
    "country_rates": (jobs.country_rates, rates.COUNTRY_RATES_SQL),
    "cohort_rates": (jobs.cohort_rates, rates.COHORT_RATES_SQL),
    "payment_quarantine": (jobs.payment_quarantine, payment_exports.PAYMENT_QUARANTINE_SQL),
    "evaluable_cycles": (jobs.evaluable_cycles, backtest.EVALUABLE_CYCLES_SQL),
    "rate_lookup": (jobs.rate_lookup, backtest.RATE_LOOKUP_SQL),
    "rate_fallback_coverage": (jobs.rate_fallback_coverage, backtest.RATE_FALLBACK_COVERAGE_SQL),
    "backtest_error_by_country": (jobs.backtest_error_by_country, backtest.BACKTEST_ERROR_BY_COUNTRY_SQL),
    "cycle_stats": (jobs.cycle_stats, backtest.CYCLE_STATS_SQL),
    "global_rate_history": (jobs.global_rate_history, profiles.GLOBAL_RATE_HISTORY_SQL),
    "estimate_history": (jobs.estimate_history, breakage.ESTIMATE_HISTORY_SQL),
    "shrunk_cohort_rates": (jobs.shrunk_cohort_rates, models.SHRUNK_COHORT_RATES_SQL),
    "student_shrunk_rates": (jobs.student_shrunk_rates, models.STUDENT_SHRUNK_RATES_SQL),
    "raw_profile": (jobs.raw_profile, profiles.RAW_PROFILE_SQL),
    "student_level_estimate": (jobs.student_level_estimate, models.STUDENT_LEVEL_ESTIMATE_SQL),
    "backtest_mode_comparison": (jobs.backtest_mode_comparison, backtest.BACKTEST_MODE_COMPARISON_SQL),
    "load_payment_csv": (jobs.load_payment_csv, payment_exports.LOAD_PAYMENT_CSV_SQL),
    "payment_csv_rejects": (jobs.payment_csv_rejects, payment_exports.PAYMENT_CSV_REJECTS_SQL),
    "stream_payment_csv_ingest": (stream_jobs.stream_payment_csv_ingest, payment_exports.LOAD_PAYMENT_CSV_SQL),
    "merge_payment_sources": (jobs.merge_payment_sources, payment_exports.MERGE_PAYMENT_SOURCES_SQL),
    "late_restatements": (jobs.late_restatements, breakage.LATE_RESTATEMENTS_SQL),
    "pace_curve": (jobs.pace_curve, profiles.PACE_CURVE_SQL),
    "check_report": (jobs.check_report, checks.CHECK_REPORT_SQL),
    "build_mart_report": (build.build_mart_report, checks.CHECK_REPORT_SQL),
    "conformed_students": (jobs.conformed_students, staging.CONFORMED_STUDENTS_SQL),
    "revenue_dashboard_cube": (jobs.revenue_dashboard_cube, dashboard.REVENUE_CUBE_SQL),
    "estimate_revision_bridge": (jobs.estimate_revision_bridge, dashboard.REVISION_BRIDGE_SQL),
    "guarded_mart": (guarded.guarded_mart, guarded.GUARDED_MART_SQL),
    "cohort_definition_search": (jobs.cohort_definition_search, cohort_search.COHORT_DEFINITION_SEARCH_SQL),
    # Loads and streams must end equal to the full build they maintain.
    "incremental_payment_load": (jobs.incremental_payment_load, staging.CURRENT_PAYMENTS_SQL),
    "incremental_lesson_load": (jobs.incremental_lesson_load, staging.CURRENT_LESSONS_SQL),
    "incremental_mart_refresh": (jobs.incremental_mart_refresh, breakage.BREAKAGE_MART_SQL),
    "stream_lesson_usage": (stream_jobs.stream_lesson_usage, cycles.HOURS_BOOKED_IN_CYCLE_SQL),
    "stream_breakage_mart": (stream_jobs.stream_breakage_mart, breakage.BREAKAGE_MART_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, folder, name):
    job, sql = CASES[name]
    assert_same(job(spark, folder), folder, sql)
