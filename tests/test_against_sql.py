"""Every job with reference SQL returns what the SQL states, on the sf0.01 and odd tables."""

import os

import pytest

from funnelab.operators.funnel import cohort_events, largest_experiment
from funnelab.plans import analysis, ingest, monitoring
from funnelab.plans import reference_sql as ref
from funnelab.sources.store import read_events

from conftest import data_root
from sqlcheck import assert_same, duckdb_result


def largest_cohort(spark, tables_dir):
    events = read_events(spark, tables_dir)
    return cohort_events(events, largest_experiment(events), "B")


JOBS = {
    "user_step_counts": (analysis.user_step_counts_job, ref.USER_STEP_COUNTS_SQL),
    "user_funnel": (analysis.user_funnel_job, ref.USER_FUNNEL_SQL),
    "metric_pairs": (analysis.metric_pairs_job, ref.METRIC_PAIRS_SQL),
    "distinct_experiments": (analysis.distinct_experiments_job, ref.DISTINCT_EXPERIMENTS_SQL),
    "cohort_events": (largest_cohort, ref.COHORT_EVENTS_SQL),
    "control_kappa": (analysis.control_kappa_job, ref.CONTROL_KAPPA_SQL),
    "linearized_user_funnel": (analysis.linearized_user_funnel_job, ref.LINEARIZED_USER_FUNNEL_SQL),
    "eligible_user_values": (analysis.eligible_user_values_job, ref.ELIGIBLE_USER_VALUES_SQL),
    "arm_conversion": (analysis.arm_conversion_job, ref.ARM_CONVERSION_SQL),
    "arm_moments": (analysis.arm_moments_job, ref.ARM_MOMENTS_SQL),
    "welch_test": (analysis.welch_test_job, ref.WELCH_TEST_SQL),
    "two_sided_p_values": (analysis.two_sided_p_values_job, ref.TWO_SIDED_P_VALUES_SQL),
    "experiment_report": (analysis.experiment_report_job, ref.EXPERIMENT_REPORT_SQL),
    "experiment_report_textbook": (analysis.experiment_report_textbook_job, ref.EXPERIMENT_REPORT_TEXTBOOK_SQL),
    "experiment_report_experiment_kappa": (
        analysis.experiment_report_experiment_kappa_job, ref.EXPERIMENT_REPORT_EXPERIMENT_KAPPA_SQL),
    "experiment_report_zero_fill": (analysis.experiment_report_zero_fill_job, ref.EXPERIMENT_REPORT_ZERO_FILL_SQL),
    "single_experiment_report": (analysis.single_experiment_report_job, ref.SINGLE_EXPERIMENT_REPORT_SQL),
    "report_from_metric_table": (analysis.report_from_metric_table_job, ref.REPORT_FROM_METRIC_TABLE_SQL),
    "arm_pair_report": (analysis.arm_pair_report_job, ref.ARM_PAIR_REPORT_SQL),
    "corrected_report": (analysis.corrected_report_job, ref.CORRECTED_REPORT_SQL),
    "uplift_intervals": (analysis.uplift_intervals_job, ref.UPLIFT_INTERVALS_SQL),
    "csv_scan": (ingest.csv_scan_job, ref.CSV_SCAN_SQL),
    "quarantine_csv_lines": (ingest.quarantine_csv_lines_job, ref.QUARANTINE_CSV_LINES_SQL),
    "jsonl_scan": (ingest.jsonl_scan_job, ref.JSONL_SCAN_SQL),
    "quarantine_stream_payloads": (ingest.quarantine_stream_payloads_job, ref.QUARANTINE_STREAM_PAYLOADS_SQL),
    "parse_event_time": (ingest.parse_event_time_job, ref.PARSE_EVENT_TIME_SQL),
    "format_epoch_millis": (ingest.format_epoch_millis_job, ref.FORMAT_EPOCH_MILLIS_SQL),
    "validate_event_rows": (monitoring.validate_event_rows_job, ref.VALIDATE_EVENT_ROWS_SQL),
    "duplicate_delivery_summary": (monitoring.duplicate_delivery_summary_job, ref.DUPLICATE_DELIVERY_SUMMARY_SQL),
    "cross_arm_users": (monitoring.cross_arm_users_job, ref.CROSS_ARM_USERS_SQL),
    "funnel_step_totals": (monitoring.funnel_step_totals_job, ref.FUNNEL_STEP_TOTALS_SQL),
    "daily_arm_conversion": (monitoring.daily_arm_conversion_job, ref.DAILY_ARM_CONVERSION_SQL),
    "time_to_convert": (analysis.time_to_convert_job, ref.TIME_TO_CONVERT_SQL),
    "visit_exits": (analysis.visit_exits_job, ref.VISIT_EXITS_SQL),
    "experiment_overlap": (analysis.experiment_overlap_job, ref.EXPERIMENT_OVERLAP_SQL),
    "events_at_version": (monitoring.events_at_version_job, ref.EVENTS_AT_VERSION_SQL),
    "overwrite_losses": (monitoring.overwrite_losses_job, ref.OVERWRITE_LOSSES_SQL),
    "reconcile_feeds": (monitoring.reconcile_feeds_job, ref.RECONCILE_FEEDS_SQL),
    "cumulative_daily_report": (monitoring.cumulative_daily_report_job, ref.CUMULATIVE_DAILY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    job, sql = JOBS[name]
    assert_same(job(spark, tables_dir), duckdb_result(tables_dir, sql))
