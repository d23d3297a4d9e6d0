"""Data-quality, monitoring and calibration jobs over the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelab.operators import calibration, cumulative, feeds, monitoring, quality
from funnelab.operators.funnel import user_funnel
from funnelab.session import scratch_folder
from funnelab.sources import export_csv, versions
from funnelab.sources.store import read_events, read_table
from funnelab.streaming.landing import parse_messages


def validate_event_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean and the quarantine table of the stored events; returns the quarantined rows."""
    return quality.write_validated(read_events(spark, tables_dir), scratch_folder(spark, "validated-events"))[1]


def duplicate_delivery_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_delivery_summary(read_events(spark, tables_dir))


def cross_arm_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cross_arm_users(read_events(spark, tables_dir))


def funnel_step_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.funnel_step_totals(user_funnel(read_events(spark, tables_dir)))


def daily_arm_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.daily_arm_conversion(read_events(spark, tables_dir))


def approx_arm_user_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_arm_user_counts(read_events(spark, tables_dir))


def approx_step_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_step_event_counts(read_events(spark, tables_dir))


def cumulative_daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative.cumulative_daily_report(read_events(spark, tables_dir))


def aa_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibration.aa_calibration(read_events(spark, tables_dir))


def sample_ratio_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sample_ratio_mismatch(read_events(spark, tables_dir))


def overwrite_losses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every reload of experiments removed from the versioned events table and added to it."""
    return versions.overwrite_losses(read_table(spark, tables_dir, "event_commits"), read_table(spark, tables_dir, "event_writes"))


def events_at_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versioned events table as it stood before its last overwrite."""
    commits = read_table(spark, tables_dir, "event_commits")
    return versions.events_at_version(commits, read_table(spark, tables_dir, "event_writes"), versions.version_before_last_overwrite(commits))


def reconcile_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the streamed reviews for which the exported files hold no order."""
    exported = export_csv.scan_export_lines(read_table(spark, tables_dir, "csv_export_lines"))
    return feeds.orphaned_reviews(parse_messages(read_table(spark, tables_dir, "review_messages")), exported)
