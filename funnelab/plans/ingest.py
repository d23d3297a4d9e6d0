"""Ingest jobs: CSV export lines, landed JSON lines, stream payloads and timestamps.

``csv_export_lines`` holds export files as lines (file_name, line_no, line),
the form ``read_export_lines`` produces from files; ``review_messages`` holds
raw broker deliveries whose ``data`` is the landed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelab.functions.timeparse import epoch_millis, format_epoch_millis, parse_event_time
from funnelab.sources import export_csv, landed_json
from funnelab.sources.store import read_events, read_table
from funnelab.streaming.landing import bad_messages


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_csv.scan_export_lines(read_table(spark, tables_dir, "csv_export_lines"))


def quarantine_csv_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_csv.quarantined_lines(read_table(spark, tables_dir, "csv_export_lines"))


def jsonl_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "review_messages").select(F.col("data").alias("line"))
    return landed_json.scan_json_lines(lines)


def quarantine_stream_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bad_messages(read_table(spark, tables_dir, "review_messages"))


def parse_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event-time texts of the CSV exports and the instants they name."""
    raw = csv_scan_job(spark, tables_dir).select(F.col("event_ts").alias("raw")).where(F.col("raw").isNotNull())
    return raw.distinct().select("raw", parse_event_time(F.col("raw")).alias("event_ts"))


def format_epoch_millis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event times as epoch milliseconds and their UTC second text."""
    millis = read_events(spark, tables_dir).select(epoch_millis(F.col("event_ts")).alias("millis"))
    millis = millis.where(F.col("millis").isNotNull()).distinct()
    return millis.select("millis", format_epoch_millis(F.col("millis")).alias("text"))
