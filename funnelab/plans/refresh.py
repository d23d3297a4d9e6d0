"""The refresh job: land JSON and CSV events in the table, then publish the report.

Order matters and is kept: landed JSON first replaces the experiments it
contains (partition overwrite), then CSV batches are appended.  A JSON load
therefore removes earlier CSV rows of its experiments, and the append puts
them back; rerunning doubles the rows of CSV-only experiments, which the
report absorbs because repeated ids count once.

Malformed JSON lines and CSV lines are appended to quarantine folders and do
not stop the job.  A CSV file with an unexpected header does.  Each load
parses its text once and stages good and malformed lines apart, so that each
of its two writes reads only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelab.functions.digest import event_digest
from funnelab.operators.report import experiment_report
from funnelab.session import staged
from funnelab.sources import export_csv, landed_json
from funnelab.sources.tables import (
    append_events,
    create_events_table,
    overwrite_partitions,
    publish_results,
    read_events_table,
)
from funnelab.spec import DEFAULT_SPEC, FunnelSpec


def _landed_events(spark: SparkSession, landed_path: str, quarantine_path: str | None) -> DataFrame:
    """The events in landed JSON lines; other lines are appended to the quarantine."""
    classified = staged(landed_json.classify_json_lines(landed_json.read_landed_lines(spark, landed_path)), "landed-json", "valid")
    if quarantine_path:
        bad = classified.where(~F.col("valid")).select("line", F.current_timestamp().alias("quarantined_at"))
        bad.write.mode("append").parquet(quarantine_path)
    return landed_json.events_from_classified(classified)


def _exported_events(spark: SparkSession, csv_path: str, quarantine_path: str | None, file_glob: str) -> DataFrame:
    """The events in exported CSV files; malformed lines are appended to the quarantine."""
    lines = export_csv.read_export_lines(spark, csv_path, file_glob)
    classified = staged(export_csv.classify_lines(lines), "csv-lines", "well_formed")
    if quarantine_path:
        bad = export_csv.quarantined_lines(lines, classified=classified)
        bad.withColumn("quarantined_at", F.current_timestamp()).write.mode("append").parquet(quarantine_path)
    return export_csv.events_from_classified(classified)


def load_landed_json(spark: SparkSession, landed_path: str, events_table: str,
                     quarantine_path: str | None = None) -> None:
    """Parse landed JSON lines and replace the table's partitions of their experiments."""
    create_events_table(spark, events_table)
    overwrite_partitions(spark, _landed_events(spark, landed_path, quarantine_path), events_table)


def load_csv_batches(spark: SparkSession, csv_path: str, events_table: str, quarantine_path: str | None = None,
                     file_glob: str = "*.csv") -> None:
    """Validate exported CSV files and append their events to the table."""
    create_events_table(spark, events_table)
    append_events(spark, _exported_events(spark, csv_path, quarantine_path, file_glob), events_table)


def rows_not_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Each distinct incoming event row that equals no stored one; stored rows are shuffled as digests only."""
    new = incoming.withColumn("_row", event_digest()).repartition("_row").distinct()
    return new.join(stored.select(event_digest().alias("_row")), "_row", "left_anti").drop("_row")


def merge_feeds(spark: SparkSession, landed_path: str, csv_path: str, events_table: str,
                quarantine_root: str | None = None, csv_glob: str = "*.csv") -> None:
    """Add what both feeds bring and the table doesn't hold yet; nothing stored is removed or changed.

    Rows are the same if all six columns are, NULL being equal to NULL.  Each
    new row is added once, so the order of loads doesn't matter, and running
    the job again adds nothing.
    """
    create_events_table(spark, events_table)
    json_q, csv_q = (f"{quarantine_root}/{x}" if quarantine_root else None for x in ("json_lines", "csv_lines"))
    incoming = _landed_events(spark, landed_path, json_q).unionByName(_exported_events(spark, csv_path, csv_q, csv_glob))
    append_events(spark, rows_not_stored(incoming, read_events_table(spark, events_table)), events_table)


def refresh_events_and_report(spark: SparkSession, landed_path: str, csv_path: str, events_table: str,
                              results_table: str, quarantine_root: str | None = None,
                              results_location: str | None = None, csv_glob: str = "*.csv",
                              spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Load JSON, then CSV, then recompute and publish the report; returns the results table."""
    json_q = f"{quarantine_root}/json_lines" if quarantine_root else None
    csv_q = f"{quarantine_root}/csv_lines" if quarantine_root else None
    load_landed_json(spark, landed_path, events_table, json_q)
    load_csv_batches(spark, csv_path, events_table, csv_q, csv_glob)
    report = experiment_report(read_events_table(spark, events_table), spec)
    return publish_results(spark, report, results_table, results_location)
