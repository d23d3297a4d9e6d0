"""CSV export files: read, validate, quarantine and parse into events.

Exports are headered CSV files of the six event fields.  They are handled as
lines -- (file_name, line_no, line) -- so that every file's header can be
checked and every malformed line can be set aside with its position, which a
plain CSV reader cannot report.  ``read_export_lines`` turns a folder of files
into that form with a splittable line read.  Everything after that is column
expressions: no Python per row.

Rules: line 1 of each file must be exactly the expected header (after a
trailing carriage return is dropped), otherwise the job fails -- a file with
its columns in another order is never read by position.  Blank lines are
skipped.  A data line with more or fewer than six fields, or with an unclosed
double quote, is malformed and goes to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelab.functions.csvline import is_blank, line_pattern, split_line_fields, strip_line_end
from funnelab.functions.timeparse import parse_event_time
from funnelab.spec import EVENT_COLUMNS

HEADER = ",".join(EVENT_COLUMNS)


def read_export_lines(spark: SparkSession, path: str, file_glob: str = "*.csv") -> DataFrame:
    """Lines of every CSV file under ``path``: (file_name, line_no, line).

    Files are read line by line in splits, so a file of any size is spread
    over many tasks.  A line's number is the count of lines in the earlier
    splits of its file plus its position in its own split: one small
    aggregate per split (rows counted and the first row id) gives the
    offsets.  Lines end at LF only; a CR before it stays on the line and is
    dropped by the parser, and a CR elsewhere never splits a line.
    """
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", file_glob)
        .text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("file_name", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("file_name").alias("_file"),
        F.col("_block").alias("_b"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    numbered = raw.join(offsets, (F.col("file_name") == F.col("_file")) & (F.col("_block") == F.col("_b")))
    line_no = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def _header_checked(lines: DataFrame, header: str) -> DataFrame:
    # The header test is part of the row filter, so it runs lazily with the
    # scan and fails the job on the first wrong header.
    is_header = F.col("line_no") == 1
    check = F.when(
        strip_line_end(F.col("line")) == F.lit(header), F.lit(False)
    ).otherwise(
        F.raise_error(F.concat(F.lit("unexpected CSV header in "), F.coalesce(F.col("file_name"), F.lit("?"))))
    )
    return lines.where(F.when(is_header, check).otherwise(F.lit(True)))


def data_lines(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Data lines (header checked and removed, blank lines skipped)."""
    return _header_checked(lines, header).where(~is_blank(F.col("line")))


def classify_lines(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Data lines without their trailing CR, each with a ``well_formed`` flag."""
    n = len(header.split(","))
    clean = data_lines(lines, header).select("file_name", "line_no", strip_line_end(F.col("line")).alias("line"))
    return clean.select("*", F.col("line").rlike(line_pattern(n)).alias("well_formed"))


def quarantined_lines(lines: DataFrame, header: str = HEADER, classified: DataFrame | None = None) -> DataFrame:
    """Malformed data lines: (file_name, line_no, line without its trailing CR)."""
    classified = classify_lines(lines, header) if classified is None else classified
    return classified.where(~F.col("well_formed")).select("file_name", "line_no", "line")


def events_from_classified(classified: DataFrame, header: str = HEADER) -> DataFrame:
    """Typed events from the well-formed lines of ``classify_lines``."""
    good = classified.where(F.col("well_formed"))
    raw = split_line_fields(good, header.split(","), checked=True).select(*EVENT_COLUMNS)
    return raw.withColumn("event_ts", parse_event_time(F.col("event_ts")))


def scan_export_lines(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Well-formed data lines as six STRING columns, nothing converted."""
    names = header.split(",")
    return split_line_fields(data_lines(lines, header), names).select(*EVENT_COLUMNS)


def events_from_export_lines(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Typed events from export lines: ``event_ts`` parsed, NULL where unparseable."""
    raw = scan_export_lines(lines, header)
    return raw.withColumn("event_ts", parse_event_time(F.col("event_ts")))


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Spark's own CSV reader with an explicit six-column text schema.

    Every file's header is checked against the schema (``enforceSchema`` off),
    so reordered columns fail instead of being read by position.  Malformed
    rows fail the read.  Use the line-based functions above when malformed
    lines must be quarantined with their positions.
    """
    schema = ", ".join(f"{c} STRING" for c in EVENT_COLUMNS)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
