"""Landed JSON lines: one event object per line, as the stream landing writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelab.functions.payload import is_json_object, parse_payload, payload_of_line
from funnelab.functions.timeparse import parse_event_time
from funnelab.spec import EVENT_COLUMNS


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every landed line under ``path`` as a ``line`` column.

    Reading the landing's root folder lets Spark use the sink's commit log, so
    files of an interrupted micro-batch are never seen.  Window folders are
    not needed to parse the events and are dropped.  Lines end at LF only; a
    line end inside a payload comes back as it was.
    """
    return spark.read.text(path, lineSep="\n").select(payload_of_line(F.col("value")).alias("line"))


def _parsed(lines: DataFrame, column: str, keep: tuple[str, ...]) -> DataFrame:
    text = F.col(column)
    return lines.select(*keep, text.alias("_text"), parse_payload(text).alias("_p"))


def scan_json_lines(lines: DataFrame, column: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid JSON-object lines as the six event fields in STRING, by key name."""
    parsed = _parsed(lines, column, keep)
    ok = parsed.where(is_json_object(F.col("_text"), F.col("_p")))
    return ok.select(*keep, *[F.col("_p").getField(c).alias(c) for c in EVENT_COLUMNS])


def events_from_json_lines(lines: DataFrame, column: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events from JSON lines: ``event_ts`` ISO text as a UTC instant, else NULL."""
    raw = scan_json_lines(lines, column, keep)
    return raw.withColumn("event_ts", parse_event_time(F.col("event_ts")))


def quarantined_json_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Rows whose text is not one valid JSON object, unchanged."""
    text = F.col(column)
    return lines.where(~is_json_object(text))


def classify_json_lines(lines: DataFrame, column: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each line with its parsed payload (``_p``) and a ``valid`` flag, parsed once."""
    parsed = _parsed(lines, column, keep)
    return parsed.select(
        *keep, F.col("_text").alias(column), "_p", is_json_object(F.col("_text"), F.col("_p")).alias("valid")
    )


def events_from_classified(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events from the valid lines of ``classify_json_lines``."""
    fields = [F.col("_p").getField(c).alias(c) for c in EVENT_COLUMNS]
    raw = classified.where(F.col("valid")).select(*keep, *fields)
    return raw.withColumn("event_ts", parse_event_time(F.col("event_ts")))
