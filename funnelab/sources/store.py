"""Reading the analysis inputs from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from funnelab.spec import EVENT_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stream_path(tables_dir: str, name: str) -> str:
    """The path by which a stream reads the Parquet table ``<tables_dir>/<name>.parquet``, be it one file or a folder of files.

    It is a pattern that only this table matches: Spark's file streams take a plain path for a folder.
    """
    return os.path.join(tables_dir, f"{name}.parque[t]")


def stream_source(tables_dir: str, name: str) -> dict:
    """The ``path`` and ``options`` by which a stream reads the same rows of a Parquet table as ``read_table``.

    The table may also be split into partition folders.  A pattern doesn't tell Spark where these begin, so
    the columns that they stand for need a base path.
    """
    return {"path": stream_path(tables_dir, name), "options": {"basePath": tables_dir}}


def read_events(spark: SparkSession, tables_dir: str, name: str = "funnel_events") -> DataFrame:
    """Stored event deliveries with the six event columns in their usual order."""
    return read_table(spark, tables_dir, name).select(*EVENT_COLUMNS)
