"""The experiment-partitioned events table and the published results table.

Tables are plain Parquet tables in the session catalog, partitioned by
``experiment_uuid``.  Loads never rewrite the whole table: CSV batches are
appended and landed JSON replaces only the experiments it contains (dynamic
partition overwrite).

Spark's file tables keep partition columns last, so the stored schema lists
``experiment_uuid`` after the other five columns; ``read_events_table``
returns the usual column order.

Partition folders can't tell an empty id from NULL, so an id of nothing but
underscores, the empty one included, is stored with one more of them:
``experiment_uuid=_`` holds the rows whose id is empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelab.session import session_setting, unsorted_writes
from funnelab.spec import EVENT_COLUMNS, EVENT_DDL, EVENT_SCHEMA, RESULT_SCHEMA

PARTITION_COLUMN = "experiment_uuid"
#: Names the broker's message that a row came from, in tables that a stream writes to.
MESSAGE_COLUMN = "message_id"
FILE_FORMATS = ("parquet", "csv", "json", "orc", "text")


def _split_name(name: str) -> tuple[str, ...]:
    parts = tuple(p for p in name.split("."))
    if not 1 <= len(parts) <= 3 or not all(parts):
        raise ValueError(f"bad table name {name!r}")
    return parts


def _quote(parts) -> str:
    return ".".join(f"`{p}`" for p in parts)


def _format_of(spark: SparkSession, parts) -> str:
    """The format that an existing table is stored in."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(parts)}").where("col_name = 'Provider'").first()["data_type"].lower()


def create_events_table(spark: SparkSession, name: str, location: str | None = None, fmt: str = "parquet") -> None:
    """Create the namespace and the events table if they are absent.

    The namespace is created in the table's own catalog.  An existing table is
    left exactly as it is: no schema change, no data change.  ``fmt`` is any
    table format that the catalog supports.
    """
    parts = _split_name(name)
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(parts[:-1])}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(parts)} ({EVENT_DDL}) "
        f"USING {fmt} PARTITIONED BY ({PARTITION_COLUMN}){where}"
    )


STORED_ID = f"if(trim(LEADING '_' FROM {PARTITION_COLUMN}) = '', concat('_', {PARTITION_COLUMN}), {PARTITION_COLUMN})"
# Written so that a filter on the id still prunes partitions.
READ_ID = f"substring({PARTITION_COLUMN}, 1 + cast(replace({PARTITION_COLUMN}, '_', '') = '' AS int))"


def add_message_column(spark: SparkSession, name: str) -> None:
    """Give an events table a column for the message that a row came from, if it has none."""
    if MESSAGE_COLUMN not in spark.table(name).columns:
        spark.sql(f"ALTER TABLE {_quote(_split_name(name))} ADD COLUMNS ({MESSAGE_COLUMN} STRING)")


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Look up the table's partitions and files anew, those of a write that was cut short included."""
    spark.sql(f"ALTER TABLE {_quote(_split_name(name))} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def _conform(events: DataFrame) -> DataFrame:
    """Columns matched by name and cast to the table's types, the experiment id as it is stored.

    A ``message_id`` comes along where there is one.
    """
    extra = [MESSAGE_COLUMN] if MESSAGE_COLUMN in events.columns else []
    rows = events.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields], *extra)
    return rows.withColumn(PARTITION_COLUMN, F.expr(STORED_ID))


def _as_read(stored: DataFrame) -> DataFrame:
    """Stored rows with their own experiment ids, columns in their usual order."""
    return stored.withColumn(PARTITION_COLUMN, F.expr(READ_ID)).select(*EVENT_COLUMNS)


def _table_order(spark: SparkSession, name: str, events: DataFrame) -> DataFrame:
    """The table's columns in its own order; those that ``events`` lacks are NULL."""
    own = spark.table(name).schema.fields
    return events.select(*[F.col(f.name) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in own])


def append_events(spark: SparkSession, events: DataFrame, name: str, clustered: bool = False) -> None:
    """Append rows by column name, keeping every duplicate.

    Rows are clustered by experiment before the write so each task writes
    few partition folders; the rebalance lets adaptive execution split a very
    large experiment over several writer tasks.  Rows that are ``clustered``
    already stay in their tasks.
    """
    rows = _table_order(spark, name, _conform(events))
    (rows if clustered else rows.hint("rebalance", PARTITION_COLUMN)).write.insertInto(name, overwrite=False)


def overwrite_partitions(spark: SparkSession, events: DataFrame, name: str) -> None:
    """Replace the rows of each experiment present in ``events``; keep all others.

    Uses dynamic partition overwrite, set on the session for the duration of
    the write (the per-write option is not honoured by catalog inserts).  An
    empty input changes nothing.
    """
    rows = _table_order(spark, name, _conform(events)).hint("rebalance", PARTITION_COLUMN)
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.insertInto(name, overwrite=True)


def read_events_table(spark: SparkSession, name: str) -> DataFrame:
    """The whole events table, columns in their usual order."""
    return _as_read(spark.table(name))


def expose_events(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Register experiment-partitioned event files for SQL, without copying.

    ``name`` is a view that shows the rows as they were written; the table that
    it reads is named ``<name>_files``.  ``fmt`` is the files' format.  The
    schema is declared, so an experiment id such as ``007`` stays text.  The
    catalog keeps no list of partitions: they are found in the folders, also
    those of experiments added later.  A session that has read the view before
    sees new files after ``REFRESH TABLE``.
    """
    parts = _split_name(name)
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(parts[:-1])}")
    files = _quote((*parts[:-1], f"{parts[-1]}_files"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {files} ({EVENT_DDL}) USING {fmt} LOCATION '{location}'")
    columns = ", ".join(f"{READ_ID} AS {c}" if c == PARTITION_COLUMN else c for c in EVENT_COLUMNS)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {_quote(parts)} AS SELECT {columns} FROM {files}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_partitioned_events(events: DataFrame, location: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write events as files partitioned by experiment at ``location``."""
    rows = _conform(events).hint("rebalance", PARTITION_COLUMN)
    rows.write.mode(mode).partitionBy(PARTITION_COLUMN).format(fmt).save(location)


def distinct_rows(events: DataFrame) -> DataFrame:
    """Each distinct event row once, clustered by experiment for a write.

    A single shuffle does both.  A very large experiment is split over several tasks.
    """
    return events.repartitionByRange(PARTITION_COLUMN, "event_uuid", "user_uuid").distinct()


def rewrite_events_table(spark: SparkSession, name: str, fmt: str = "parquet", location: str | None = None) -> str:
    """Store each distinct row of the events table once, in the format ``fmt``; returns the name of the old table.

    Rows are the same if all six columns are, NULL being equal to NULL.  A new
    table is written in full and then takes over the name; should anything fail,
    the old one keeps it.  The old table stays under the returned name, so that
    the change can be undone; drop it when nobody needs it.  ``message_id`` is
    not kept, so let a stream that writes to the table finish its batch first.
    """
    parts, mark = _split_name(name), uuid.uuid4().hex[:8]
    new, old = ((*parts[:-1], f"{parts[-1]}_{kind}_{mark}") for kind in ("new", "old"))
    create_events_table(spark, ".".join(new), location, fmt)
    with unsorted_writes(spark, 8):
        append_events(spark, distinct_rows(read_events_table(spark, name)), ".".join(new), True)
    _rename(spark, parts, old)
    try:
        _rename(spark, new, parts)
    except Exception:
        _rename(spark, old, parts)
        raise
    return ".".join(old)


def _rename(spark: SparkSession, before: tuple[str, ...], after: tuple[str, ...]) -> None:
    spark.sql(f"ALTER TABLE {_quote(before)} RENAME TO {_quote(after)}")


def publish_results(
    spark: SparkSession, report: DataFrame, name: str, location: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Replace the whole results table with ``report``; returns the table.

    The table always has the seven result columns in their fixed order and
    types, also when the report is empty.  The report is small (one row per
    experiment and metric), so it is written as a single file.  Without a
    ``location`` the files go below the session's warehouse folder.

    Every report gets a folder of its own, and the table is pointed there once
    it is complete.  Queries that still read an earlier report can finish; its
    folder stays until the owner of the location removes it.  An existing table
    keeps its format.
    """
    return publish_table(spark, report, name, RESULT_SCHEMA, location, fmt)


def publish_table(
    spark: SparkSession, results: DataFrame, name: str, schema: T.StructType | str, location: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Replace a small table of results with any schema, as ``publish_results`` does for reports."""
    parts = _split_name(name)
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(parts[:-1])}")
    fields = T.StructType.fromDDL(schema).fields if isinstance(schema, str) else schema.fields
    rows = results.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    if not location:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        location = warehouse.rstrip("/") + "/" + "/".join(parts)
    folder = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    exists = spark.catalog.tableExists(name)
    fmt = _format_of(spark, parts) if exists else fmt
    rows.coalesce(1).write.format(fmt).save(folder)
    if exists:
        spark.sql(f"ALTER TABLE {_quote(parts)} SET LOCATION '{folder}'")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        spark.sql(f"CREATE TABLE {_quote(parts)} ({columns}) USING {fmt} LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def events_at_version(spark: SparkSession, name: str, version: int | str) -> DataFrame:
    """The events table as it stood at one committed version (``VERSION AS OF``).

    Needs a table format that keeps committed versions (Iceberg or Delta in a
    catalog that supports time travel).  Plain Parquet tables keep no versions
    and raise a ValueError saying so.
    """
    parts = _split_name(name)
    fmt = _format_of(spark, parts)
    if fmt in FILE_FORMATS:
        raise ValueError(f"{name} is a plain {fmt} table: it keeps no committed versions")
    literal = f"'{version}'" if isinstance(version, str) else str(int(version))
    return spark.sql(f"SELECT * FROM {_quote(parts)} VERSION AS OF {literal}").select(*EVENT_COLUMNS)
