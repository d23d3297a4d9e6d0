"""Earlier versions of an events table, from the log of its writes.

The log has two tables: ``commits`` (version, operation) names the versions
that were committed, ``writes`` holds the event rows that each write brought.
An ``append`` adds its rows, an ``overwrite`` replaces the rows of each
experiment that its own rows contain.  Rows of failed writes have a version
that was never committed, and never count.

A row is in the table from its own version until the next overwrite of its
experiment.  Both ends are found once for all rows, so questions about many
versions need no replay of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelab.session import staged
from funnelab.spec import EVENT_COLUMNS


def _with_ends(commits: DataFrame, writes: DataFrame, how: str) -> DataFrame:
    """Joins each row with its write's ``operation`` and with ``until``, the version that replaced it (NULL if none did).

    Both are worked out on a table with one row per version and experiment.
    """
    committed = commits.where(F.col("operation").isin("append", "overwrite")).select("version", "operation")
    contents = writes.select("version", "experiment_uuid").distinct().join(committed, "version")
    overwritten = F.when(F.col("operation") == "overwrite", F.col("version"))
    # In falling order, so that the least later overwrite is carried along.
    later = Window.partitionBy("experiment_uuid").orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
    ends = contents.select(F.col("version").alias("_version"), F.col("experiment_uuid").alias("_experiment"), "operation", F.min(overwritten).over(later).alias("until"))
    same = (F.col("version") == F.col("_version")) & F.col("experiment_uuid").eqNullSafe(F.col("_experiment"))
    return writes.join(ends, same, how).select("version", *EVENT_COLUMNS, "operation", "until")


def row_lifetimes(commits: DataFrame, writes: DataFrame) -> DataFrame:
    """The rows of committed writes, with the ``operation`` that brought them and the version ``until`` which they stayed."""
    return _with_ends(commits, writes, "inner")


def events_at_version(commits: DataFrame, writes: DataFrame, version: int | None = None) -> DataFrame:
    """The events table as it stood at a committed version, by default the last one; repeats stay.

    Later writes aren't read.  A version that was never committed is an error.
    """
    if version is not None:
        if commits.where(F.col("version") == version).isEmpty():
            raise ValueError(f"version {version} was never committed")
        commits, writes = (x.where(F.col("version") <= version) for x in (commits, writes))
    return row_lifetimes(commits, writes).where("until is null").select(*EVENT_COLUMNS)


def version_before_last_overwrite(commits: DataFrame) -> int | None:
    """The table's version just before its last overwrite; the last version if there was none, None without versions."""
    last = F.max(F.when(F.col("operation") == "overwrite", F.col("version")))
    return commits.where(F.col("version") < F.coalesce(F.lit(commits.agg(last).first()[0]), F.lit((1 << 63) - 1))).agg(F.max("version")).first()[0]


def overwrite_losses(commits: DataFrame, writes: DataFrame) -> DataFrame:
    """What each overwrite did to each experiment that it loaded.

    Per version and experiment: rows before and after it, and how many distinct
    event ids it lost and added.  A row counts as "after" for the overwrite that
    brought it and as "before" for the one that replaced it.
    """
    sides = F.array(
        F.struct(F.when(F.col("operation") == "overwrite", F.col("version")).alias("at"), F.lit(0).alias("before"), F.lit(1).alias("after")),
        F.struct(F.col("until").alias("at"), F.lit(1).alias("before"), F.lit(0).alias("after")),
    )
    counted = row_lifetimes(commits, writes).select("experiment_uuid", "event_uuid", F.inline(sides)).where("at is not null")
    ids = counted.groupBy("at", "experiment_uuid", "event_uuid").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    known = F.col("event_uuid").isNotNull()
    return ids.groupBy(F.col("at").alias("version"), "experiment_uuid").agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.count_if(known & (F.col("after") == 0)).alias("ids_lost"),
        F.count_if(known & (F.col("before") == 0)).alias("ids_added"),
    )


def rows_still_needed(commits: DataFrame, writes: DataFrame, keep: int = 5) -> DataFrame:
    """All written rows with ``needed``: whether one of the last ``keep`` versions holds the row.

    Rows above the last committed version are needed too, as their write may
    still be running.
    """
    last = [r.version for r in commits.select("version").orderBy(F.desc("version")).limit(keep).collect()] or [-1]
    held = F.col("operation").isNotNull() & F.coalesce(F.col("until") > last[-1], F.lit(True))
    return _with_ends(commits, writes, "left").select("version", *EVENT_COLUMNS, (held | (F.col("version") > last[0])).alias("needed"))


def expire_versions(spark: SparkSession, commits: DataFrame, writes_table: str, folder: str, keep: int = 5) -> DataFrame:
    """Leave only rows in ``writes_table`` that the last ``keep`` versions need; returns (version, rows_written, rows_kept, rows_deleted).

    The rows to keep are written to the new ``folder``, and then the table is
    pointed there, so the versions that stay can be read all the time.  The
    files of the old folder are left to whoever owns them.
    """
    rows = rows_still_needed(commits, spark.table(writes_table), keep)
    kept = F.count_if("needed")
    report = staged(rows.groupBy("version").agg(F.count("*").alias("rows_written"), kept.alias("rows_kept"), (F.count("*") - kept).alias("rows_deleted")), "expired-versions")
    rows.where("needed").drop("needed").write.parquet(folder)
    spark.sql(f"ALTER TABLE {writes_table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(writes_table)
    return report
