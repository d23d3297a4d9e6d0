"""The experiment report as of the end of every day, without computing it anew for each.

Recomputing the report for each of N days would read the events N times.
Instead, each event id is dated by its first appearance, each user's funnel
is accumulated day by day (a window over at most one row per user and day),
and every change of a user's counts is turned into two weighted rows: +1 for
the new state and -1 for the previous one.  Summing those rows per day and
running the sums forward gives every cell's exact sums as of every day; the
report is then computed per date from those small tables.  Two of them are
staged: the daily changes and the dates, for which one more column is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelab.operators.cells import ADDITIVE_COLUMNS, finish_sums, weighted_changes
from funnelab.operators.funnel import ARM_KEYS, USER_KEYS, step_counts, step_ids
from funnelab.operators.report import report_from_cells
from funnelab.session import staged
from funnelab.spec import DEFAULT_SPEC, FunnelSpec

_DAY_MICROS = 86_400_000_000
CELL_KEYS = (*ARM_KEYS, "metric_name")
_ADDITIVE = ADDITIVE_COLUMNS


def _day_number(ts):
    return F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int")


def daily_user_funnel(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each user's step counts at the end of every day on which they changed.

    Columns: user keys, ``d`` (days since the epoch, UTC), one cumulative count
    per step (NULL until the step's first row) and ``prev_<step>`` with the
    counts of the user's previous change day (NULL on the first).
    """
    timed = events.where(F.col("event_ts").isNotNull())
    dated = step_ids(timed, spec, extra=[_day_number(F.col("event_ts")).alias("d")])
    first_seen = dated.groupBy(*USER_KEYS, "_step", "_id").agg(F.min("d").alias("d"))
    new_per_day = first_seen.groupBy(*USER_KEYS, "d").agg(*step_counts(spec))
    running = Window.partitionBy(*USER_KEYS).orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = Window.partitionBy(*USER_KEYS).orderBy("d")
    cumulative = new_per_day.select(
        *USER_KEYS, "d", *[F.sum(s).over(running).alias(s) for s in spec.steps]
    )
    return cumulative.select(
        *USER_KEYS,
        "d",
        *spec.steps,
        F.lag("d").over(ordered).alias("prev_d"),
        *[F.lag(s).over(ordered).alias(f"prev_{s}") for s in spec.steps],
    )


def daily_cell_changes(daily_funnel: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (day, experiment, arm, metric): the change of every additive cell sum."""
    return weighted_changes(
        daily_funnel,
        spec,
        ("d", *ARM_KEYS),
        {s: s for s in spec.steps},
        {s: f"prev_{s}" for s in spec.steps},
        F.col("prev_d").isNotNull(),
    )


def cells_as_of_each_day(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Cell sums (as in ``arm_cells``) as of the end of every event date: keyed by ``as_of``."""
    changes = staged(daily_cell_changes(daily_user_funnel(events, spec), spec), "daily-changes")
    dates = events.where(F.col("event_ts").isNotNull()).select(_day_number(F.col("event_ts")).alias("d")).distinct()
    dates = staged(dates, "dates")
    last_day = dates.agg(F.max("d")).scalar()
    first = changes.groupBy(*CELL_KEYS).agg(F.min("d").alias("first_d"))
    grid = first.select(*CELL_KEYS, F.explode(F.sequence(F.col("first_d"), last_day)).alias("d")).join(
        dates, "d", "left_semi"
    )
    zeros = grid.select("d", *CELL_KEYS, *[F.lit(0).cast(changes.schema[c].dataType).alias(c) for c in _ADDITIVE])
    per_day = (
        changes.select("d", *CELL_KEYS, *_ADDITIVE)
        .unionByName(zeros)
        .groupBy("d", *CELL_KEYS)
        .agg(*[F.sum(c).alias(c) for c in _ADDITIVE])
    )
    running = Window.partitionBy(*CELL_KEYS).orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select("d", *CELL_KEYS, *[F.sum(c).over(running).alias(c) for c in _ADDITIVE])
    dated = totals.select(F.date_from_unix_date(F.col("d")).alias("as_of"), *CELL_KEYS, *_ADDITIVE)
    return finish_sums(dated, ("as_of", *CELL_KEYS))


def cumulative_daily_report(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The report over the events before the end of each date, with that date as ``as_of``.

    Rows with NULL event time never count; kappa is pooled over each date's rows.
    """
    return report_from_cells(cells_as_of_each_day(events, spec), spec, by=("as_of",))
