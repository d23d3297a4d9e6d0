"""Following users through the funnel: who reaches each step in order, how long it takes, and where visits end.

A user's events are split by the hour.  For each hour and each step that a user
may be waiting for, one sorted pass finds how far the user gets within that
hour.  These short answers are then put together hour by hour.  So no task and
no array has to hold all events of one user, however busy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelab.operators.funnel import ARM_KEYS, USER_KEYS
from funnelab.operators.medians import exact_medians
from funnelab.session import staged
from funnelab.spec import DEFAULT_SPEC, FunnelSpec

MICROS_PER_HOUR = 3_600_000_000
TIMES = "array<bigint>"


def _chains(events: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    """(user keys, _hour, _chains): for each step, the times of it and of the steps after it, as far as that hour goes.

    A row's chain is its own time and the chain of the first event of the next
    step at that time or later; the hour's chain from a step on is that of its
    first event.
    """
    own = events.select(*USER_KEYS, "event_name", F.unix_micros("event_ts").alias("_t")).withColumn("_hour", F.expr(f"_t div {MICROS_PER_HOUR}"))
    # In falling order of time: rows up to here are those at the same time or later.
    later = Window.partitionBy(*USER_KEYS, "_hour").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.array().cast(TIMES)
    chains: list[Column] = []
    for place in reversed(range(len(steps))):
        chain = F.when(F.col("event_name") == steps[place], F.concat(F.array("_t"), F.coalesce("_rest", none) if chains else none))
        own = own.withColumn(f"_chain{place}", chain).withColumn("_rest", F.min(f"_chain{place}").over(later))
        chains.insert(0, F.coalesce(F.min(f"_chain{place}"), none))
    return own.groupBy(*USER_KEYS, "_hour").agg(F.array(*chains, none).alias("_chains"))


def step_times(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """(user keys, times): when each user reached each step in order, in microseconds, as far as they got.

    The first time is the user's earliest event of the first step, each later
    one the earliest event of that step at or after the time before.  Rows with
    a NULL in any of the columns used are left out; a user who never saw the
    first step has no times.
    """
    used = events.where(" and ".join(f"{c} is not null" for c in (*USER_KEYS, "event_name", "event_ts")))
    hours = _chains(used, spec.steps).groupBy(*USER_KEYS).agg(F.sort_array(F.collect_list(F.struct("_hour", "_chains"))).alias("_hours"))
    # A user who has reached n steps waits for the next one: chain number n + 1 of the hour.
    met = F.aggregate("_hours", F.array().cast(TIMES), lambda times, hour: F.concat(times, F.element_at(hour["_chains"], F.size(times) + 1)))
    return hours.select(*USER_KEYS, met.alias("times"))


def time_to_convert(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """(experiment, arm, step, users, median_seconds): users who reach each step in order, and the median time from the step before.

    Every arm with a usable row has a row for each step.  The first step has no
    median, and neither has a step that nobody reached.
    """
    each = F.posexplode(F.array(*map(F.lit, spec.steps)))
    reached = staged(step_times(events, spec), "step-times").select(*ARM_KEYS, "times", each.alias("_place", "step"))
    waited = F.get("times", F.col("_place")) - F.when(F.col("_place") > 0, F.get("times", F.col("_place") - 1))
    reached = reached.select(*ARM_KEYS, "step", (F.size("times") > F.col("_place")).alias("_there"), waited.alias("_waited"))
    keys = [*ARM_KEYS, "step"]
    users = reached.groupBy(*keys).agg(F.count_if("_there").alias("users"))
    return users.join(exact_medians(reached, keys, "_waited"), keys, "left").select(*keys, "users", (F.col("median") / 1e6).alias("median_seconds"))


def visit_exits(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, gap_minutes: int = 30) -> DataFrame:
    """(experiment, arm, step, visits, exits): visits with a row of each step, and those that end with it.

    A visit ends when a user does nothing for more than ``gap_minutes``.  Of
    steps at the same time the later one in the funnel counts as the last.  Rows
    with a NULL key or time, or with another event name, are left out.

    Rows are first joined to pieces of visits within each hour, of which an
    hour holds a few at most, and then the pieces to visits.
    """
    number = F.array_position(F.array(*map(F.lit, spec.steps)), F.col("event_name"))
    used = events.where(" and ".join(f"{c} is not null" for c in (*USER_KEYS, "event_ts"))).where(F.col("event_name").isin(*spec.steps))
    rows = used.select(*USER_KEYS, number.alias("_step"), F.unix_micros("event_ts").alias("_t")).withColumn("_hour", F.expr(f"_t div {MICROS_PER_HOUR}"))

    def numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        """Names each row's visit by the time of the last row that came after a gap; rows at the same time share it."""
        order = Window.partitionBy(*keys).orderBy(start, end)
        gap = F.col(start) - F.lag(end).over(order) > gap_minutes * 60_000_000
        fresh = rows.withColumn("_fresh", F.when(F.coalesce(gap, F.lit(True)), F.col(start)))
        return fresh.withColumn("_visit", F.max("_fresh").over(order)).drop("_fresh")

    hourly = [*USER_KEYS, "_hour"]
    pieces = numbered(rows, hourly, "_t", "_t").groupBy(*hourly, "_visit").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.bit_or(F.expr("shiftleft(1, cast(_step as int))")).alias("_steps"), F.max(F.struct("_t", "_step")).alias("_last")
    )
    visits = numbered(pieces.drop("_visit"), list(USER_KEYS), "_start", "_end").groupBy(*USER_KEYS, "_visit").agg(F.bit_or("_steps").alias("_steps"), F.max("_last").alias("_last"))
    each = visits.select(*ARM_KEYS, "_steps", "_last", F.posexplode(F.array(*map(F.lit, spec.steps))).alias("_place", "step"))
    return each.groupBy(*ARM_KEYS, "step").agg(
        F.count_if(F.expr("getbit(_steps, _place + 1) = 1")).alias("visits"), F.count_if(F.col("_last._step") == F.col("_place") + 1).alias("exits")
    )
