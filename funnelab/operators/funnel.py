"""From stored event deliveries to one funnel row per experiment, arm and user.

Stored events are deliveries: the same event may be stored more than once and
ids are only unique within a (experiment, arm, user, step) group.  Every count
here is a count of distinct non-null event ids inside such a group.

Plan shape: the deduplication shuffles on all five key columns including the
event id, so one very active user (a load-test account, say) is spread over
every reducer; the per-user count that follows is partially aggregated before
its shuffle, so a hot user costs one row per map task there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelab.spec import DEFAULT_SPEC, EVENT_COLUMNS, FunnelSpec

ARM_KEYS = ("experiment_uuid", "experiment_group")
USER_KEYS = ("experiment_uuid", "experiment_group", "user_uuid")


def user_step_counts(events: DataFrame) -> DataFrame:
    """Distinct non-null event ids per (experiment, arm, user, event name).

    Every event name counts, known step or not; NULL keys are values of their
    own; a group whose ids are all NULL counts 0.
    """
    keys = [*USER_KEYS, "event_name"]
    return events.groupBy(*keys).agg(F.count_distinct("event_uuid").alias("n_events"))



def step_ids(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, extra=()) -> DataFrame:
    """(user keys, ``_step``, ``_id``, extra...) per row, with non-step rows as (NULL, NULL).

    Deduplicating these rows leaves one row per distinct step event id and one
    row per user for all rows that are not step events, which still create the
    user's funnel row.
    """
    is_step = F.col("event_name").isin(list(spec.steps))
    return events.select(
        *USER_KEYS,
        F.when(is_step, F.col("event_name")).alias("_step"),
        F.when(is_step, F.col("event_uuid")).alias("_id"),
        *extra,
    )


def step_counts(spec: FunnelSpec = DEFAULT_SPEC) -> list[Column]:
    """Aggregates over ``step_ids`` rows: per step, the number of non-null ids.

    NULL when the group has no row for the step, 0 when its ids are all NULL.
    """
    return [
        F.sum(F.when(F.col("_step") == F.lit(s), F.col("_id").isNotNull().cast("long"))).alias(s)
        for s in spec.steps
    ]


def user_funnel(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (experiment, arm, user) with a nullable count per funnel step.

    A step the user never reached is NULL, not 0.  Rows whose name is not a
    step still create the user's row; they are collapsed to one row per user
    before the shuffle, so unknown or junk names cost almost nothing.
    """
    return step_ids(events, spec).distinct().groupBy(*USER_KEYS).agg(*step_counts(spec))


def metric_pairs(funnel: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, keys=USER_KEYS) -> DataFrame:
    """Every metric applied to every funnel row: (keys, metric_name, x, y).

    Expands each row into one row per metric with an ``inline`` generator, so
    it adds no shuffle.  x and y copy the denominator and numerator counts,
    NULL included.
    """
    structs = F.array(
        *[
            F.struct(
                F.lit(m.name).alias("metric_name"),
                F.col(m.denominator).cast("long").alias("x"),
                F.col(m.numerator).cast("long").alias("y"),
            )
            for m in spec.metrics
        ]
    )
    return funnel.select(*keys, F.inline(structs))


def distinct_experiments(events: DataFrame) -> DataFrame:
    """The experiments present, NULL included, compared exactly as text."""
    return events.select("experiment_uuid").distinct()


def cohort_events(events: DataFrame, experiment: str, arm: str | None = None) -> DataFrame:
    """Rows of one experiment (and optionally one arm), by exact equality.

    On an events table partitioned by experiment the experiment predicate is a
    partition filter, so only that experiment's files are read.
    """
    cond = F.col("experiment_uuid") == F.lit(experiment)
    if arm is not None:
        cond = cond & (F.col("experiment_group") == F.lit(arm))
    return events.where(cond).select(*EVENT_COLUMNS)


def largest_experiment(events: DataFrame) -> str | None:
    """The non-null experiment with the most stored rows (ties: smallest id).

    A single scalar: one aggregate over the experiment column, reduced to one
    row before it reaches the driver.
    """
    row = (
        events.where(F.col("experiment_uuid").isNotNull())
        .groupBy("experiment_uuid")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.min_by("experiment_uuid", F.struct(-F.col("n"), F.col("experiment_uuid"))).alias("e"))
        .first()
    )
    return None if row is None else row["e"]


def arm_conversion(funnel: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """sum(y) / sum(x) per experiment, arm and metric: a ratio of events.

    A user with y but no x still adds to sum_y.  NULL when either sum is NULL
    or sum_x is 0.  It may exceed 1.
    """
    pairs = metric_pairs(funnel, spec)
    return (
        pairs.groupBy(*ARM_KEYS, "metric_name")
        .agg(F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"))
        .select(
            *ARM_KEYS,
            "metric_name",
            "sum_x",
            "sum_y",
            F.try_divide(F.col("sum_y").cast("double"), F.col("sum_x").cast("double")).alias(
                "conversion"
            ),
        )
    )
