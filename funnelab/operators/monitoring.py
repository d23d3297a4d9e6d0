"""Funnel monitoring: step totals, daily conversion and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelab.operators.funnel import ARM_KEYS
from funnelab.spec import DEFAULT_SPEC, FunnelSpec

# log2 of the register count of the HLL sketches.  At 16 the relative
# standard error is about 0.4%, so a 5% tolerance is over ten standard
# errors; small groups stay in the sketch's exact-list mode (no registers),
# where collisions of its 26-bit coupons are negligible.
SKETCH_LG_K = 16


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def funnel_step_totals(funnel: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per experiment, arm and step: users reaching the step and their distinct events."""
    steps = F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("n")) for s in spec.steps])
    long = funnel.select(*ARM_KEYS, F.inline(steps))
    totals = long.groupBy(*ARM_KEYS, "step").agg(F.count("n").alias("users"), F.sum("n").alias("events"))
    return totals.select(*ARM_KEYS, "step", "users", F.when(F.col("users") > 0, F.col("events")).alias("events"))


def daily_arm_conversion(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per UTC day, experiment, arm and metric: distinct (user, event) pairs of each step.

    Rows without event time, experiment or arm are ignored.  Rows that are not
    step events still make their day and arm appear, with zero counts.
    """
    usable = events.where(
        F.col("event_ts").isNotNull() & F.col("experiment_uuid").isNotNull() & F.col("experiment_group").isNotNull()
    )
    counted = F.col("event_name").isin(list(spec.steps)) & F.col("event_uuid").isNotNull()
    pairs = usable.select(
        utc_day(F.col("event_ts")).alias("day"),
        *ARM_KEYS,
        F.when(counted, F.col("event_name")).alias("_step"),
        F.when(counted, F.col("user_uuid")).alias("_user"),
        F.when(counted, F.col("event_uuid")).alias("_id"),
    ).distinct()
    per_day = pairs.groupBy("day", *ARM_KEYS).agg(
        *[F.count_if(F.col("_step") == F.lit(s)).alias(s) for s in spec.steps]
    )
    metrics = F.array(
        *[
            F.struct(F.lit(m.name).alias("metric_name"), F.col(m.denominator).alias("den"), F.col(m.numerator).alias("num"))
            for m in spec.metrics
        ]
    )
    return per_day.select("day", *ARM_KEYS, F.inline(metrics)).select(
        "day",
        *ARM_KEYS,
        "metric_name",
        "den",
        "num",
        F.try_divide(F.col("num").cast("double"), F.col("den").cast("double")).alias("conversion"),
    )


def _estimate(column: str, lg_k: int) -> Column:
    # Mergeable sketches: partial aggregation ships one sketch per group and task.
    # Values are hashed first, as a sketch passes over empty strings.
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_arm_user_counts(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct non-null users per experiment and arm (HLL sketch)."""
    return events.groupBy(*ARM_KEYS).agg(_estimate("user_uuid", lg_k).alias("approx_users"))


def approx_step_event_counts(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct non-null event ids per experiment, arm and event name (HLL sketch)."""
    return events.groupBy(*ARM_KEYS, "event_name").agg(_estimate("event_uuid", lg_k).alias("approx_events"))
