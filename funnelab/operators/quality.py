"""Data-quality views of the stored events: invalid rows, repeats, cross-arm users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.session import unsorted_writes
from funnelab.spec import DEFAULT_SPEC, EVENT_COLUMNS, FunnelSpec


def event_problem(spec: FunnelSpec = DEFAULT_SPEC):
    """'null_field' if any event column is NULL, else 'unknown_step' for a name
    that is not exactly a funnel step, else NULL (the row passes)."""
    any_null = F.lit(False)
    for c in EVENT_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    return (
        F.when(any_null, F.lit("null_field"))
        .when(~F.col("event_name").isin(list(spec.steps)), F.lit("unknown_step"))
    )


def classify_events(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every row with a ``problem`` column (NULL for rows that pass)."""
    return events.select(*EVENT_COLUMNS, event_problem(spec).alias("problem"))


def failing_event_rows(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows that cannot take part in a funnel, with the reason; repeats kept."""
    return classify_events(events, spec).where(F.col("problem").isNotNull())


def passing_event_rows(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows with every field present and a known step name."""
    return classify_events(events, spec).where(F.col("problem").isNull()).drop("problem")


def write_validated(events: DataFrame, folder: str, spec: FunnelSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """Writes a clean table and a quarantine table below ``folder`` in one pass, and returns both.

    ``passed=true`` holds the rows that can take part in a funnel,
    ``passed=false`` the others, each with its ``problem``.
    """
    sorted_rows = classify_events(events, spec).withColumn("passed", F.col("problem").isNull())
    with unsorted_writes(events.sparkSession, 3):
        sorted_rows.write.partitionBy("passed").parquet(folder)
    written = events.sparkSession.read.schema(sorted_rows.schema).parquet(folder)
    return written.where("passed").drop("problem", "passed"), written.where("not passed").drop("passed")


def duplicate_delivery_summary(events: DataFrame) -> DataFrame:
    """Per experiment: stored rows, distinct rows, repeated rows and distinct ids.

    Rows are first counted per distinct six-column value (a shuffle keyed by
    all six columns, so one big experiment is spread by its event ids); the
    per-experiment totals then come from those partial counts.
    """
    copies = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    summary = copies.groupBy("experiment_uuid").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("event_uuid").alias("distinct_ids"),
    )
    return summary.select(
        "experiment_uuid",
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        "distinct_ids",
    )


def cross_arm_users(events: DataFrame, control: str = "A", treatment: str = "B") -> DataFrame:
    """Users stored under both arms of one experiment, with their row counts per arm."""
    both = events.where(
        F.col("experiment_uuid").isNotNull()
        & F.col("user_uuid").isNotNull()
        & F.col("experiment_group").isin(control, treatment)
    )
    counts = both.groupBy("experiment_uuid", "user_uuid").agg(
        F.count_if(F.col("experiment_group") == F.lit(control)).alias("rows_a"),
        F.count_if(F.col("experiment_group") == F.lit(treatment)).alias("rows_b"),
    )
    return counts.where((F.col("rows_a") > 0) & (F.col("rows_b") > 0))


def sample_ratio_mismatch(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, treatment_share: float = 0.5) -> DataFrame:
    """Per experiment, whether arms hold the expected share of users (randomization check).

    Counts distinct non-null users of the control and treatment arms and runs a
    one-degree-of-freedom chi-square test against ``treatment_share``.  A tiny
    p-value means assignment or logging is broken and conversion comparisons
    of that experiment should not be trusted.
    """
    from funnelab.functions.stats import chi_square_p_value

    arms = events.where(
        F.col("experiment_uuid").isNotNull()
        & F.col("user_uuid").isNotNull()
        & F.col("experiment_group").isin(spec.control, spec.treatment)
    )
    users = arms.groupBy("experiment_uuid", "experiment_group").agg(F.count_distinct("user_uuid").alias("users"))
    paired = users.groupBy("experiment_uuid").agg(
        F.coalesce(F.max(F.when(F.col("experiment_group") == spec.control, F.col("users"))), F.lit(0)).alias("users_a"),
        F.coalesce(F.max(F.when(F.col("experiment_group") == spec.treatment, F.col("users"))), F.lit(0)).alias("users_b"),
    )
    total = (F.col("users_a") + F.col("users_b")).cast("double")
    expected_b = total * F.lit(treatment_share)
    expected_a = total * F.lit(1.0 - treatment_share)
    chi2 = (F.col("users_a") - expected_a) ** 2 / expected_a + (F.col("users_b") - expected_b) ** 2 / expected_b
    tested = paired.select(
        "experiment_uuid", "users_a", "users_b",
        F.try_divide(F.col("users_b").cast("double"), total).alias("share_b"),
        F.when(total > 0, chi2).alias("chi_square"),
    )
    return tested.withColumn("p_value", chi_square_p_value(F.col("chi_square"), 1.0))
