"""The experiment report: conversion and a Welch test per experiment and metric.

For every experiment and ratio metric the report compares the control arm
with the treatment arm: each arm's conversion (a ratio of event sums), the
number of users with a linearized value, and the two-sided p-value of Welch's
t-test on those values.

Plan: events are read and shuffled once (deduplication, then the per-user
funnel); one aggregation reduces users to exact cell sums; everything after
that works on a table of (experiments x arms x metrics) rows.  Kappa is a
window over those cells, so no per-user join and no second branch is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.functions.stats import student_t_two_sided_p, welch
from funnelab.operators.cells import arm_cells, cell_moments
from funnelab.operators.funnel import metric_pairs, user_funnel
from funnelab.spec import DEFAULT_SPEC, RESULT_COLUMNS, FunnelSpec, step_pair_metrics

_ARM_STATS = ("n", "mean", "variance", "sum_x", "sum_y")


def cells_from_events(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Cell sums per (experiment, arm, metric) straight from stored events."""
    funnel = user_funnel(events, spec)
    return arm_cells(metric_pairs(funnel, spec), spec)


def arm_comparison(moments: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, by=()) -> DataFrame:
    """Control and treatment side by side, one row per (by..., experiment, metric).

    Keeps only non-null experiments where both arms have at least one value.
    Arms are picked by conditional aggregation, not by filters, so no predicate
    is pushed below the shared cell aggregate.
    """
    control = F.col("experiment_group") == F.lit(spec.control)
    treatment = F.col("experiment_group") == F.lit(spec.treatment)
    aggs = []
    for name in _ARM_STATS:
        aggs.append(F.max(F.when(control, F.col(name))).alias(f"{name}_a"))
        aggs.append(F.max(F.when(treatment, F.col(name))).alias(f"{name}_b"))
    aggs.append(F.max(F.col("experiment_uuid").isNotNull().cast("int")).alias("_has_experiment"))
    paired = moments.groupBy(*by, "experiment_uuid", "metric_name").agg(*aggs)
    paired = paired.where(
        (F.col("_has_experiment") == 1) & (F.col("n_a") > 0) & (F.col("n_b") > 0)
    ).drop("_has_experiment")
    t, dof = welch(
        F.col("n_a"), F.col("mean_a"), F.col("variance_a"), F.col("n_b"), F.col("mean_b"), F.col("variance_b")
    )
    return paired.select(
        *by,
        "experiment_uuid",
        "metric_name",
        F.try_divide(F.col("sum_y_a").cast("double"), F.col("sum_x_a").cast("double")).alias("val_a"),
        F.try_divide(F.col("sum_y_b").cast("double"), F.col("sum_x_b").cast("double")).alias("val_b"),
        F.col("n_a").alias("n_1"),
        F.col("n_b").alias("n_2"),
        F.col("mean_a"),
        F.col("mean_b"),
        F.col("variance_a").alias("var_a"),
        F.col("variance_b").alias("var_b"),
        t.alias("t"),
        dof.alias("dof"),
    )


def with_p_value(tests: DataFrame) -> DataFrame:
    """Adds the two-sided Student-t p-value of (t, dof) as the last projection."""
    return tests.withColumn("p_value", student_t_two_sided_p(F.col("t"), F.col("dof")))


def report_from_cells(
    cells: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, by=(), experiment: str | None = None
) -> DataFrame:
    """The published report columns, computed from cell sums.

    ``experiment`` keeps one experiment's rows.  The filter is placed before the
    p-value projection (which Catalyst will not push predicates through).  With
    pooled kappa it stops at the kappa window, which needs every experiment;
    with per-experiment kappa it reaches the scan and prunes partitions.
    """
    moments = cell_moments(cells, spec, by)
    tests = arm_comparison(moments, spec, by)
    if experiment is not None:
        tests = tests.where(F.col("experiment_uuid") == F.lit(experiment))
    return with_p_value(tests).select(*by, *RESULT_COLUMNS)


def experiment_report(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (experiment, metric): val_a, val_b, n_1, n_2, p_value.

    ``spec`` selects arms, metrics, the kappa scope and the missing-step rule.
    Lazy: nothing runs until the caller acts on the result.
    """
    return report_from_cells(cells_from_events(events, spec), spec)


def welch_tests(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Welch's t-test per experiment and metric, with the arms' moments."""
    moments = cell_moments(cells_from_events(events, spec), spec)
    return arm_comparison(moments, spec).select(
        "experiment_uuid", "metric_name", "n_1", "n_2", "mean_a", "mean_b", "var_a", "var_b", "t", "dof"
    )


def single_experiment_report(
    events: DataFrame, experiment: str, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """The report's rows for one experiment, with kappa still taken over all of them.

    Filtering happens after the pooled kappa, so the numbers equal the full
    report's; with ``kappa_scope="experiment"`` only that experiment is read.
    """
    return report_from_cells(cells_from_events(events, spec), spec, experiment=experiment)


def report_for_definitions(events: DataFrame, definitions: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The report for every metric of a (metric_name, denominator_step, numerator_step) table of any size.

    Metrics over the same two steps have the same numbers, so the report is
    made once per pair of steps and then joined with the metrics' names.
    """
    pairs = experiment_report(events, spec.replace(metrics=step_pair_metrics(definitions))).withColumnRenamed("metric_name", "pair")
    names = definitions.select("metric_name", F.concat_ws("/", "denominator_step", "numerator_step").alias("pair"))
    return pairs.join(names, "pair").select(*RESULT_COLUMNS)
