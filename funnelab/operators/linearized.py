"""Per-user views of the linearization: kappa, linearized values, eligible users.

The report itself never materializes these (it works from cell sums); they
exist for inspection and export.  Kappa reaches user rows as a scalar
subquery (a map with one entry per metric), never through a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelab.functions.stats import linearize
from funnelab.operators.cells import arm_cells, cell_moments, kappa_from_cells
from funnelab.operators.funnel import USER_KEYS, metric_pairs
from funnelab.spec import DEFAULT_SPEC, FunnelSpec


def control_kappa(funnel: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Pooled control ratio per metric: (metric_name, sum_x, sum_y, kappa).

    Sums run over the control arm of every experiment, the NULL experiment
    included, so adding control events anywhere can move every kappa.
    """
    pairs = metric_pairs(funnel, spec)
    cells = pairs.groupBy("experiment_group", "metric_name").agg(
        F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y")
    )
    return kappa_from_cells(cells, spec)


def control_kappa_table(funnel: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """``control_kappa`` with a row for every metric of the spec, also without events."""
    names = funnel.sparkSession.createDataFrame([(m.name,) for m in spec.metrics], "metric_name string")
    kappa = control_kappa(funnel, spec)
    return names.join(kappa, "metric_name", "left").select("metric_name", "sum_x", "sum_y", "kappa")


def kappa_lookup(kappa: DataFrame) -> Column:
    """A scalar subquery: map from metric name to kappa, evaluated once per query.

    The kappa table has one row per metric, so the map is as small as the
    metric list.  Using it as a scalar avoids any join with user rows.
    """
    entries = F.collect_list(F.struct(F.col("metric_name"), F.col("kappa")))
    return kappa.agg(F.map_from_entries(entries)).scalar()


def linearized_user_funnel(funnel: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The user funnel plus one ``<metric>_lin`` column per metric (pooled kappa)."""
    lookup = kappa_lookup(control_kappa(funnel, spec))
    return funnel.select(
        *funnel.columns,
        *[
            linearize(
                F.col(m.denominator), F.col(m.numerator), F.element_at(lookup, F.lit(m.name)), spec.missing
            ).alias(f"{m.name}_lin")
            for m in spec.metrics
        ],
    )


def eligible_user_values(funnel: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Long form of the linearized values: one row per user and metric with a value."""
    lookup = kappa_lookup(control_kappa(funnel, spec))
    pairs = metric_pairs(funnel, spec)
    value = linearize(F.col("x"), F.col("y"), F.element_at(lookup, F.col("metric_name")), spec.missing)
    return pairs.select(*USER_KEYS, "metric_name", value.alias("value")).where(F.col("value").isNotNull())


def arm_moments(funnel: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Count, mean and sample variance of linearized values per experiment, arm, metric."""
    cells = arm_cells(metric_pairs(funnel, spec), spec)
    moments = cell_moments(cells, spec)
    return moments.where(F.col("n") > 0).select(
        "experiment_uuid", "experiment_group", "metric_name", "n", "mean", "variance"
    )
