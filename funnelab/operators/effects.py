"""How large the differences between arms are, and which of them stand up to many tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelab.operators.cells import arm_cells
from funnelab.operators.cumulative import cells_as_of_each_day
from funnelab.operators.funnel import metric_pairs, user_funnel
from funnelab.operators.report import cells_from_events
from funnelab.session import staged
from funnelab.spec import DEFAULT_SPEC, FunnelSpec

#: Half the width of a 95% confidence interval, in standard errors.
Z_95 = 1.959964


def corrected_report(report: DataFrame, level: float = 0.05) -> DataFrame:
    """Adds Benjamini-Hochberg adjusted p-values over the whole report.

    ``q_value`` is the smallest false-discovery rate at which the row would
    still count as a finding; ``significant`` tells whether it is at most
    ``level``.  Rows without a p-value stay, get NULL in both and don't count
    as tests.  The report has one row per experiment and metric, which is why
    a window over all of it is affordable.
    """
    tests = Window.partitionBy(F.col("p_value").isNull())
    ranked = report.select(
        "experiment_uuid", "metric_name", "val_a", "val_b", "p_value",
        F.count("p_value").over(tests).alias("m"),
        F.count("p_value").over(tests.orderBy("p_value").rangeBetween(Window.unboundedPreceding, 0)).alias("k"),
    )
    rate = F.try_divide(F.col("p_value") * F.col("m"), F.col("k"))
    q_value = F.min(rate).over(tests.orderBy("p_value").rangeBetween(0, Window.unboundedFollowing))
    return ranked.withColumn("q_value", q_value).drop("m", "k").withColumn("significant", F.col("q_value") <= level)


SUMS = ("n_linear", "sx", "sy", "sxx", "sxy", "syy")


def _ratio_variance(sums: dict[str, Column]) -> Column:
    """Variance of sum(y) / sum(x) over a cell's users, exactly 0 if all have the same ratio."""
    n, sx, sy, sxx, sxy, syy = (sums[c].cast("double") for c in SUMS)
    x, y = sums["sx"].cast("decimal(19,0)"), sums["sy"].cast("decimal(19,0)")
    alike = (F.try_multiply(y, sums["sxx"]) == F.try_multiply(x, sums["sxy"])) & (
        F.try_multiply(x, sums["syy"]) == F.try_multiply(y, sums["sxy"])
    )
    ratio = sy / sx
    spread = F.when(F.coalesce(alike, F.lit(False)), 0.0).otherwise(F.greatest(syy - 2 * ratio * sxy + ratio * ratio * sxx, F.lit(0.0)))
    return F.when(n > 1, n / (n - 1) * spread / (sx * sx))


def _arm(sums: dict[str, Column]) -> Column:
    """(n, ratio, variance) of one arm's conversion; NULL without denominator events."""
    ratio = sums["sy"].cast("double") / sums["sx"]
    return F.when(sums["sx"] > 0, F.struct(sums["n_linear"].alias("n"), ratio.alias("ratio"), _ratio_variance(sums).alias("variance")))


def intervals_from_cells(cells: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, by: tuple[str, ...] = ()) -> DataFrame:
    """The intervals of ``uplift_intervals`` and the ``variance`` of each change, per experiment, metric and ``by``."""
    measured = cells.where(F.col("experiment_uuid").isNotNull() & (F.col("sx") > 0))
    arm = _arm({c: F.col(c) for c in SUMS})
    paired = measured.groupBy(*by, "experiment_uuid", "metric_name").agg(
        F.max(F.when(F.col("experiment_group") == spec.control, arm)).alias("a"),
        F.max(F.when(F.col("experiment_group") == spec.treatment, arm)).alias("b"),
    )
    change, variance = F.col("b.ratio") - F.col("a.ratio"), F.col("a.variance") + F.col("b.variance")
    margin = Z_95 * F.sqrt(variance)
    return paired.where("a is not null and b is not null").select(
        *by, "experiment_uuid", "metric_name",
        F.col("a.n").alias("n_1"), F.col("b.n").alias("n_2"), F.col("a.ratio").alias("val_a"), F.col("b.ratio").alias("val_b"),
        change.alias("diff"), (change - margin).alias("low"), (change + margin).alias("high"), variance.alias("variance"),
    )


def uplift_intervals(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The change of each conversion from control to treatment, with a 95% confidence interval.

    Users who have either step take part, a missing count being 0.  The
    interval follows from the variance of a ratio of sums; it is NULL if an
    arm has one user.  Experiments without denominator events in both arms
    are left out.
    """
    return intervals_from_cells(cells_from_events(events, spec.replace(missing="zero")), spec).drop("variance")


def sequential_report(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, expected: float = 0.0025, level: float = 0.05, min_users: int = 30) -> DataFrame:
    """When each experiment could have been stopped, although its results were looked at every day.

    An ordinary p-value that is checked daily reports far too many differences.
    This one stays valid however often it is checked: it compares no change
    with changes of variance ``expected``, and the smallest value so far counts.
    A day counts if both arms have ``min_users`` users and the change has a
    variance above 0.  ``decided_on`` is the first day at or below ``level``,
    and ``diff`` the change on that day, or on the last one if undecided.
    """
    daily = intervals_from_cells(cells_as_of_each_day(events, spec.replace(missing="zero")), spec, by=("as_of",))
    daily = daily.where((F.least("n_1", "n_2") >= min_users) & (F.col("variance") > 0))
    v, both = F.col("variance"), F.col("variance") + expected
    daily = daily.withColumn("p", F.sqrt(both / v) * F.exp(-expected * F.col("diff") ** 2 / (2 * v * both)))
    decided = F.when(F.col("p") <= level, F.col("as_of"))
    return daily.groupBy("experiment_uuid", "metric_name").agg(
        F.min(decided).alias("decided_on"), F.coalesce(F.min_by("diff", decided), F.max_by("diff", "as_of")).alias("diff"), F.least(F.min("p"), F.lit(1.0)).alias("p_value")
    )


def fragile_results(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Users whose removal alone changes whether an experiment's difference is significant.

    Every user is tried.  A cell's sums without a user are the sums less the
    user's own, so no report is computed again: each user meets the two cells
    of the experiment and metric once.  A user in both arms leaves both.
    """
    spec = spec.replace(missing="zero")
    pairs = metric_pairs(user_funnel(events, spec), spec).where(F.col("experiment_uuid").isNotNull() & F.col("experiment_group").isin(spec.control, spec.treatment))
    pairs = pairs.where("x is not null or y is not null").withColumns({c: F.coalesce(c, F.lit(0)) for c in "xy"})
    pairs = staged(pairs, "user-metrics")
    arms = {"a": F.col("experiment_group") == spec.control, "b": F.col("experiment_group") == spec.treatment}
    keys = ["experiment_uuid", "metric_name"]
    cells = arm_cells(pairs, spec).groupBy(*keys).agg(*(F.max(F.when(own, F.struct(*SUMS))).alias(x) for x, own in arms.items()))
    users = pairs.where("user_uuid is not null").groupBy(*keys, "user_uuid").agg(*(F.max(F.when(own, F.struct("x", "y"))).alias(f"own_{x}") for x, own in arms.items()))

    def without(arm: str) -> Column:
        x, y = (F.coalesce(F.col(f"own_{arm}.{c}"), F.lit(0)).cast("decimal(19,0)") for c in "xy")
        own = {"n_linear": F.col(f"own_{arm}").isNotNull().cast("long"), "sx": x.cast("long"), "sy": y.cast("long"), "sxx": x * x, "sxy": x * y, "syy": y * y}
        return _arm({c: (F.col(f"{arm}.{c}") - own[c]).cast("decimal(38,0)" if len(c) == 3 else "long") for c in SUMS})

    def significant(a: str, b: str) -> Column:
        margin = Z_95 * F.sqrt(F.col(f"{a}.variance") + F.col(f"{b}.variance"))
        return F.coalesce(F.abs(F.col(f"{b}.ratio") - F.col(f"{a}.ratio")) > margin, F.lit(False))

    measured = cells.select(*keys, "a", "b", *(_arm({c: F.col(f"{x}.{c}") for c in SUMS}).alias(f"all_{x}") for x in "ab")).where("all_a is not null and all_b is not null")
    tried = users.join(measured, keys).select(*keys, "user_uuid", "all_a", "all_b", without("a").alias("less_a"), without("b").alias("less_b"))
    judged = tried.withColumns({"significant": significant("all_a", "all_b"), "still": significant("less_a", "less_b")})
    return judged.where("significant <> still").select(
        *keys, "user_uuid", "significant", (F.col("all_b.ratio") - F.col("all_a.ratio")).alias("diff"), (F.col("less_b.ratio") - F.col("less_a.ratio")).alias("diff_without")
    )
