"""Exact sufficient statistics per (experiment, arm, metric) cell.

The report needs, per cell, the mean and sample variance of the linearized
value y - kappa * x, where kappa is itself an aggregate of the control arm.
Instead of joining kappa back onto every user row (a second pass over the
users), each cell keeps exact integer sums of x, y, x^2, x*y and y^2 over the
users that take part.  For any kappa:

    n * sum((v - mean)^2) = Dyy - 2 kappa Dxy + kappa^2 Dxx,
    with Dab = n * sum(a b) - sum(a) sum(b)

so the mean and variance follow from the cell alone.  The D terms are exact
decimals: the variance is exactly 0 when every user has the same counts, as a
direct sample variance would be.

Because the sums are additive, cells also serve the cumulative daily report:
summing each user's per-day changes (weighted +1 and -1) gives every cell's
sums as of every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelab.spec import DEFAULT_SPEC, FunnelSpec

ARM_KEYS = ("experiment_uuid", "experiment_group")
SUM_COLUMNS = ("sum_x", "sum_y", "n_fixed", "n_linear", "sx", "sy", "sxx", "sxy", "syy")

_EXACT = "decimal(38,0)"
_WIDE = "decimal(19,0)"


def participation(x: Column, y: Column, missing: str) -> tuple[Column, Column, Column, Column]:
    """(fixed, linear, x', y') for one user and metric under a missing-step rule.

    ``fixed``: the user takes part with value 0 whatever kappa is (compat rule,
    denominator without numerator).  ``linear``: the user takes part with value
    y' - kappa * x' when kappa is known.  x' and y' are NULL for other users.
    """
    if missing == "compat":
        fixed = x.isNotNull() & y.isNull()
        linear = x.isNotNull() & y.isNotNull()
        return fixed, linear, F.when(linear, x), F.when(linear, y)
    if missing == "zero":
        fixed = F.lit(False)
        linear = x.isNotNull() | y.isNotNull()
        zero = F.lit(0).cast("long")
        return fixed, linear, F.when(linear, F.coalesce(x, zero)), F.when(linear, F.coalesce(y, zero))
    raise ValueError(f"unknown missing rule {missing!r}")


def cell_sum_aggregates(x: Column, y: Column, missing: str, weight: Column | None = None) -> list[Column]:
    """Aggregate expressions producing SUM_COLUMNS for rows carrying x and y.

    ``weight`` (default 1) multiplies every contribution; the cumulative report
    passes +1 / -1 to add a user's new state and remove the old one.
    """
    fixed, linear, xv, yv = participation(x, y, missing)
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    xw = xv.cast(_WIDE)
    yw = yv.cast(_WIDE)
    wd = w.cast(_WIDE)
    return [
        F.sum(x * w).alias("sum_x"),
        F.sum(y * w).alias("sum_y"),
        F.sum(F.when(fixed, w)).alias("n_fixed"),
        F.sum(F.when(linear, w)).alias("n_linear"),
        F.sum(xv * w).alias("sx"),
        F.sum(yv * w).alias("sy"),
        F.sum((xw * xw * wd).cast(_EXACT)).alias("sxx"),
        F.sum((xw * yw * wd).cast(_EXACT)).alias("sxy"),
        F.sum((yw * yw * wd).cast(_EXACT)).alias("syy"),
    ]


def arm_cells(pairs: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, keys=ARM_KEYS) -> DataFrame:
    """Aggregate metric pairs (keys..., metric_name, x, y) into cell sums.

    One row per (keys, metric_name) present.  ``sum_x`` / ``sum_y`` cover every
    row (NULL when no value is non-null); the other sums cover participating
    users only.  Partial aggregation keeps the shuffle to one row per cell per
    map task.
    """
    return pairs.groupBy(*keys, "metric_name").agg(
        *cell_sum_aggregates(F.col("x"), F.col("y"), spec.missing)
    )


def kappa_from_cells(cells: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, by=()) -> DataFrame:
    """Control ratio sum(y) / sum(x) over the control arm, per metric (and ``by``).

    The control arm is selected inside the aggregate rather than by a filter,
    so no predicate on the arm is pushed below the cells into the scan.
    """
    is_control = F.col("experiment_group") == F.lit(spec.control)
    agg = cells.groupBy(*by, "metric_name").agg(
        F.sum(F.when(is_control, F.col("sum_x"))).alias("sum_x"),
        F.sum(F.when(is_control, F.col("sum_y"))).alias("sum_y"),
    )
    return agg.select(
        *by,
        "metric_name",
        "sum_x",
        "sum_y",
        F.try_divide(F.col("sum_y").cast("double"), F.col("sum_x").cast("double")).alias("kappa"),
    )


def attach_kappa(cells: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, by=()) -> DataFrame:
    """Cells with the kappa of their metric (pooled) or of their experiment and metric.

    Kappa is a window aggregate over the cell table itself (a few rows per
    metric), not a join of the table with an aggregate of itself, so the plan
    stays one branch and the events are read once whatever runs below.
    """
    keys = (*by, "experiment_uuid") if spec.kappa_scope == "experiment" else tuple(by)
    group = Window.partitionBy(*keys, "metric_name")
    is_control = F.col("experiment_group") == F.lit(spec.control)
    sum_x = F.sum(F.when(is_control, F.col("sum_x"))).over(group)
    sum_y = F.sum(F.when(is_control, F.col("sum_y"))).over(group)
    kappa = F.try_divide(sum_y.cast("double"), sum_x.cast("double"))
    return cells.select(*cells.columns, kappa.alias("kappa"), sum_x.alias("kappa_x"), sum_y.alias("kappa_y"))


def _all_alike(dxx: Column, dxy: Column, dyy: Column) -> Column:
    """Whether y - kappa * x has the same value for every user, decided in whole numbers.

    With kappa = kappa_y / kappa_x that is so exactly when both products
    agree.  Products too large for a decimal count as different.
    """
    x, y = F.col("kappa_x").cast(_WIDE), F.col("kappa_y").cast(_WIDE)
    same = (F.try_multiply(y, dxx) == F.try_multiply(x, dxy)) & (F.try_multiply(x, dyy) == F.try_multiply(y, dxy))
    return F.coalesce(same, F.lit(False))


def moments_columns() -> list[Column]:
    """n, mean and sample variance of the linearized values, from cell sums with their kappa.

    Participating users whose value needs kappa drop out when kappa is NULL.
    The variance is NULL for a single value, never negative, and exactly 0 if
    all users have the same value.
    """
    k = F.col("kappa")
    known = k.isNotNull()
    n_fixed = F.coalesce(F.col("n_fixed"), F.lit(0).cast("long"))
    n_linear = F.coalesce(F.col("n_linear"), F.lit(0).cast("long"))
    n = n_fixed + F.when(known, n_linear).otherwise(F.lit(0).cast("long"))
    nd = n.cast(_WIDE)
    zero = F.lit(0).cast(_EXACT)
    sx = F.coalesce(F.col("sx").cast(_WIDE), zero)
    sy = F.coalesce(F.col("sy").cast(_WIDE), zero)
    exact = [
        nd * F.coalesce(F.col("sxx"), zero) - sx * sx,
        nd * F.coalesce(F.col("sxy"), zero) - sx * sy,
        nd * F.coalesce(F.col("syy"), zero) - sy * sy,
    ]
    dxx, dxy, dyy = (d.cast("double") for d in exact)
    varies = known & ~_all_alike(*exact)
    spread = F.when(varies, dyy - 2.0 * k * dxy + k * k * dxx).otherwise(F.lit(0.0))
    total = F.when(known, sy.cast("double") - k * sx.cast("double")).otherwise(F.lit(0.0))
    nf = n.cast("double")
    mean = F.when(n > 0, total / nf)
    variance = F.when(n > 1, F.greatest(spread, F.lit(0.0)) / (nf * (nf - 1.0)))
    return [n.alias("n"), mean.alias("mean"), variance.alias("variance")]


def cell_moments(cells: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, by=()) -> DataFrame:
    """Per cell: sum_x, sum_y, kappa and the n / mean / variance of linearized values."""
    with_kappa = attach_kappa(cells, spec, by)
    keys = [c for c in cells.columns if c not in SUM_COLUMNS]
    return with_kappa.select(*keys, "sum_x", "sum_y", "kappa", *moments_columns())


def weighted_changes(frame: DataFrame, spec: FunnelSpec, keys, new: dict, old: dict, had_old: Column) -> DataFrame:
    """Cell-sum changes from users whose counts moved from ``old`` to ``new``.

    ``new`` and ``old`` map each step to the column holding its count.  Each
    user and metric adds its new state with weight +1 and, when ``had_old``,
    removes its old state with weight -1, so summing the result per cell gives
    the change of every additive sum.  Also returns ``cnt_x`` / ``cnt_y``, the
    change in non-null x and y, which tell a NULL sum from a zero one.
    """
    rows = []
    for m in spec.metrics:
        rows.append(F.struct(F.lit(m.name).alias("metric_name"), F.lit(1).alias("w"),
                             F.col(new[m.denominator]).alias("x"), F.col(new[m.numerator]).alias("y")))
        rows.append(F.struct(F.lit(m.name).alias("metric_name"), F.when(had_old, F.lit(-1)).otherwise(F.lit(0)).alias("w"),
                             F.col(old[m.denominator]).alias("x"), F.col(old[m.numerator]).alias("y")))
    weighted = frame.select(*keys, F.inline(F.array(*rows))).where(F.col("w") != 0)
    w = F.col("w").cast("long")
    return weighted.groupBy(*keys, "metric_name").agg(
        *cell_sum_aggregates(F.col("x"), F.col("y"), spec.missing, weight=F.col("w")),
        F.sum(F.when(F.col("x").isNotNull(), w)).alias("cnt_x"),
        F.sum(F.when(F.col("y").isNotNull(), w)).alias("cnt_y"),
    )


ADDITIVE_COLUMNS = (*SUM_COLUMNS, "cnt_x", "cnt_y")


def finish_sums(totals: DataFrame, keys) -> DataFrame:
    """Cell sums from running totals of changes: NULL sums where no value is non-null."""
    return totals.select(
        *keys,
        F.when(F.col("cnt_x") > 0, F.col("sum_x")).alias("sum_x"),
        F.when(F.col("cnt_y") > 0, F.col("sum_y")).alias("sum_y"),
        *[c for c in SUM_COLUMNS if c not in ("sum_x", "sum_y")],
    )
