"""Welch's t-test and Student-t tails as column expressions.

The statistics are computed from exact integer sums per group (see
``funnelab.operators.cells``) and finished on small tables, so these
functions only ever run on one row per (experiment, arm, metric).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    value = F.call_function(
        "reflect",
        F.lit(_BETA),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    )
    return value.cast("double")


def student_t_two_sided_p(t: Column | str, dof: Column | str) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` (real) degrees of freedom.

    Uses the regularized incomplete beta function of the commons-math library
    shipped with Spark: the tail is I(dof / (dof + t^2); dof / 2, 1 / 2), or one
    minus I(t^2 / (dof + t^2); 1 / 2, dof / 2) for |t| < 1, where that form is
    the accurate one.  NULL (never an error) when t or dof is NULL or not finite.

    ``reflect`` is non-deterministic to Catalyst and cannot sit inside an
    aggregate; apply this in a projection after the last aggregation.
    """
    t = F.col(t) if isinstance(t, str) else t
    dof = F.col(dof) if isinstance(dof, str) else dof
    t2 = t * t
    ok = (
        t.isNotNull()
        & dof.isNotNull()
        & (dof > 0)
        & ~F.isnan(t)
        & ~F.isnan(dof)
        & (F.abs(t) < F.lit(float("inf")))
        & (dof < F.lit(float("inf")))
    )
    upper = _regularized_beta(dof / (dof + t2), dof / 2.0, F.lit(0.5))
    lower = F.lit(1.0) - _regularized_beta(t2 / (dof + t2), F.lit(0.5), dof / 2.0)
    p = F.when(F.abs(t) < 1.0, lower).otherwise(upper)
    return F.when(ok, F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def welch(
    n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column
) -> tuple[Column, Column]:
    """Welch's t and Welch-Satterthwaite degrees of freedom (not rounded).

    t = (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b), so t is negative
    when b's mean is higher.  Both are NULL when either variance is NULL (an arm
    with one value) or both variances are 0.
    """
    a = var_a / n_a
    b = var_b / n_b
    ok = var_a.isNotNull() & var_b.isNotNull() & (n_a > 1) & (n_b > 1) & ((a + b) > 0)
    # try_divide: squares of tiny variances can underflow to 0 (NULL dof, no error).
    t = F.when(ok, F.try_divide(mean_a - mean_b, F.sqrt(a + b)))
    dof = F.when(ok, F.try_divide((a + b) * (a + b), a * a / (n_a - 1) + b * b / (n_b - 1)))
    return t, dof


def linearize(x: Column, y: Column, kappa: Column, missing: str = "compat") -> Column:
    """One value per user for the ratio metric y / x, given the control ratio kappa.

    ``compat``: NULL if x is NULL; 0 if y is NULL; otherwise y - kappa * x.
    ``zero``: NULL if both are NULL; otherwise y - kappa * x with a NULL count as 0.
    Either way the result is NULL where kappa is NULL and the formula needs it.
    """
    xd = x.cast("double")
    yd = y.cast("double")
    if missing == "compat":
        return F.when(x.isNull(), F.lit(None).cast("double")).when(
            y.isNull(), F.lit(0.0)
        ).otherwise(yd - kappa * xd)
    if missing == "zero":
        return F.when(x.isNull() & y.isNull(), F.lit(None).cast("double")).otherwise(
            F.coalesce(yd, F.lit(0.0)) - kappa * F.coalesce(xd, F.lit(0.0))
        )
    raise ValueError(f"unknown missing rule {missing!r}")


def chi_square_p_value(statistic: Column | str, dof: float) -> Column:
    """Upper tail P(X >= statistic) of a chi-square with ``dof`` degrees of freedom.

    The regularized upper incomplete gamma Q(dof / 2, statistic / 2) from the
    commons-math library shipped with Spark; NULL for a NULL or negative
    statistic.  Like the Student-t tail, apply it after the last aggregation.
    """
    x = F.col(statistic) if isinstance(statistic, str) else statistic
    q = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        F.lit(float(dof) / 2.0),
        (x / 2.0).cast("double"),
    ).cast("double")
    return F.when(x.isNotNull() & (x >= 0) & ~F.isnan(x), F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0)))
