"""A/A calibration: how often the report's test rejects when there is no effect.

Control users of each experiment are split at random into two pseudo-arms, many
times over.  Each split is tested exactly as the report tests arms A and B --
same linearization, same kappa (taken from the real control arm), same Welch
test -- and the rejections at level ``alpha`` are counted.  A calibrated test
rejects about ``alpha`` of the time.

Users are first dealt into buckets by a seeded hash, and a split sends whole
buckets to one side.  Each bucket keeps the exact sums from which means and
variances follow (see ``cells``), so the events are read once and the splits
cost the same however many users there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.functions.stats import student_t_two_sided_p, welch
from funnelab.operators.cells import SUM_COLUMNS, arm_cells, attach_kappa, moments_columns
from funnelab.operators.funnel import ARM_KEYS, metric_pairs, user_funnel
from funnelab.spec import DEFAULT_SPEC, FunnelSpec

TEST_KEYS = ("experiment_uuid", "metric_name")
KAPPA_COLUMNS = ("kappa", "kappa_x", "kappa_y")


def control_buckets(events: DataFrame, spec: FunnelSpec, buckets: int, seed: int) -> DataFrame:
    """Cell sums of the control arm per (experiment, metric, bucket of users), with the metric's kappa."""
    funnel = user_funnel(events.where(F.col("experiment_group") == F.lit(spec.control)), spec)
    bucket = F.pmod(F.xxhash64("experiment_uuid", "user_uuid", F.lit(seed)), F.lit(buckets))
    keys = (*ARM_KEYS, "bucket")
    cells = arm_cells(metric_pairs(funnel.withColumn("bucket", bucket), spec, keys), spec, keys)
    # Kappa is taken over whole experiments, which carry their buckets along as a list of bounded length.
    whole = cells.groupBy(*ARM_KEYS, "metric_name").agg(
        F.sum("sum_x").alias("sum_x"), F.sum("sum_y").alias("sum_y"), F.collect_list(F.struct("bucket", *SUM_COLUMNS)).alias("parts")
    )
    known = attach_kappa(whole, spec).where(F.col("experiment_uuid").isNotNull())
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return known.repartition(tasks).select(*TEST_KEYS, *KAPPA_COLUMNS, F.inline("parts"))


def aa_calibration(
    events: DataFrame,
    spec: FunnelSpec = DEFAULT_SPEC,
    iterations: int = 200,
    alpha: float = 0.05,
    seed: int = 17,
    buckets: int = 256,
) -> DataFrame:
    """Per experiment and metric: splits tested, rejections and the rejection rate.

    More ``buckets`` make splits more alike to splits of single users, at a cost
    in proportion to ``buckets * iterations`` for each experiment and metric.
    """
    half = F.pmod(F.xxhash64("experiment_uuid", "bucket", "iteration", F.lit(seed)), F.lit(2))
    split = control_buckets(events, spec, buckets, seed).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(iterations - 1))).alias("iteration")
    )
    sums = split.groupBy("iteration", *TEST_KEYS, half.alias("half")).agg(
        *[F.sum(c).alias(c) for c in SUM_COLUMNS], *[F.first(c).alias(c) for c in KAPPA_COLUMNS]
    )
    moments = sums.select("iteration", *TEST_KEYS, "half", *moments_columns())
    first = F.col("half") == 0
    second = F.col("half") == 1
    paired = moments.groupBy("iteration", "experiment_uuid", "metric_name").agg(
        *[F.max(F.when(first, F.col(c))).alias(f"{c}_a") for c in ("n", "mean", "variance")],
        *[F.max(F.when(second, F.col(c))).alias(f"{c}_b") for c in ("n", "mean", "variance")],
    )
    t, dof = welch(F.col("n_a"), F.col("mean_a"), F.col("variance_a"), F.col("n_b"), F.col("mean_b"), F.col("variance_b"))
    tests = paired.select("experiment_uuid", "metric_name", t.alias("t"), dof.alias("dof"))
    tested = tests.where(F.col("t").isNotNull() & F.col("dof").isNotNull()).select(
        "experiment_uuid", "metric_name", student_t_two_sided_p(F.col("t"), F.col("dof")).alias("p_value")
    )
    summary = tested.groupBy("experiment_uuid", "metric_name").agg(
        F.count("p_value").alias("splits"),
        F.count_if(F.col("p_value") < F.lit(alpha)).alias("rejections"),
        F.avg("p_value").alias("mean_p_value"),
    )
    return summary.select(
        "experiment_uuid",
        "metric_name",
        "splits",
        "rejections",
        (F.col("rejections") / F.col("splits")).alias("rejection_rate"),
        F.lit(alpha).alias("alpha"),
        "mean_p_value",
    )
