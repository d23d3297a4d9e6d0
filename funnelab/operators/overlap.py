"""Experiments that share users, and whether their arms were assigned independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.spec import DEFAULT_SPEC, FunnelSpec


def experiment_overlap(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per pair of experiments with common users: users by their two arms, and Pearson's chi-square of that table.

    ``n_ab`` counts the users in the control arm of experiment_1 and the
    treatment arm of experiment_2.  A user in both arms of an experiment counts
    in both.  The statistic has one degree of freedom and no continuity
    correction; it is NULL if a row or column of the table is empty.

    Users with the same experiments and arms are counted together before any
    pair is formed.  So pairs grow with the combinations in use, not with the
    users, and someone in every experiment adds one combination.  A combination
    is dealt out by its first member before its pairs are formed.
    """
    arms = events.where(F.col("experiment_uuid").isNotNull() & F.col("user_uuid").isNotNull() & F.col("experiment_group").isin(spec.control, spec.treatment))
    present = [F.max((F.col("experiment_group") == arm).cast("int")).alias(name) for arm, name in ((spec.control, "a"), (spec.treatment, "b"))]
    members = arms.groupBy("user_uuid", "experiment_uuid").agg(*present)
    combinations = members.groupBy("user_uuid").agg(F.sort_array(F.collect_list(F.struct("experiment_uuid", "a", "b"))).alias("joined"))
    users = combinations.where(F.size("joined") > 1).groupBy("joined").agg(F.count("*").alias("n"))
    firsts = users.select("n", "joined", F.posexplode("joined").alias("place", "one")).where(F.col("place") < F.size("joined") - 1)
    rests = firsts.select("n", "one", F.expr("slice(joined, place + 2, size(joined))").alias("others")).repartition("one", "others")
    pairs = rests.select("n", "one", F.explode("others").alias("two"))
    counts = [F.sum(F.col("n") * F.col(f"one.{x}") * F.col(f"two.{y}")).alias(f"n_{x}{y}") for x in "ab" for y in "ab"]
    table = pairs.groupBy(F.col("one.experiment_uuid").alias("experiment_1"), F.col("two.experiment_uuid").alias("experiment_2")).agg(*counts)
    n_aa, n_ab, n_ba, n_bb = (F.col(f"n_{x}").cast("double") for x in ("aa", "ab", "ba", "bb"))
    margins = (n_aa + n_ab) * (n_ba + n_bb) * (n_aa + n_ba) * (n_ab + n_bb)
    return table.withColumn("chi_square", F.try_divide((n_aa + n_ab + n_ba + n_bb) * (n_aa * n_bb - n_ab * n_ba) ** 2, margins))
