"""Exact medians of groups of any size, without holding or sorting a group in one task.

Equal values are counted first.  Counts per range of values then tell which
range holds the middle of each group, and only values in that range are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelab.session import staged

#: Whole numbers to a range, as a power of two: for microseconds about 17 seconds.
RANGE_BITS = 24


def exact_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, median) of the whole numbers in ``value`` per group: the mean of the middle two if their number is even.

    NULL values are left out; a group with no other values has no row.  NULL keys are values of their own.
    """
    counts = staged(values.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count("*").alias("_n")), "value-counts")
    ranges = F.shiftright("_value", RANGE_BITS).alias("_range")
    by_range = counts.groupBy(*keys, ranges).agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    placed = by_range.withColumn("_total", F.sum("_n").over(group)).withColumn("_before", F.coalesce(F.sum("_n").over(upto), F.lit(0)))
    # The middle values are number (total + 1) div 2 and total div 2 + 1, counted from 1.
    low, high = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")
    middle = placed.where((low <= F.col("_before") + F.col("_n")) & (high > F.col("_before")))
    middle = middle.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)), F.col("_range").alias("_at"), "_total", "_before")
    same = F.shiftright("_value", RANGE_BITS) == F.col("_at")
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"_k{i}"))
    near = counts.join(middle, same)
    within = Window.partitionBy(*keys, "_at").orderBy("_value")
    ranked = near.withColumn("_last", F.col("_before") + F.sum("_n").over(within))
    first = F.col("_last") - F.col("_n")
    sums = [F.max(F.when((rank > first) & (rank <= F.col("_last")), F.col("_value"))) for rank in (low, high)]
    return ranked.groupBy(*keys).agg(((sums[0] + sums[1]) / 2).alias("median"))
