"""Checks across the two event feeds: streamed reviews and exported events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.functions.timeparse import format_epoch_millis


def orphaned_reviews(reviews: DataFrame, exported: DataFrame) -> DataFrame:
    """Per day of publishing: streamed reviews, and how many of them have no exported order.

    ``reviews`` are parsed messages, ``exported`` rows of the export files.  A
    review has an order if the same user placed one in the same experiment, at
    any time; NULL matches nothing.  A message delivered again counts once.

    Reviews are counted per day, experiment and user before they meet the
    orders, and orders are reduced to one row per experiment and user, so a very
    busy user brings a few rows to the join.
    """
    once = reviews.where(F.col("event_name") == "review_written").groupBy("message_id", "publish_time", "experiment_uuid", "user_uuid").agg(F.lit(1).alias("one"))
    day = F.to_date(F.substring(format_epoch_millis(F.unix_millis("publish_time")), 1, 10)).alias("day")
    counted = once.groupBy(day, "experiment_uuid", "user_uuid").agg(F.count("*").alias("n"))
    orders = exported.where(F.col("event_name") == "order_placed").select("experiment_uuid", "user_uuid").distinct().withColumn("ordered", F.lit(True))
    daily = counted.join(orders, ["experiment_uuid", "user_uuid"], "left").groupBy("day").agg(
        F.sum("n").alias("reviews"), F.sum(F.when(F.col("ordered"), 0).otherwise(F.col("n"))).alias("orphaned")
    )
    return daily.withColumn("orphaned_share", F.col("orphaned") / F.col("reviews"))
