"""Conversions that stay current between two refreshes, from exported events and the live feed.

An arm's conversion is a ratio of event counts, and counts of different events
add up.  So the history is counted once, and each micro-batch only counts the
events that it is the first to bring; its counts go to a folder of their own,
which a repeated batch writes again.  Adding up these few rows gives the result
for both feeds together.  The work per batch follows the batch, not the history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelab.operators.funnel import ARM_KEYS, USER_KEYS, step_ids
from funnelab.session import state_on_disk
from funnelab.sources import landed_json
from funnelab.sources.tables import publish_table
from funnelab.spec import DEFAULT_SPEC, EVENT_COLUMNS, FunnelSpec

CONVERSION_SCHEMA = "experiment_uuid STRING, experiment_group STRING, metric_name STRING, sum_x BIGINT, sum_y BIGINT, conversion DOUBLE"
COUNTS = "experiment_uuid STRING, experiment_group STRING, _step STRING, n BIGINT"
IDS = (*USER_KEYS, "_step", "_id")


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(", ".join(f"{c} STRING" for c in (*USER_KEYS, "_id", "_step"))).parquet(f"{folder}/history")


def _counted(ids: DataFrame) -> DataFrame:
    """Events per arm and step; a NULL step stands for rows that only show that the arm is there."""
    return ids.groupBy(*ARM_KEYS, "_step").agg(F.count("_id").alias("n"))


def conversion_from_counts(counts: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """(experiment, arm, metric, sum_x, sum_y, conversion) from event counts per arm and step."""
    arms = counts.groupBy(*ARM_KEYS).agg(*(F.sum(F.when(F.col("_step") == s, F.col("n"))).alias(s) for s in spec.steps))
    metrics = F.inline(F.array(*(F.struct(F.lit(m.name).alias("metric_name"), F.col(m.denominator).alias("sum_x"), F.col(m.numerator).alias("sum_y")) for m in spec.metrics)))
    return arms.select(*ARM_KEYS, metrics).withColumn("conversion", F.try_divide(F.col("sum_y").cast("double"), F.col("sum_x").cast("double")))


def _live_ids(messages: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Each event of a stream once, as in ``step_ids``; ``bad`` holds payloads that are not valid."""
    parsed = landed_json.classify_json_lines(messages, "data")
    fields = (F.when(F.col("valid"), F.col("_p").getField(c)).alias(c) for c in EVENT_COLUMNS)
    events = parsed.select(*fields, F.when(~F.col("valid"), F.coalesce("data", F.lit(""))).alias("bad"))
    return step_ids(events, spec, extra=["bad"]).dropDuplicates([*IDS, "bad"])


def _counted_before(spark: SparkSession, folder: str) -> bool:
    try:
        return not spark.read.parquet(f"{folder}/counts/batch=-1").isEmpty()
    except AnalysisException:
        return False


def start_live_conversion(
    history: DataFrame, messages: DataFrame, folder: str, checkpoint: str, results_table: str,
    results_location: str | None = None, spec: FunnelSpec = DEFAULT_SPEC, available_now: bool = True,
) -> StreamingQuery:
    """Keep ``results_table`` equal to the conversions over ``history`` and all messages so far.

    ``folder`` holds the counts, the ids of the history's events, and payloads
    that are not valid (``quarantine``).  A restart with the same folder and
    checkpoint goes on where the last run ended; for a new history take new ones.
    """
    if not _counted_before(messages.sparkSession, folder):
        step_ids(history, spec).distinct().write.mode("overwrite").partitionBy("_step").parquet(f"{folder}/history")
        _counted(_history(messages.sparkSession, folder)).write.mode("overwrite").parquet(f"{folder}/counts/batch=-1")

    def publish(spark: SparkSession) -> None:
        counts = spark.read.schema(f"{COUNTS}, batch BIGINT").parquet(f"{folder}/counts")
        publish_table(spark, conversion_from_counts(counts, spec), results_table, CONVERSION_SCHEMA, results_location)

    def handle(batch: DataFrame, number: int) -> None:
        spark, own = batch.sparkSession, f"{folder}/batches/batch={number}"
        batch.write.mode("overwrite").parquet(own)
        rows = spark.read.schema(batch.schema).parquet(own)
        rows.where("bad is not null").select("bad").write.mode("overwrite").parquet(f"{folder}/quarantine/batch={number}")
        ids = rows.where("bad is null")
        # The feed brings few kinds of steps, so only their part of the history is read.
        steps = [r["_step"] for r in ids.select("_step").distinct().collect()]
        same_step = F.coalesce("_step", F.lit("")).isin([s or "" for s in steps])
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in IDS]
        fresh = ids.alias("new").join(_history(spark, folder).where(same_step).alias("old"), same, "left_anti")
        _counted(fresh).write.mode("overwrite").parquet(f"{folder}/counts/batch={number}")
        publish(spark)

    publish(messages.sparkSession)
    writer = _live_ids(messages, spec).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(messages.sparkSession):
        return writer.start()
