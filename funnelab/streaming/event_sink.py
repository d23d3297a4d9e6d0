"""Writing review messages straight into the events table, each message once.

Brokers deliver a message more than once, and Spark runs a micro-batch again if
it failed before it was done.  Redeliveries are recognized by Spark's state,
which keeps the ids of all messages on disk.  A batch that runs again first
looks in the table for what its earlier attempt left there: stored rows carry
the ``message_id`` that they came from.  Only such batches have to read the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelab.session import state_on_disk
from funnelab.sources import landed_json
from funnelab.sources.tables import MESSAGE_COLUMN, add_message_column, append_events, create_events_table, recover_partitions

BATCH_FOLDER = "batch"


def _read_batch(spark: SparkSession, folder: str) -> DataFrame | None:
    """What an earlier attempt wrote to ``folder``, or None if there was none."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def store_batch(batch: DataFrame, batch_id: int, events_table: str, log_dir: str) -> None:
    """Add one micro-batch of messages, no two with the same id, to the events table.

    The parsed batch is first written to its own folder below ``log_dir``, where
    invalid messages stay (``read_quarantine``).  If that folder is there already,
    the batch ran before: the table's partitions are looked up anew, and only
    messages that it doesn't hold yet are added.
    """
    spark, folder = batch.sparkSession, f"{log_dir}/{BATCH_FOLDER}={batch_id}"
    again = _read_batch(spark, folder) is not None
    parsed = landed_json.classify_json_lines(batch, "data", keep=(MESSAGE_COLUMN, "publish_time"))
    parsed.write.mode("overwrite").parquet(folder)
    events = landed_json.events_from_classified(spark.read.schema(parsed.schema).parquet(folder), keep=(MESSAGE_COLUMN,))
    if again:
        recover_partitions(spark, events_table)
        stored = spark.table(events_table).where(F.col(MESSAGE_COLUMN).isNotNull()).select(MESSAGE_COLUMN)
        events = events.join(stored, MESSAGE_COLUMN, "left_anti")
    append_events(spark, events, events_table)


def start_event_sink(messages: DataFrame, events_table: str, log_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start adding a stream of messages (message_id, publish_time, data) to the events table.

    A message without an id is known by its time and content instead.  Sessions
    that have read the table before see new rows after ``REFRESH TABLE``.
    """
    create_events_table(messages.sparkSession, events_table)
    add_message_column(messages.sparkSession, events_table)
    named = F.coalesce(MESSAGE_COLUMN, F.sha2(F.concat_ws("|", F.unix_micros("publish_time"), "data"), 256))
    first = messages.withColumn(MESSAGE_COLUMN, named).dropDuplicates([MESSAGE_COLUMN])
    writer = first.writeStream.foreachBatch(lambda batch, number: store_batch(batch, number, events_table, log_dir))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(messages.sparkSession):
        return writer.start()


def read_quarantine(spark: SparkSession, log_dir: str) -> DataFrame:
    """The messages whose payload is not a valid JSON object."""
    return spark.read.parquet(log_dir).where(~F.col("valid")).select(MESSAGE_COLUMN, "publish_time", "data")
