"""Consume raw review messages and land payloads as text, one folder per window.

The landing is stateless: each message's payload becomes one text line in the
folder of the 5-minute window (of broker time) it was published in.  Nothing
is parsed, deduplicated or dropped as late -- a message published days ago
lands in its own old window folder.  A payload that holds line ends still takes
one line, and comes back whole.  The file sink's commit log together with
the checkpoint make a restart neither lose nor repeat a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelab.functions.payload import is_json_object, line_of_payload, parse_payload, payload_of_line
from funnelab.functions.timeparse import format_epoch_millis, parse_event_time
from funnelab.sources.tables import FILE_FORMATS
from funnelab.spec import EVENT_COLUMNS

MESSAGE_SCHEMA = "message_id STRING, publish_time TIMESTAMP, data STRING"
KAFKA_COLUMNS = {
    "message_id": "concat_ws('-', topic, partition, offset)",
    "publish_time": "timestamp",
    "data": "CAST(value AS STRING)",
}
WINDOW_FOLDER = "window_start"
TASKS_TOGETHER, BYTES_A_TASK = 16, 128 << 20


def message_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet", options: dict | None = None,
                   columns: dict[str, str] | None = None) -> DataFrame:
    """A stream of raw messages (message_id, publish_time, data) from a source.

    Files hold these columns themselves; ``options`` may cap files per trigger
    or filter names.  Other sources have columns of their own: ``columns``
    gives an SQL expression for each of the three, by default those for Kafka.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt in FILE_FORMATS:
        return reader.schema(MESSAGE_SCHEMA).load(path)
    messages = reader.load(path) if path else reader.load()
    return messages.selectExpr(*(f"{sql} AS {name}" for name, sql in (columns or KAFKA_COLUMNS).items()))


def window_start_seconds(ts: Column, window_seconds: int) -> Column:
    """Epoch seconds of the tumbling window holding ``ts`` (floored, UTC)."""
    micros = F.unix_micros(ts)
    size = F.lit(window_seconds * 1_000_000)
    return (F.floor(micros / size) * F.lit(window_seconds)).cast("long")


def landing_rows(messages: DataFrame, window_seconds: int = 300, time_col: str = "publish_time") -> DataFrame:
    """(window folder name, payload line) for each message; stateless."""
    start = window_start_seconds(F.col(time_col), window_seconds)
    return messages.select(
        format_epoch_millis(start * 1000).alias(WINDOW_FOLDER),
        line_of_payload(F.col("data")).alias("value"),
    )


def land_messages(messages: DataFrame, out_dir: str, checkpoint: str, window_seconds: int = 300,
                  time_col: str = "publish_time", available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start the landing: text files under ``out_dir/window_start=<UTC start>/``."""
    writer = (
        landing_rows(messages, window_seconds, time_col)
        .writeStream.format("text")
        .partitionBy(WINDOW_FOLDER)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_dir)


def _in_fewer_tasks(files: DataFrame) -> DataFrame:
    """The same rows of many small files, read by fewer tasks.

    Spark reads a few dozen files in a task at most, however small they are, and
    starting the task then costs more than reading them.  Up to 16 such tasks
    become one, but no more than files of 128 MB a task allow, and there stays a
    task for every core.
    """
    size = files._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    tasks = max(files.rdd.getNumPartitions() // TASKS_TOGETHER, size // BYTES_A_TASK + 1)
    return files.coalesce(max(tasks, files.sparkSession.sparkContext.defaultParallelism))


def read_landing(spark: SparkSession, out_dir: str) -> DataFrame:
    """Landed lines with their window: (window_start TIMESTAMP, line STRING).

    The window folder is declared as text and converted explicitly, so the
    result does not depend on partition type inference or the session zone.
    Lines end at LF only, as the text sink writes them.
    """
    landed = _in_fewer_tasks(spark.read.schema(f"value STRING, {WINDOW_FOLDER} STRING").text(out_dir, lineSep="\n"))
    return landed.select(parse_event_time(F.col(WINDOW_FOLDER)).alias("window_start"), payload_of_line(F.col("value")).alias("line"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed events with broker metadata, for messages with a valid JSON object.

    Works on a batch or a streaming DataFrame; stateless.
    """
    parsed = messages.select("message_id", "publish_time", F.col("data"), parse_payload(F.col("data")).alias("_p"))
    ok = parsed.where(is_json_object(F.col("data"), F.col("_p")))
    fields = [F.col("_p").getField(c).alias(c) for c in EVENT_COLUMNS]
    return ok.select("message_id", "publish_time", *fields).withColumn(
        "event_ts", parse_event_time(F.col("event_ts"))
    )


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not a valid JSON object, unchanged."""
    return messages.where(~is_json_object(F.col("data"))).select("message_id", "publish_time", "data")


PARSED_BATCH = "batch"


def start_message_parsing(messages: DataFrame, events_dir: str, quarantine_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """One checkpointed query: parsed events and quarantined messages per micro-batch.

    The source is read once per micro-batch; both outputs go to folders
    ``batch=<id>`` that a replayed batch rewrites, so a restart neither loses
    nor repeats rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            parse_messages(batch).write.mode("overwrite").parquet(f"{events_dir}/{PARSED_BATCH}={batch_id}")
            bad_messages(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/{PARSED_BATCH}={batch_id}")
        finally:
            batch.unpersist()

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_parsed(spark: SparkSession, folder: str, columns) -> DataFrame:
    """Rows written by ``start_message_parsing`` (events or quarantine), batch folders dropped."""
    return spark.read.parquet(folder).select(*columns)
