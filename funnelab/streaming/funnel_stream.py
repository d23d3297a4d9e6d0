"""Live user funnels and a live experiment report from a stream of events.

The stream keeps, in Spark's state store, every (experiment, arm, user,
step, event id) it has seen, so a redelivery in a later micro-batch never
raises a count, and per-user step counts updated in place.  No watermark is
set: late events are counted whatever their event time.  The state is kept on
disk, as it grows with the events.  Deduplication state is keyed by the event
id too, so one very active user is spread over every partition.  The live
report keeps a 16-byte digest of these five values in their place.

Each micro-batch's changed funnel rows are written to ``changes/batch=<id>``;
rewriting a batch's folder on replay keeps the log exact after a restart.
Every ``compact_every`` batches the latest row per user is written as
``snapshots/snapshot=<id>``, so reading the current funnel costs one snapshot
plus at most ``compact_every`` batches of changes, however long the stream
has run.

The live report costs what a micro-batch changes, not what the stream has seen.
Its state also tells each changed user's counts before the batch, so the change
of every cell sum (see ``operators.cells``) follows from the changed users.  The
sums so far are written to ``cells/batch=<id>``, one row per experiment, arm and
metric, and the next batch starts from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelab.functions.digest import row_digest
from funnelab.operators.cells import ADDITIVE_COLUMNS, finish_sums, weighted_changes
from funnelab.operators.funnel import ARM_KEYS, USER_KEYS, step_counts, step_ids
from funnelab.operators.report import report_from_cells
from funnelab.session import state_on_disk
from funnelab.sources.tables import FILE_FORMATS, publish_results
from funnelab.spec import DEFAULT_SPEC, EVENT_COLUMNS, EVENT_DDL, EVENT_SCHEMA, FunnelSpec
from funnelab.streaming.landing import message_stream, parse_messages

BATCH_COLUMN = "batch"
SNAPSHOT_COLUMN = "snapshot"
COMPACT_EVERY = 20
ROWS_TOGETHER = 1 << 18
CELL_KEYS = (*ARM_KEYS, "metric_name")


def event_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet", options: dict | None = None,
                 columns: dict[str, str] | None = None) -> DataFrame:
    """A stream of events (the six event columns) from any source.

    Files hold these columns themselves.  Other sources have a schema of their
    own: ``columns`` gives an SQL expression for each event column.  Without it
    the source is taken for a message broker whose payloads are JSON events.
    """
    if fmt in FILE_FORMATS:
        return spark.readStream.format(fmt).options(**(options or {})).schema(EVENT_DDL).load(path)
    if columns is None:
        return parse_messages(message_stream(spark, path, fmt, options)).select(*EVENT_COLUMNS)
    reader = spark.readStream.format(fmt).options(**(options or {}))
    rows = reader.load(path) if path else reader.load()
    return rows.selectExpr(*(f"CAST({columns[f.name]} AS {f.dataType.simpleString()}) AS {f.name}" for f in EVENT_SCHEMA.fields))


def funnel_updates(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Streaming per-user step counts; run in ``update`` output mode.

    Deduplication state is keyed by the five columns including the event id,
    so it spreads evenly; the count per user is partially aggregated first.
    """
    ids = step_ids(events, spec).dropDuplicates([*USER_KEYS, "_step", "_id"])
    return ids.groupBy(*USER_KEYS).agg(*step_counts(spec))


def _adder(steps: tuple[str, ...]):
    """A function for ``mapInArrow``: one row per user of a task with the sum of each step's counts, NULL where all are.

    It is made here, not at the top of the module, so that workers don't need this package.
    """

    def summed(parts: list[pa.Table], schema: pa.Schema) -> pa.Table:
        sums = pa.concat_tables(parts).group_by(list(USER_KEYS)).aggregate([(s, "sum") for s in steps])
        return pa.table([sums[c] for c in (*USER_KEYS, *(f"{s}_sum" for s in steps))], schema=schema)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows, limit = [], 0, ROWS_TOGETHER
        for batch in batches:
            parts.append(pa.Table.from_batches([batch]))
            rows += batch.num_rows
            if rows > limit:
                parts = [summed(parts, batch.schema)]
                rows = parts[0].num_rows
                limit = max(ROWS_TOGETHER, 2 * rows)
        if parts:
            yield from summed(parts, parts[0].schema).to_batches()

    return add_up


def funnel_changes(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """``funnel_updates`` that also tell each user's counts before the micro-batch (``before_<step>``).

    Spark's state holds a user's total and the part that the newest batch added.
    That part is known if the batch brings a single row per user, so new events
    are added up first, in two steps to spread a very active user over all tasks.
    ``added_at`` is the batch's time, which is the same if the batch runs again.

    Redeliveries are told by a digest of user, step and event id.  It is all that
    the state keeps of an event, and the id itself is not shuffled.
    """
    steps = tuple(spec.steps)
    one = F.col("_id").isNotNull().cast("long")
    ids = step_ids(events, spec).select(
        *USER_KEYS,
        *[F.when(F.col("_step") == F.lit(s), one).alias(s) for s in steps],
        row_digest(*[F.col(c) for c in (*USER_KEYS, "_step", "_id")]).alias("_event"),
    )
    rows = ids.dropDuplicates(["_event"]).drop("_event")

    add_up = _adder(steps)
    per_task = rows.mapInArrow(add_up, rows.schema)
    per_user = per_task.repartition(*USER_KEYS).mapInArrow(add_up, rows.schema).withColumn("added_at", F.current_timestamp())
    totals = per_user.groupBy(*USER_KEYS).agg(
        *[F.sum(s).alias(s) for s in steps],
        *[F.count(s).alias(f"batches_{s}") for s in steps],
        F.count(F.lit(1)).alias("batches"),
        F.max_by(F.struct(*steps), "added_at").alias("added"),
        F.max("added_at").alias("added_at"),
    )

    def before(step: str):
        added = F.col("added").getField(step)
        first = added.isNotNull() & (F.col(f"batches_{step}") == 1)
        return F.when(~first, F.col(step) - F.coalesce(added, F.lit(0))).alias(f"before_{step}")

    return totals.select(*USER_KEYS, *steps, *[before(s) for s in steps], (F.col("batches") > 1).alias("seen_before"), "added_at")


def _funnel_schema(spec: FunnelSpec) -> str:
    return ", ".join([f"{k} STRING" for k in USER_KEYS] + [f"{s} BIGINT" for s in spec.steps])


def _latest_snapshot(spark: SparkSession, root: str, spec: FunnelSpec, before: int | None):
    """(id, rows) of the newest snapshot older than ``before`` (any if None), or (None, None)."""
    try:
        snaps = spark.read.schema(f"{_funnel_schema(spec)}, {SNAPSHOT_COLUMN} BIGINT").parquet(f"{root}/snapshots")
        if before is not None:
            snaps = snaps.where(F.col(SNAPSHOT_COLUMN) < before)
        last = snaps.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    except AnalysisException:
        return None, None
    if last is None:
        return None, None
    return last, snaps.where(F.col(SNAPSHOT_COLUMN) == last).drop(SNAPSHOT_COLUMN)


def _funnel_as_of(spark: SparkSession, root: str, spec: FunnelSpec, upto: int | None = None) -> DataFrame:
    """Latest row per user: the newest snapshot (older than ``upto``) plus the changes after it."""
    snap_id, snapshot = _latest_snapshot(spark, root, spec, upto)
    schema = f"{_funnel_schema(spec)}, {BATCH_COLUMN} BIGINT"
    try:
        log = spark.read.schema(schema).parquet(f"{root}/changes")
    except AnalysisException:
        # No micro-batch has produced changes yet.
        log = spark.createDataFrame([], schema)
    if snap_id is not None:
        log = log.where(F.col(BATCH_COLUMN) > snap_id)
    if upto is not None:
        log = log.where(F.col(BATCH_COLUMN) <= upto)
    if snapshot is not None:
        log = log.unionByName(snapshot.withColumn(BATCH_COLUMN, F.lit(snap_id).cast("bigint")))
    latest = log.groupBy(*USER_KEYS).agg(
        F.max_by(F.struct(*[F.col(s) for s in spec.steps]), F.col(BATCH_COLUMN)).alias("_c")
    )
    return latest.select(*USER_KEYS, *[F.col("_c").getField(s).alias(s) for s in spec.steps])


def current_funnel(spark: SparkSession, changelog_dir: str, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The latest funnel row of every user seen by the stream."""
    return _funnel_as_of(spark, changelog_dir, spec)


def _write_changes(batch: DataFrame, batch_id: int, changelog_dir: str, spec: FunnelSpec, compact_every: int) -> None:
    batch.write.mode("overwrite").parquet(f"{changelog_dir}/changes/{BATCH_COLUMN}={batch_id}")
    if compact_every and batch_id % compact_every == compact_every - 1:
        # A replayed batch rebuilds its snapshot from older ones, never from the one that it overwrites.
        rows = _funnel_as_of(batch.sparkSession, changelog_dir, spec, upto=batch_id)
        rows.write.mode("overwrite").parquet(f"{changelog_dir}/snapshots/{SNAPSHOT_COLUMN}={batch_id}")


def _start(updates: DataFrame, changelog_dir: str, checkpoint: str, spec: FunnelSpec, on_batch, available_now: bool,
           compact_every: int) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_changes(batch, batch_id, changelog_dir, spec, compact_every)
        if on_batch is not None:
            on_batch(batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(updates.sparkSession):
        return writer.start()


def start_funnel_stream(events: DataFrame, changelog_dir: str, checkpoint: str, spec: FunnelSpec = DEFAULT_SPEC,
                        on_batch=None, available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start maintaining user funnels; ``on_batch(batch_id)`` runs after each batch's changes are written."""
    return _start(funnel_updates(events, spec), changelog_dir, checkpoint, spec, on_batch, available_now, compact_every)


def _changes_of_batch(spark: SparkSession, root: str, spec: FunnelSpec, batch_id: int) -> DataFrame:
    before = ", ".join(f"before_{s} BIGINT" for s in spec.steps)
    schema = f"{_funnel_schema(spec)}, {before}, seen_before BOOLEAN, added_at TIMESTAMP"
    return spark.read.schema(schema).parquet(f"{root}/changes/{BATCH_COLUMN}={batch_id}")


def _sums_after(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/cells/{BATCH_COLUMN}={batch_id}")
    except AnalysisException:
        return None


def update_cell_sums(spark: SparkSession, changelog_dir: str, batch_id: int, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write and return the cell sums after a micro-batch, from those before it and its changed users.

    What a batch added can't be told from the state if the clock was set back
    since the last batch.  The sums are then taken anew from all users, as they
    are if the last batch left none.
    """
    changed = _changes_of_batch(spark, changelog_dir, spec, batch_id)
    times = changed.agg(F.min("added_at").alias("first"), F.max("added_at").alias("last")).first()
    last, earlier = times["last"], None
    if batch_id > 0:
        earlier = _sums_after(spark, changelog_dir, batch_id - 1)
        latest = earlier.agg(F.max("added_at")).first()[0] if earlier is not None else None
        if earlier is None or (latest and last and times["first"] <= latest):
            changed = _funnel_as_of(spark, changelog_dir, spec, batch_id).withColumn("seen_before", F.lit(False))
            changed = changed.withColumns({f"before_{s}": F.lit(None).cast("long") for s in spec.steps})
            earlier = None
        last = max((t for t in (latest, last) if t), default=None)
    sums = weighted_changes(changed, spec, ARM_KEYS, {s: s for s in spec.steps}, {s: f"before_{s}" for s in spec.steps}, F.col("seen_before"))
    if earlier is not None:
        both = sums.unionByName(earlier.select(*sums.columns))
        sums = both.groupBy(*CELL_KEYS).agg(*[F.sum(c).alias(c) for c in ADDITIVE_COLUMNS])
    folder = f"{changelog_dir}/cells/{BATCH_COLUMN}={batch_id}"
    sums.withColumn("added_at", F.lit(last).cast("timestamp")).coalesce(1).write.mode("overwrite").parquet(folder)
    return finish_sums(spark.read.parquet(folder), CELL_KEYS)


def start_live_report(spark: SparkSession, events: DataFrame, changelog_dir: str, checkpoint: str,
                      results_table: str, results_location: str | None = None,
                      spec: FunnelSpec = DEFAULT_SPEC, available_now: bool = True,
                      compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep ``results_table`` equal to the report over every event seen so far.

    A checkpoint whose state holds event ids instead of digests is refused: start over with new folders.
    """

    def publish(batch_id: int) -> None:
        cells = update_cell_sums(spark, changelog_dir, batch_id, spec)
        publish_results(spark, report_from_cells(cells, spec), results_table, results_location)

    return _start(funnel_changes(events, spec), changelog_dir, checkpoint, spec, publish, available_now, compact_every)
