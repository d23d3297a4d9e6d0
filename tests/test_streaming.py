"""Stream landing, restart from checkpoints, and live funnels."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelab.operators.funnel import user_funnel
from funnelab.operators.report import experiment_report
from funnelab.session import session_setting
from funnelab.sources.store import stream_path
from funnelab.spec import DEFAULT_SPEC
from funnelab.streaming import funnel_stream, landing

from conftest import GOLDEN, expand, make_events

UTC = dt.timezone.utc


def messages(spark, rows):
    return spark.createDataFrame(rows, landing.MESSAGE_SCHEMA)


def test_landing_windows_restart_and_late_messages(spark, scratch):
    src, out, ck = (os.path.join(scratch, p) for p in ("src", "out", "ck"))
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Made-up messages, one with a truncated payload, one redelivered, one a day late.
    first = [
        ("1", t + dt.timedelta(minutes=4, seconds=59, microseconds=999999), '{"a":1}'),
        ("2", t + dt.timedelta(minutes=5), '{"a":2'),
    ]
    second = [("1", first[0][1], first[0][2]), ("3", t - dt.timedelta(days=1), '{"late":true}')]
    messages(spark, first).write.mode("append").parquet(src)
    stream = landing.message_stream(spark, src)
    landing.land_messages(stream, out, ck).awaitTermination()
    assert landing.read_landing(spark, out).count() == 2
    messages(spark, second).write.mode("append").parquet(src)
    landing.land_messages(landing.message_stream(spark, src), out, ck).awaitTermination()
    got = sorted((r["window_start"], r["line"]) for r in landing.read_landing(spark, out).collect())
    naive = t.replace(tzinfo=None)
    assert got == sorted([
        (naive, '{"a":1}'), (naive, '{"a":1}'), (naive + dt.timedelta(minutes=5), '{"a":2'),
        (naive - dt.timedelta(days=1), '{"late":true}'),
    ])
    folders = sorted(d for d in os.listdir(out) if d.startswith("window_start="))
    assert len(folders) == 3


def test_small_landed_files_are_read_by_few_tasks(spark, scratch, monkeypatch):
    src, out, ck = (os.path.join(scratch, p) for p in ("src", "out", "ck"))
    # Made-up messages, one in each of 40 windows: some empty, NULL, cut short or holding a line end, the first delivered twice.
    t, texts = dt.datetime(2024, 1, 1, tzinfo=UTC), ['{"a":1}', "", None, '{"cut', "two\nlines"]
    rows = [(str(i), t + dt.timedelta(minutes=5 * i), texts[i % 5]) for i in range(40)]
    messages(spark, [rows[0], *rows]).coalesce(1).write.parquet(src)
    landing.land_messages(landing.message_stream(spark, src), out, ck).awaitTermination()
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4MB"):
        landed = landing.read_landing(spark, out)
        assert landed.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism == 4
        expected = [(at.replace(tzinfo=None), text) for _, at, text in [rows[0], *rows]]
        assert sorted(map(repr, map(tuple, landed.collect()))) == sorted(map(repr, expected))
        # Files that fill a task by themselves stay apart.
        monkeypatch.setattr(landing, "BYTES_A_TASK", 1)
        assert landing.read_landing(spark, out).rdd.getNumPartitions() == 40


@pytest.mark.parametrize("one_file", [True, False])
def test_streams_read_a_table_of_one_file_or_a_folder_of_files(spark, scratch, one_file):
    # Made-up messages.
    rows = [(str(i), dt.datetime(2024, 1, 1, tzinfo=UTC), f'{{"a":{i}}}') for i in range(4)]
    folder = os.path.join(scratch, "review_messages.parquet")
    if one_file:
        pq.write_table(messages(spark, rows).toArrow(), folder)
    else:
        messages(spark, rows).repartition(2).write.parquet(folder)
    messages(spark, rows).write.parquet(os.path.join(scratch, "other.parquet"))
    out, ck = (os.path.join(scratch, p) for p in ("out", "ck"))
    landing.land_messages(landing.message_stream(spark, stream_path(scratch, "review_messages")), out, ck).awaitTermination()
    assert sorted(r["line"] for r in landing.read_landing(spark, out).collect()) == [r[2] for r in rows]


def test_message_parsing_quarantines_bad_payloads(spark, scratch):
    src = os.path.join(scratch, "src")
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    messages(spark, [("1", t, '{"event_uuid":"e","event_ts":"2024-01-01T00:00:00Z"}'), ("2", t, '{"x":')]).write.parquet(src)
    ev, bad = os.path.join(scratch, "ev"), os.path.join(scratch, "bad")
    ck = os.path.join(scratch, "ck")
    landing.start_message_parsing(landing.message_stream(spark, src), ev, bad, ck).awaitTermination()
    assert [r["message_id"] for r in landing.read_parsed(spark, ev, ["message_id"]).collect()] == ["1"]
    assert [r["message_id"] for r in landing.read_parsed(spark, bad, ["message_id"]).collect()] == ["2"]
    # A restart with one more message processes only the new one.
    messages(spark, [("3", t, '{"event_uuid":"f"}')]).write.mode("append").parquet(src)
    landing.start_message_parsing(landing.message_stream(spark, src), ev, bad, ck).awaitTermination()
    assert sorted(r["message_id"] for r in landing.read_parsed(spark, ev, ["message_id"]).collect()) == ["1", "3"]


def test_live_funnel_and_report_match_batch(spark, scratch):
    rows = expand(GOLDEN)
    src = os.path.join(scratch, "src")
    log, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    results, where = "funnelab_test.live_results", os.path.join(scratch, "results")
    # Four batches, compacted every second one; the last redelivers rows of the first.
    third = len(rows) // 3
    for part in (rows[:third], rows[third : 2 * third], rows[2 * third :], rows[:10]):
        make_events(spark, part).write.mode("append").parquet(src)
        stream = funnel_stream.event_stream(spark, src)
        funnel_stream.start_live_report(spark, stream, log, ck, results, where, compact_every=2).awaitTermination()
    assert sorted(os.listdir(os.path.join(log, "snapshots")))[:2] == ["snapshot=1", "snapshot=3"]
    events = make_events(spark, rows)
    live = sorted(tuple(r) for r in funnel_stream.current_funnel(spark, log).collect())
    assert live == sorted(tuple(r) for r in user_funnel(events).collect())
    published = {(r[0], r[1]): r for r in spark.table(results).collect()}
    batch = {(r[0], r[1]): r for r in experiment_report(events).collect()}
    assert published.keys() == batch.keys()
    for k in batch:
        assert published[k]["p_value"] == batch[k]["p_value"]


def test_live_report_keeps_its_state_on_disk(spark, scratch):
    src, log, ck, where = (os.path.join(scratch, p) for p in ("src", "log", "ck", "results"))
    make_events(spark, expand(GOLDEN)).write.parquet(src)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = funnel_stream.start_live_report(spark, funnel_stream.event_stream(spark, src), log, ck, "funnelab_test.disk_results", where)
    query.awaitTermination()
    stores = query.lastProgress["stateOperators"]
    assert len(stores) == 2
    assert all(any(name.startswith("rocksdb") for name in s["customMetrics"]) for s in stores)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_live_report_remembers_events_by_their_digest(spark, scratch):
    src, log, ck, where = (os.path.join(scratch, p) for p in ("src", "log", "ck", "results"))
    # Made-up events whose columns give the same text when put together, NULL and empty values, and redeliveries.
    users = [("e1", "A", "u"), ("e1", "Au", None), ("e1", "Au", ""), ("e1", None, "Au"), (None, "e1", "Au"), ("e1", "A", "u-"), ("e1", "B", "u")]
    rows = [(i, step, *user, None) for user in users for step in ("homepage_viewed", "product_viewed", "other", None) for i in ("1", "-1", "", None)]
    for part in (rows, rows[::2] + rows[:9]):
        make_events(spark, part).write.mode("append").parquet(src)
        funnel_stream.start_live_report(spark, funnel_stream.event_stream(spark, src), log, ck, "funnelab_test.digests", where).awaitTermination()
    live = funnel_stream.current_funnel(spark, log).collect()
    assert sorted(map(repr, live)) == sorted(map(repr, user_funnel(make_events(spark, rows)).collect()))
    keys = spark.read.format("statestore").option("operatorId", "1").load(ck).select("key.*")
    assert keys.dtypes == [("_event", "binary")]
    # Each user has three distinct ids and a missing one in two steps, and one row for all other events.
    assert keys.count() == keys.distinct().count() == len(users) * (2 * 4 + 1)


def _deliveries(rows):
    """Three parts: users come back, steps fill up, and the last part holds an id-less step and NULL keys."""
    odd = [(None, "order_placed", "e1", "A", "a3", None), ("n", "homepage_viewed", None, None, None, None), ("j", "junk", "e1", "B", "b9", None)]
    return rows[::3], rows[1::3] + rows[:5], rows[2::3] + odd


@pytest.mark.parametrize("missing", ["compat", "zero"])
def test_live_report_follows_changed_users_only(spark, scratch, monkeypatch, missing):
    src, log, ck, where = (os.path.join(scratch, p) for p in ("src", "log", "ck", "results"))
    spec, results = DEFAULT_SPEC.replace(missing=missing), f"funnelab_test.changes_{missing}"

    def read_all_users(*_):
        raise AssertionError("all users were read")

    monkeypatch.setattr(funnel_stream, "_funnel_as_of", read_all_users)
    seen = []
    for part in _deliveries(expand(GOLDEN)):
        seen += part
        make_events(spark, part).write.mode("append").parquet(src)
        funnel_stream.start_live_report(spark, funnel_stream.event_stream(spark, src), log, ck, results, where, spec, compact_every=0).awaitTermination()
        expected = experiment_report(make_events(spark, seen), spec)
        assert sorted(map(tuple, spark.table(results).collect())) == sorted(map(tuple, expected.collect()))


def test_live_report_counts_anew_after_the_clock_was_set_back(spark, scratch):
    src, log, ck, where = (os.path.join(scratch, p) for p in ("src", "log", "ck", "results"))
    results, seen = "funnelab_test.clock", []
    for number, part in enumerate(_deliveries(expand(GOLDEN))):
        seen += part
        make_events(spark, part).write.mode("append").parquet(src)
        funnel_stream.start_live_report(spark, funnel_stream.event_stream(spark, src), log, ck, results, where).awaitTermination()
        # Sums of a later time than the next batch's must not be built upon, so these may be wrong.
        sums = spark.read.parquet(f"{log}/cells/batch={number}")
        wrong = spark.createDataFrame(sums.collect(), sums.schema).selectExpr("* EXCEPT (sum_x, added_at)", "sum_x + 7 AS sum_x", "TIMESTAMP'2999-01-01' AS added_at")
        assert sorted(map(tuple, spark.table(results).collect())) == sorted(map(tuple, experiment_report(make_events(spark, seen)).collect()))
        wrong.write.mode("overwrite").parquet(f"{log}/cells/batch={number}")


def test_counts_of_a_task_are_added_up_in_parts(monkeypatch):
    monkeypatch.setattr(funnel_stream, "ROWS_TOGETHER", 3)
    user = ["experiment_uuid", "experiment_group", "user_uuid"]
    rows = [("e", "A", f"u{i % 3}" if i % 4 else None, i % 2 or None, None) for i in range(20)]
    table = pa.table({c: pa.array([r[k] for r in rows], pa.string() if k < 3 else pa.int64()) for k, c in enumerate([*user, "s", "t"])})
    got = pa.Table.from_batches(funnel_stream._adder(("s", "t"))(iter(table.to_batches(max_chunksize=2)))).to_pylist()
    expected = {}
    for *_, name, s, _t in rows:
        expected[name] = (expected.get(name) or 0) + s if s else expected.get(name)
    assert {r["user_uuid"]: r["s"] for r in got} == expected and len(got) == len(expected)
    assert all(r["t"] is None for r in got)


def test_empty_stream_gives_empty_funnel(spark, scratch):
    src = os.path.join(scratch, "src")
    make_events(spark, []).write.parquet(src)
    log, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    funnel_stream.start_funnel_stream(funnel_stream.event_stream(spark, src), log, ck).awaitTermination()
    funnel = funnel_stream.current_funnel(spark, log)
    assert funnel.count() == 0 and funnel.columns == user_funnel(make_events(spark, [])).columns


def test_replayed_snapshot_batch(spark, scratch):
    """Publishing fails once, right after a snapshot was written; the next start finishes the batch."""
    rows = expand(GOLDEN)
    src, log, ck = (os.path.join(scratch, p) for p in ("src", "log", "ck"))
    make_events(spark, rows).write.parquet(src)

    def fail(_batch_id):
        raise RuntimeError("publishing failed")

    with pytest.raises(Exception, match="publishing failed"):
        funnel_stream.start_funnel_stream(funnel_stream.event_stream(spark, src), log, ck, on_batch=fail, compact_every=1).awaitTermination()
    funnel_stream.start_funnel_stream(funnel_stream.event_stream(spark, src), log, ck, compact_every=1).awaitTermination()
    assert sorted(map(tuple, funnel_stream.current_funnel(spark, log).collect())) == sorted(map(tuple, user_funnel(make_events(spark, rows)).collect()))


def test_messages_of_a_source_with_its_own_columns(spark, scratch):
    columns = {"message_id": "CAST(value AS STRING)", "publish_time": "timestamp", "data": "CAST(value AS STRING)"}
    stream = landing.message_stream(spark, fmt="rate-micro-batch", options={"rowsPerBatch": "5"}, columns=columns)
    assert [f.simpleString() for f in stream.schema] == ["message_id:string", "publish_time:timestamp", "data:string"]
    query = landing.land_messages(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ck"), available_now=False)
    query.awaitTermination(5)
    query.stop()
    assert landing.read_landing(spark, os.path.join(scratch, "out")).count() > 0
