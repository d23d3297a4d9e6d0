"""Messages written straight into the events table, and live funnels fed by sources other than files.

All messages here are made up for the tests, the broken ones included.
"""

import datetime as dt
import json
import os
import uuid

import pytest

from conftest import GOLDEN, T0, expand, make_events
from funnelab.operators.funnel import arm_conversion, user_funnel
from funnelab.sources import tables
from funnelab.streaming import event_sink, funnel_stream, landing, live_conversion


def message(number, data, at=0):
    return (str(number), T0 + dt.timedelta(minutes=at), data)


def review(event, experiment="e1", **more):
    return json.dumps({"event_uuid": event, "event_name": "review_written", "experiment_uuid": experiment, "experiment_group": "A", "user_uuid": "u", **more})


def deliver(spark, folder, messages):
    spark.createDataFrame(messages, landing.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def stored(spark, scratch):
    name = f"funnelab_test.sink_{uuid.uuid4().hex[:8]}"
    tables.create_events_table(spark, name, os.path.join(scratch, "events"))
    tables.append_events(spark, make_events(spark, [("old", "review_written", "e1", "A", "u", T0)] * 2), name)
    return name


def ids(spark, name):
    # The stream writes in a session of its own, so this one looks at the files again.
    spark.catalog.refreshTable(name)
    return sorted(r["event_uuid"] or "" for r in tables.read_events_table(spark, name).collect())


def test_each_message_is_stored_once(spark, scratch, stored):
    source, log, checkpoint = (os.path.join(scratch, x) for x in ("messages", "log", "checkpoint"))

    def drain():
        messages = landing.message_stream(spark, source, options={"maxFilesPerTrigger": 1})
        event_sink.start_event_sink(messages, stored, log, checkpoint).awaitTermination()

    again = message(1, review("a", event_ts="2024-01-02T00:00:00Z"))
    deliver(spark, source, [again, again, message(2, review("a", event_ts="2024-01-02T00:00:00Z")), message(3, '{"cut'), message(None, review("x"))])
    deliver(spark, source, [again, message(4, review("b", experiment="")), message(None, review("x"))])
    drain()
    deliver(spark, source, [again, message(3, '{"cut'), message(5, review("c", experiment="new"))])
    drain()
    assert ids(spark, stored) == ["a", "a", "b", "c", "old", "old", "x"]
    assert [r.data for r in event_sink.read_quarantine(spark, log).collect()] == ['{"cut']
    # Other loads still work on the table.
    tables.append_events(spark, make_events(spark, [("d", "review_written", "e2", "A", "u", T0)]), stored)
    assert "d" in ids(spark, stored)


def test_a_batch_that_failed_after_its_write_runs_again(spark, scratch, stored, monkeypatch):
    source, log, checkpoint = (os.path.join(scratch, x) for x in ("messages", "log", "checkpoint"))
    deliver(spark, source, [message(i, review(str(i), experiment=f"n{i % 2}")) for i in range(6)])
    append = event_sink.append_events

    def cut_short(session, events, name):
        append(session, events.where("event_uuid < '4'"), name)
        raise OSError("executor lost")

    monkeypatch.setattr(event_sink, "append_events", cut_short)
    with pytest.raises(Exception, match="executor lost"):
        event_sink.start_event_sink(landing.message_stream(spark, source), stored, log, checkpoint).awaitTermination()
    assert ids(spark, stored) == ["0", "1", "2", "3", "old", "old"]
    monkeypatch.setattr(event_sink, "append_events", append)
    event_sink.start_event_sink(landing.message_stream(spark, source), stored, log, checkpoint).awaitTermination()
    assert ids(spark, stored) == ["0", "1", "2", "3", "4", "5", "old", "old"]


def test_payloads_with_line_ends_land_as_one_line(spark, scratch):
    source, out, checkpoint = (os.path.join(scratch, x) for x in ("messages", "landed", "checkpoint"))
    texts = ['{\n "a": 1\r\n}', "\n", "", None, "plain \\n text", "\x1bn\x1b", "é\x1b0", "\x1b0"]
    deliver(spark, source, [message(i, text) for i, text in enumerate(texts)])
    landing.land_messages(landing.message_stream(spark, source), out, checkpoint).awaitTermination()
    found = [r.line for r in landing.read_landing(spark, out).collect()]
    assert sorted(found, key=str) == sorted(texts, key=str)


def test_live_funnel_reads_a_source_with_its_own_schema(spark, scratch):
    columns = {
        "event_uuid": "value", "event_name": "if(value % 2 = 0, 'homepage_viewed', 'product_viewed')", "experiment_uuid": "'e'",
        "experiment_group": "'A'", "user_uuid": "value div 4", "event_ts": "timestamp",
    }
    options = {"rowsPerBatch": "12", "numPartitions": "2"}
    events = funnel_stream.event_stream(spark, fmt="rate-micro-batch", options=options, columns=columns)
    log, checkpoint = os.path.join(scratch, "log"), os.path.join(scratch, "checkpoint")
    query = funnel_stream.start_funnel_stream(events, log, checkpoint, available_now=False)
    try:
        while not (query.lastProgress and query.lastProgress["batchId"] >= 1):
            query.awaitTermination(1)
    finally:
        query.stop()
    found = {r.user_uuid: (r.homepage_viewed, r.product_viewed) for r in funnel_stream.current_funnel(spark, log).collect()}
    assert len(found) >= 6 and set(found.values()) == {(2, 2)}


def test_live_funnel_reads_broker_payloads(spark, scratch):
    source, log, checkpoint = (os.path.join(scratch, x) for x in ("messages", "log", "checkpoint"))
    rows = expand(GOLDEN)
    names = ("event_uuid", "event_name", "experiment_uuid", "experiment_group", "user_uuid")
    deliver(spark, source, [message(i, json.dumps(dict(zip(names, row[:5], strict=True)))) for i, row in enumerate(rows)])
    events = landing.parse_messages(landing.message_stream(spark, source))
    funnel_stream.start_funnel_stream(events, log, checkpoint).awaitTermination()
    wanted = user_funnel(make_events(spark, rows))
    assert sorted(map(str, funnel_stream.current_funnel(spark, log).collect())) == sorted(map(str, wanted.collect()))


def test_live_conversion_equals_that_of_both_feeds(spark, scratch):
    source, folder, checkpoint = (os.path.join(scratch, x) for x in ("messages", "live", "checkpoint"))
    rows = [*expand(GOLDEN), ("z", "other", "only", "A", None, T0), (None, "order_placed", "e1", "Z", "u", T0)]
    names = ("event_uuid", "event_name", "experiment_uuid", "experiment_group", "user_uuid")
    texts = [json.dumps(dict(zip(names, row[:5], strict=True))) for row in rows]
    # Every third event is exported, some come by both feeds, and one in both batches.
    exported, name = make_events(spark, rows[::3]), f"funnelab_test.live_{uuid.uuid4().hex[:8]}"

    def drain():
        messages = landing.message_stream(spark, source, options={"maxFilesPerTrigger": 1})
        live_conversion.start_live_conversion(exported, messages, folder, checkpoint, name, os.path.join(scratch, "results")).awaitTermination()
        spark.catalog.refreshTable(name)
        return sorted(map(str, spark.table(name).collect()))

    deliver(spark, source, [message(i, text) for i, text in enumerate(texts[::2])] + [message(999, "{")])
    deliver(spark, source, [message(i, text) for i, text in enumerate(texts[:7])])
    half = [row for i, row in enumerate(rows) if i % 3 == 0 or i % 2 == 0 or i < 7]
    assert drain() == sorted(map(str, arm_conversion(user_funnel(make_events(spark, half))).collect()))
    deliver(spark, source, [message(1000 + i, text) for i, text in enumerate(texts)])
    assert drain() == sorted(map(str, arm_conversion(user_funnel(make_events(spark, rows))).collect()))
    assert [r.bad for r in spark.read.parquet(f"{folder}/quarantine").collect()] == ["{"]
