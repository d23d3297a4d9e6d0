"""Steps in order, medians, overlapping experiments, earlier table versions and feed checks on hand-made rows."""

import datetime as dt
import statistics
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import T0, by_key, make_events
from funnelab.operators.feeds import orphaned_reviews
from funnelab.operators.journeys import step_times, time_to_convert, visit_exits
from funnelab.operators.medians import exact_medians
from funnelab.operators.overlap import experiment_overlap
from funnelab.sources import versions
from funnelab.spec import EVENT_DDL, STEPS

HOME, VIEW, CART, ORDER, REVIEW = STEPS


def visit(user, *steps, experiment="e", arm="A"):
    """Events of a user as (step, minutes after the start)."""
    return [(f"{user}{i}", step, experiment, arm, user, T0 + dt.timedelta(minutes=at)) for i, (step, at) in enumerate(steps)]


def test_steps_count_in_order_only(spark):
    rows = visit("a", (VIEW, 0), (HOME, 10), (VIEW, 10), (CART, 200), (VIEW, 300), (ORDER, 199), (ORDER, 900), (HOME, 5000))
    rows += visit("b", (HOME, 0), (VIEW, 30), (CART, 20)) + visit("c", (VIEW, 0)) + visit("d", ("other", 0), arm="C")
    rows += [("n", HOME, "e", "A", None, T0), ("n", HOME, "e", "Z", "u", None)]
    found = by_key(time_to_convert(make_events(spark, rows * 2)), "experiment_group", "step")
    assert len(found) == 10
    users = [found["A", s]["users"] for s in STEPS]
    seconds = [found["A", s]["median_seconds"] for s in STEPS]
    assert users == [2, 2, 1, 1, 0] and seconds == [None, 15 * 60, 190 * 60, 700 * 60, None]
    assert all(found["C", s]["users"] == 0 and found["C", s]["median_seconds"] is None for s in STEPS)


def test_visits_end_after_a_gap(spark):
    rows = visit("a", (HOME, 0), (VIEW, 30), (VIEW, 59), (HOME, 61), (CART, 91.5), (ORDER, 91.5), (HOME, 600), ("other", 620), (HOME, 640)) + visit("b", (HOME, 10), arm="C")
    found = by_key(visit_exits(make_events(spark, rows * 2)), "experiment_group", "step")
    assert [(found["A", s]["visits"], found["A", s]["exits"]) for s in STEPS] == [(3, 3), (1, 0), (1, 0), (1, 1), (0, 0)]
    assert [(found["C", s]["visits"], found["C", s]["exits"]) for s in STEPS] == [(1, 1), (0, 0), (0, 0), (0, 0), (0, 0)]


def test_one_very_busy_user(spark):
    """A user with 60,000 events over 500 hours: no array gets longer than the hours."""
    events = spark.range(60_000).select(
        F.col("id").cast("string").alias("event_uuid"), F.get(F.array(*map(F.lit, STEPS[:4])), F.expr("cast(pmod(xxhash64(id), 4) as int)")).alias("event_name"),
        F.lit("e").alias("experiment_uuid"), F.lit("A").alias("experiment_group"), F.lit("busy").alias("user_uuid"),
        F.timestamp_seconds(F.lit(1_704_067_200) + F.col("id") * 30).alias("event_ts"),
    )
    last = ("last", REVIEW, "e", "A", "busy", dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))
    events = events.unionByName(make_events(spark, [last]))
    rows, times, at = sorted((r.event_ts, r.event_name) for r in events.collect()), [], None
    for step in STEPS:
        at = min(t for t, s in rows if s == step and (at is None or t >= at))
        times.append(at)
    found = step_times(events).select(F.transform("times", F.timestamp_micros).alias("times")).first()
    assert found.times == times


@pytest.mark.parametrize("numbers", [[5], [1, 2], [0, 0, 0, 9], [-(1 << 40), 3, 1 << 50, 7], list(range(-500, 100_000_000, 1_000_003))])
def test_medians_of_any_range(spark, numbers):
    values = spark.createDataFrame([("k", x) for x in numbers] + [(None, 4), ("none", None)], "key string, value long")
    found = {r.key: r["median"] for r in exact_medians(values, ["key"], "value").collect()}
    assert found == {"k": statistics.median(numbers), None: 4}


def test_overlapping_experiments(spark):
    rows = []
    for i, (one, two) in enumerate(["AA"] * 5 + ["AB"] * 3 + ["BA"] * 2 + ["BB"] * 4):
        rows += visit(f"u{i}", (HOME, 0), experiment="e1", arm=one) + visit(f"u{i}", (HOME, 0), experiment="e2", arm=two)
    rows += visit("u0", (HOME, 0), experiment="e1", arm="B") + visit("u0", (HOME, 0), experiment="e3", arm="A") + visit("u1", (HOME, 0), experiment="e3", arm="C")
    found = by_key(experiment_overlap(make_events(spark, rows * 2)), "experiment_1", "experiment_2")
    table = found["e1", "e2"]
    assert [table[f"n_{x}"] for x in ("aa", "ab", "ba", "bb")] == [5, 3, 3, 4]
    assert table["chi_square"] == pytest.approx(15 * (5 * 4 - 3 * 3) ** 2 / (8 * 7 * 8 * 7))
    assert set(found) == {("e1", "e2"), ("e1", "e3"), ("e2", "e3")} and found["e2", "e3"]["chi_square"] is None


def test_a_user_in_every_experiment_is_dealt_out(spark):
    rows = [(str(i), HOME, f"e{i:03}", "AB"[i % 2], user, T0) for i in range(200) for user in ("busy", "copy")]
    found = experiment_overlap(make_events(spark, rows))
    assert found.count() == 199 * 100
    assert found.agg(F.sum(F.expr("n_aa + n_ab + n_ba + n_bb"))).first()[0] == 2 * 199 * 100


COMMITS = [(1, "create"), (2, "append"), (4, "overwrite"), (5, "append"), (7, "overwrite"), (9, "overwrite")]
# (version, event, experiment); versions 3 and 8 failed.
WRITES = [
    (2, "a", "x"), (2, "a", "x"), (2, "b", "x"), (2, "c", ""), (2, "d", None), (2, None, "x"), (3, "lost", "x"), (4, "a", "x"), (4, "new", "x"), (4, "e", None),
    (5, "f", "x"), (5, "g", ""), (7, "h", ""), (8, "h2", ""), (9, "i", "y"), (9, None, "y"),
]


@pytest.fixture()
def log(spark):
    commits = spark.createDataFrame(COMMITS, "version long, operation string")
    writes = spark.createDataFrame([(v, e, HOME, x, "A", "u", T0) for v, e, x in WRITES], f"version long, {EVENT_DDL}")
    return commits, writes


def test_table_at_each_version(log):
    wanted = {1: [], 2: ["None", "a", "a", "b", "c", "d"], 4: ["a", "c", "e", "new"], 5: ["a", "c", "e", "f", "g", "new"], 7: ["a", "e", "f", "h", "new"]}
    for version, ids in wanted.items():
        assert sorted(str(r.event_uuid) for r in versions.events_at_version(*log, version).collect()) == ids
    assert versions.events_at_version(*log).count() == 7
    assert versions.version_before_last_overwrite(log[0]) == 7
    with pytest.raises(ValueError, match="never committed"):
        versions.events_at_version(*log, 3)


def test_what_overwrites_lose(log):
    found = {(r.version, r.experiment_uuid): tuple(r)[2:] for r in versions.overwrite_losses(*log).collect()}
    assert found == {(4, "x"): (4, 2, 1, 1), (4, None): (1, 1, 1, 1), (7, ""): (2, 1, 2, 1), (9, "y"): (0, 2, 0, 1)}


def test_expired_versions_leave_the_last_ones_readable(spark, log, scratch):
    commits, writes = log
    late = writes.where("version = 9").withColumn("version", F.lit(10).cast("long"))
    name = f"funnelab_test.writes_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE NAMESPACE IF NOT EXISTS funnelab_test")
    writes.unionByName(late).write.option("path", f"{scratch}/writes").saveAsTable(name)
    before = {v: sorted(map(str, versions.events_at_version(commits, writes, v).collect())) for v in (7, 9)}
    found = {r.version: tuple(r)[1:] for r in versions.expire_versions(spark, commits, name, f"{scratch}/kept", keep=2).collect()}
    assert found == {2: (6, 0, 6), 3: (1, 0, 1), 4: (3, 3, 0), 5: (2, 1, 1), 7: (1, 1, 0), 8: (1, 0, 1), 9: (2, 2, 0), 10: (2, 2, 0)}
    assert spark.table(name).count() == 9
    assert before == {v: sorted(map(str, versions.events_at_version(commits, spark.table(name), v).collect())) for v in (7, 9)}
    again = versions.expire_versions(spark, commits, name, f"{scratch}/again", keep=2)
    assert again.agg(F.sum("rows_deleted")).first()[0] == 0


def test_reviews_without_an_order(spark):
    orders = spark.createDataFrame([("e", "u", "order_placed"), ("e", "u", "order_placed"), ("e", "w", "order_placed "), (None, "n", "order_placed")], "experiment_uuid string, user_uuid string, event_name string")
    late, early = T0 + dt.timedelta(days=1), T0 + dt.timedelta(hours=23, minutes=59)
    rows = [("1", early, "e", "u"), ("1", early, "e", "u"), ("2", early, "e", "w"), ("3", late, None, "n"), ("4", late, "f", "u"), ("5", early, "e", "u")]
    reviews = spark.createDataFrame([(*r, "review_written") for r in rows], "message_id string, publish_time timestamp, experiment_uuid string, user_uuid string, event_name string")
    found = {str(r.day): (r.reviews, r.orphaned, r.orphaned_share) for r in orphaned_reviews(reviews, orders).collect()}
    assert found == {"2024-01-01": (3, 1, 1 / 3), "2024-01-02": (2, 2, 1.0)}
