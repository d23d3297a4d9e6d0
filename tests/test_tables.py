"""The experiment-partitioned events table, the results table and the refresh job."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from funnelab.operators.report import experiment_report
from funnelab.plans.refresh import refresh_events_and_report
from funnelab.sources import tables
from funnelab.spec import EVENT_COLUMNS, RESULT_COLUMNS

from conftest import GOLDEN, T0, expand, make_events


def new_table(spark, scratch, events=None):
    name = f"funnelab_test.events_{uuid.uuid4().hex[:8]}"
    tables.create_events_table(spark, name, os.path.join(scratch, "events"))
    if events is not None:
        tables.append_events(spark, events, name)
    return name


def multiset(df):
    rows = [tuple(r) for r in df.select(*EVENT_COLUMNS).collect()]
    return sorted(rows, key=repr)


def test_create_is_idempotent(spark, scratch):
    events = make_events(spark, expand(GOLDEN))
    name = new_table(spark, scratch, events)
    tables.create_events_table(spark, name)
    assert multiset(tables.read_events_table(spark, name)) == multiset(events)
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    assert sorted(parts) == ["experiment_uuid=e1", "experiment_uuid=e2", "experiment_uuid=e3"]


def test_append_matches_by_name_and_keeps_duplicates(spark, scratch):
    events = make_events(spark, expand(GOLDEN))
    name = new_table(spark, scratch, events)
    tables.append_events(spark, events.select(*reversed(EVENT_COLUMNS)), name)
    assert multiset(tables.read_events_table(spark, name)) == sorted(multiset(events) * 2, key=repr)


def test_overwrite_replaces_only_input_experiments(spark, scratch):
    events = make_events(spark, expand(GOLDEN))
    name = new_table(spark, scratch, events)
    e1 = events.where("experiment_uuid = 'e1' AND event_name = 'review_written'")
    tables.overwrite_partitions(spark, e1, name)
    after = tables.read_events_table(spark, name)
    assert multiset(after.where("experiment_uuid = 'e1'")) == multiset(e1)
    assert multiset(after.where("experiment_uuid <> 'e1'")) == multiset(events.where("experiment_uuid <> 'e1'"))
    tables.overwrite_partitions(spark, events.where(F.lit(False)), name)
    assert multiset(tables.read_events_table(spark, name)) == multiset(after)


def test_null_experiment_partition_round_trips(spark, scratch):
    rows = [("n1", "homepage_viewed", None, "A", "u", T0), ("n2", "homepage_viewed", "007", "A", "u", T0)]
    name = new_table(spark, scratch, make_events(spark, rows))
    got = sorted(r["experiment_uuid"] or "" for r in tables.read_events_table(spark, name).collect())
    assert got == ["", "007"]


def test_partition_filter_prunes(spark, scratch):
    name = new_table(spark, scratch, make_events(spark, expand(GOLDEN)))
    found = tables.read_events_table(spark, name).where("experiment_uuid = 'e2'")
    assert "PartitionFilters: [isnotnull(experiment_uuid" in found._jdf.queryExecution().executedPlan().toString()
    files = found.inputFiles()
    assert files and all("experiment_uuid=e2/" in f for f in files)


def test_expose_existing_files(spark, scratch):
    events = make_events(spark, expand(GOLDEN) + [("z", "homepage_viewed", "007", "A", "u", T0)])
    location = os.path.join(scratch, "files")
    tables.write_partitioned_events(events, location)
    name = f"funnelab_test.exposed_{uuid.uuid4().hex[:8]}"
    exposed = tables.expose_events(spark, name, location)
    assert multiset(exposed) == multiset(events)
    assert spark.sql(f"SELECT count(*) FROM {name} WHERE experiment_uuid = '007'").first()[0] == 1


def test_publish_replaces_whole_table(spark, scratch):
    report = experiment_report(make_events(spark, expand(GOLDEN)))
    name = f"funnelab_test.results_{uuid.uuid4().hex[:8]}"
    location = os.path.join(scratch, "results")
    assert tables.publish_results(spark, report, name, location).count() == 8
    assert tables.publish_results(spark, report.where("experiment_uuid = 'e1'"), name, location).count() == 4
    empty = tables.publish_results(spark, report.where(F.lit(False)), name, location)
    assert empty.count() == 0 and tuple(empty.columns) == RESULT_COLUMNS


def test_refresh_order_and_rerun(spark, scratch):
    # Stored: golden e1..e3.  Landed JSON: e1 reviews.  CSV: e1 and a CSV-only experiment e9.
    # The landed line and the CSV line that are cut short are made up for the test.
    stored = make_events(spark, expand(GOLDEN))
    name = new_table(spark, scratch, stored)
    landed = os.path.join(scratch, "landed")
    os.makedirs(landed)
    with open(os.path.join(landed, "w.txt"), "w") as fh:
        fh.write('{"event_uuid":"j1","event_name":"review_written","experiment_uuid":"e1","experiment_group":"A",'
                 '"user_uuid":"a1","event_ts":"2024-01-02T00:00:00.000001Z"}\n{"truncated":\n')
    csv = os.path.join(scratch, "csv")
    os.makedirs(csv)
    with open(os.path.join(csv, "x.csv"), "w") as fh:
        fh.write("event_uuid,event_name,experiment_uuid,experiment_group,user_uuid,event_ts\n"
                 "c1,homepage_viewed,e1,A,a1,2024-01-02 00:00:00\n"
                 "c2,homepage_viewed,e9,A,z1,2024-01-02 00:00:00\nbroken,line\n")
    results = f"funnelab_test.results_{uuid.uuid4().hex[:8]}"
    quarantine = os.path.join(scratch, "quarantine")
    for run in (1, 2):
        report = refresh_events_and_report(spark, landed, csv, name, results, quarantine, os.path.join(scratch, "r"))
        rows = tables.read_events_table(spark, name)
        e1 = sorted(r["event_uuid"] for r in rows.where("experiment_uuid = 'e1'").collect())
        assert e1 == ["c1", "j1"]
        assert rows.where("experiment_uuid = 'e9'").count() == run
        assert rows.where("experiment_uuid = 'e2'").count() == stored.where("experiment_uuid = 'e2'").count()
        got = sorted(tuple(r) for r in report.collect())
        if run == 1:
            first = got
        else:
            assert got == first
    assert spark.read.parquet(os.path.join(quarantine, "csv_lines")).count() == 2
    assert spark.read.parquet(os.path.join(quarantine, "json_lines")).count() == 2


def test_version_read_needs_a_versioned_table(spark, scratch):
    name = new_table(spark, scratch)
    try:
        tables.events_at_version(spark, name, 1)
    except ValueError as exc:
        assert "keeps no committed versions" in str(exc)
    else:
        raise AssertionError("plain Parquet tables have no versions")


def test_empty_experiment_id_is_stored_apart_from_null(spark, scratch):
    rows = [(str(i), "homepage_viewed", e, "A", "u", T0) for i, e in enumerate((None, "", "_", "__", "_a", "a_"))]
    name = new_table(spark, scratch, make_events(spark, rows))
    tables.overwrite_partitions(spark, make_events(spark, [("new", "homepage_viewed", "", "A", "u", T0)]), name)
    found = {r["event_uuid"]: r["experiment_uuid"] for r in tables.read_events_table(spark, name).collect()}
    assert found == {"0": None, "new": "", "2": "_", "3": "__", "4": "_a", "5": "a_"}
    assert tables.read_events_table(spark, name).where("experiment_uuid = ''").count() == 1


def test_rewrite_stores_each_row_once_in_another_format(spark, scratch):
    events = make_events(spark, [*expand(GOLDEN), (None, None, None, None, None, None), ("z", "homepage_viewed", "", "A", "u", T0)])
    name = new_table(spark, scratch, events.unionByName(events).unionByName(events.where("event_uuid is null")))
    old = tables.rewrite_events_table(spark, name, fmt="orc", location=os.path.join(scratch, "orc"))
    assert multiset(tables.read_events_table(spark, name)) == multiset(events)
    assert "experiment_uuid=e1" in [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    assert spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Provider'").first()["data_type"].lower() == "orc"
    assert tables.read_events_table(spark, old).count() == 2 * events.count() + 1
    tables.rewrite_events_table(spark, name, location=os.path.join(scratch, "again"))
    assert multiset(tables.read_events_table(spark, name)) == multiset(events)


@pytest.mark.parametrize("failing", ["append_events", "_rename"])
def test_failed_rewrite_leaves_the_old_table(spark, scratch, monkeypatch, failing):
    events = make_events(spark, expand(GOLDEN))
    name = new_table(spark, scratch, events.unionByName(events))
    works = getattr(tables, failing)

    def fails(session, *args):
        if failing == "append_events" or "_new_" in args[0][-1]:
            raise OSError("no space left")
        works(session, *args)

    monkeypatch.setattr(tables, failing, fails)
    with pytest.raises(OSError):
        tables.rewrite_events_table(spark, name, location=os.path.join(scratch, "new"))
    assert multiset(tables.read_events_table(spark, name)) == sorted(multiset(events) * 2, key=repr)


def test_exposed_orc_files_and_empty_ids(spark, scratch):
    location, name = os.path.join(scratch, "files"), f"funnelab_test.exposed_{uuid.uuid4().hex[:8]}"
    events = make_events(spark, [("a", "homepage_viewed", "", "A", "u", T0), ("b", "homepage_viewed", None, "A", "u", T0)])
    tables.write_partitioned_events(events, location, fmt="orc")
    assert multiset(tables.expose_events(spark, name, location, fmt="orc")) == multiset(events)


def test_exposed_table_shows_experiments_added_later(spark, scratch):
    location, name = os.path.join(scratch, "files"), f"funnelab_test.exposed_{uuid.uuid4().hex[:8]}"
    tables.write_partitioned_events(make_events(spark, [("a", "homepage_viewed", "007", "A", "u", T0)]), location)
    assert tables.expose_events(spark, name, location).count() == 1
    tables.write_partitioned_events(make_events(spark, [("b", "homepage_viewed", "1e5", "A", "u", T0)]), location, mode="append")
    spark.sql(f"REFRESH TABLE {name}")
    assert sorted(r[0] for r in spark.sql(f"SELECT experiment_uuid FROM {name}").collect()) == ["007", "1e5"]


def test_earlier_results_stay_readable(spark, scratch):
    report = experiment_report(make_events(spark, expand(GOLDEN)))
    name, location = f"funnelab_test.results_{uuid.uuid4().hex[:8]}", os.path.join(scratch, "results")
    first = tables.publish_results(spark, report, name, location, fmt="orc")
    second = tables.publish_results(spark, report.where("experiment_uuid = 'e1'"), name, location)
    assert (first.count(), second.count(), spark.table(name).count()) == (8, 4, 4)


def test_orc_events_table(spark, scratch):
    name = f"funnelab_test.events_{uuid.uuid4().hex[:8]}"
    tables.create_events_table(spark, name, os.path.join(scratch, "orc"), fmt="orc")
    events = make_events(spark, expand(GOLDEN))
    tables.append_events(spark, events, name)
    assert multiset(tables.read_events_table(spark, name)) == multiset(events)
