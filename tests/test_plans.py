"""Plan shape of the report: lazy, JVM-only, one read of the events, pushed-down scans."""

import os
import uuid

from funnelab.operators.report import experiment_report, single_experiment_report
from funnelab.sources.store import read_events

from conftest import T0, make_events, sf_dir


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_building_the_report_runs_no_job(spark):
    events = read_events(spark, sf_dir("0.01"))
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    experiment_report(events)
    assert set(tracker.getJobIdsForGroup(None)) == before


def test_report_plan_has_no_python_and_reads_events_once(spark):
    plan = executed_plan(experiment_report(read_events(spark, sf_dir("0.01"))))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "event_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_single_experiment_reads_events_once_and_prunes_with_experiment_kappa(spark):
    from funnelab.spec import DEFAULT_SPEC

    events = read_events(spark, sf_dir("0.01"))
    experiment = "a055a489-26c6-49bc-b392-555d78a0f108"
    # Pooled kappa needs every experiment: one full scan, no second pruned one.
    plan = executed_plan(single_experiment_report(events, experiment))
    assert plan.split("== Initial Plan ==")[0].count("FileScan parquet") == 1
    # Kappa within the experiment: the filter reaches the scan.
    spec = DEFAULT_SPEC.replace(kappa_scope="experiment")
    plan = executed_plan(single_experiment_report(events, experiment, spec))
    assert f"EqualTo(experiment_uuid,{experiment})" in plan.split("PushedFilters:")[1].split("\n")[0]


def _exchange_keys(plan: str) -> list[str]:
    final = plan.split("== Initial Plan ==")[0]
    return [line.split("hashpartitioning(")[1].split(")")[0] for line in final.split("\n") if "hashpartitioning(" in line]


def test_first_shuffle_of_the_funnel_is_keyed_by_event_id(spark):
    from funnelab.operators.funnel import user_funnel

    keys = _exchange_keys(executed_plan(user_funnel(read_events(spark, sf_dir("0.01")))))
    # Deepest exchange last: it must include the event id, so one busy user spreads over all reducers.
    assert "_id" in keys[-1] and "user_uuid" in keys[-1]
    assert "_id" not in keys[0]


def test_calibration_does_not_shuffle_users_by_experiment(spark):
    from funnelab.operators.calibration import aa_calibration

    keys = _exchange_keys(executed_plan(aa_calibration(read_events(spark, sf_dir("0.01")), iterations=5)))
    assert not any(k.startswith("experiment_uuid#") and k.count(",") == 1 and "metric_name" in k for k in keys[1:])
    assert any("iteration" in k for k in keys)


def test_merging_feeds_shuffles_stored_rows_as_digests(spark):
    from funnelab.plans.refresh import rows_not_stored

    # Made-up rows that differ only in where a value ends, or in NULL and an empty text.
    stored = make_events(spark, [("ab", "c", None, "A", "u", T0), ("x", None, "e", "A", "u", T0)])
    incoming = make_events(spark, [("ab", "c", None, "A", "u", T0), ("a", "bc", None, "A", "u", T0), ("ab", "c", "", "A", "u", T0)] * 2)
    new = rows_not_stored(incoming, stored)
    assert sorted((r["event_uuid"], r["experiment_uuid"]) for r in new.collect()) == [("a", None), ("ab", "")]
    assert all("_row#" in keys and "event_" not in keys for keys in _exchange_keys(executed_plan(new)))


def test_loads_read_good_and_malformed_lines_apart(spark, scratch):
    from funnelab.plans.refresh import merge_feeds
    from funnelab.sources.export_csv import HEADER
    from funnelab.sources.tables import read_events_table

    # Made-up lines: of each feed one event and two lines that are cut short.
    for name, lines in (("landed/w.txt", ['{"event_uuid":"j"}', '{"a', "{"]), ("csv/x.csv", [HEADER, "c,,e1,A,u,", "", "cut,", '"'])):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"))
        with open(f"{scratch}/{name}", "w") as file:
            file.write("\n".join(lines) + "\n")
    runs = spark._jsparkSession.sharedState().statusStore()
    before, table = runs.executionsCount(), f"funnelab_test.apart_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        merge_feeds(spark, f"{scratch}/landed", f"{scratch}/csv", table, f"{scratch}/quarantine")
    assert sorted(r["event_uuid"] for r in read_events_table(spark, table).collect()) == ["c", "j"]
    bad = spark.read.parquet(f"{scratch}/quarantine/csv_lines")
    assert sorted((r["line_no"], r["line"]) for r in bad.collect()) == [(4, "cut,")] * 2 + [(5, '"')] * 2
    assert spark.read.parquet(f"{scratch}/quarantine/json_lines").count() == 4
    plans = [runs.executionsList(before, 99).apply(i).physicalPlanDescription() for i in range(runs.executionsList(before, 99).size())]
    filters = [line for plan in plans for line in plan.split("\n") if line.startswith("PartitionFilters:")]
    for flag in ("valid", "well_formed"):
        assert any(f"NOT {flag}#" in x for x in filters) and any(f"{flag}#" in x and "NOT" not in x for x in filters)


def test_rewriting_the_events_table_shuffles_rows_once(spark):
    from funnelab.sources.tables import distinct_rows

    rows = distinct_rows(read_events(spark, sf_dir("0.001")))
    assert executed_plan(rows).split("== Initial Plan ==")[0].count("Exchange ") == 1


def test_validated_rows_are_written_without_a_sort(spark, scratch):
    from funnelab.operators.quality import write_validated

    write_validated(read_events(spark, sf_dir("0.001")), f"{scratch}/validated")
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = runs.last().physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
