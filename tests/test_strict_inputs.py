"""Inputs that look right at first sight, and metric tables of any size.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelab.functions.payload import is_json_object
from funnelab.functions.timeparse import parse_event_time
from funnelab.operators.monitoring import approx_arm_user_counts
from funnelab.operators.report import experiment_report, report_for_definitions
from funnelab.spec import EVENT_SCHEMA, STEPS

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("text, valid", [
    ('{"event_uuid": "1"}', True),
    (' {"event_uuid": null, "client": {"a": [1]}} \r', True),
    ('{"event_uuid": "1"} {"event_uuid": "2"}', False),
    ('{"event_uuid": "1"}{"event_uuid": "2"}', False),
    ('{"event_uuid": "1"},{"event_uuid": "2"}', False),
    ('{"event_uuid": "1"} junk}', False),
    ("{'event_uuid': '1'}", False),
    ('[{"event_uuid": "1"}]', False),
    ('{"event_uuid": "1"', False),
    ("", False),
])
def test_only_one_strict_json_object_is_valid(spark, text, valid):
    assert spark.createDataFrame([(text,)], "line string").select(is_json_object(F.col("line"))).first()[0] is valid


@pytest.mark.parametrize("end", ["\n", "\r"])
def test_times_with_a_line_end_are_not_times(spark, end):
    row = spark.createDataFrame([("2024-01-05 10:00:00" + end,)], "t string")
    assert row.select(parse_event_time("t")).first()[0] is None


def test_an_empty_user_id_counts_as_a_user(spark):
    events = spark.createDataFrame([("1", STEPS[0], "e", "A", "", T), ("2", STEPS[0], "e", "A", None, T)], EVENT_SCHEMA)
    assert round(approx_arm_user_counts(events).first()["approx_users"]) == 1


def test_three_hundred_metrics_give_a_full_report(spark, golden_events):
    rows = [(f"m{i}", STEPS[i % 4], STEPS[i % 4 + 1]) for i in range(300)]
    table = spark.createDataFrame([*rows, ("other", "no_step", STEPS[0])], "metric_name string, denominator_step string, numerator_step string")
    assert report_for_definitions(golden_events, table).count() == 75 * experiment_report(golden_events).count()
