"""The report on a 14-user funnel with hand-checked results, in both linearization modes."""

import pytest

from funnelab.operators.report import experiment_report, welch_tests
from funnelab.spec import DEFAULT_SPEC, RESULT_COLUMNS

from conftest import by_key

DEFAULT = {
    ("e1", "hv2pv"): (0.5, 1.0, 4, 3, -0.930778, 2.988561, 0.420865),
    ("e1", "pv2pa"): (0.6, 0.666667, 3, 3, -0.185695, 3.957647, 0.861812),
    ("e1", "pa2op"): (0.666667, 0.75, 3, 3, -0.5, 3.2, 0.649450),
    ("e1", "op2rw"): (0.5, 0.333333, 2, 2, 1.0, 1.0, 0.5),
    ("e2", "hv2pv"): (0.3, 0.666667, 2, 2, -1.664479, 1.937012, 0.241926),
    ("e2", "pv2pa"): (0.666667, 0.75, 2, 2, -0.2, 1.854599, 0.861242),
    ("e2", "pa2op"): (1.5, 0.666667, 2, 2, 1.4, 1.854599, 0.305373),
    ("e2", "op2rw"): (0.333333, 0.5, 2, 2, -1.0, 1.0, 0.5),
}

TEXTBOOK = {
    ("e1", "hv2pv"): (0.5, 1.0, 4, 4, -1.260252, 5.979310, 0.254528),
    ("e1", "pv2pa"): (0.6, 0.666667, 3, 3, -0.5, 3.938462, 0.643718),
    ("e1", "pa2op"): (0.666667, 0.75, 3, 3, -0.213201, 3.872, 0.841923),
    ("e1", "op2rw"): (0.5, 0.333333, 2, 2, 0.447214, 1.470588, 0.711723),
    ("e2", "hv2pv"): (0.3, 0.666667, 2, 2, -1.278724, 1.809650, 0.340585),
    ("e2", "pv2pa"): (0.666667, 0.75, 2, 2, -0.447214, 1.470588, 0.711723),
    ("e2", "pa2op"): (1.5, 0.666667, 2, 2, 1.386750, 1.742268, 0.316379),
    ("e2", "op2rw"): (0.333333, 0.5, 2, 2, -0.277350, 1.742268, 0.810892),
}


def check(events, spec, expected):
    report = by_key(experiment_report(events, spec), "experiment_uuid", "metric_name")
    tests = by_key(welch_tests(events, spec), "experiment_uuid", "metric_name")
    assert set(report) == set(expected)
    for key, (val_a, val_b, n1, n2, t, dof, p) in expected.items():
        row, test = report[key], tests[key]
        assert row["val_a"] == pytest.approx(val_a, abs=1e-6)
        assert row["val_b"] == pytest.approx(val_b, abs=1e-6)
        assert (row["n_1"], row["n_2"]) == (n1, n2)
        assert test["t"] == pytest.approx(t, abs=1e-6)
        assert test["dof"] == pytest.approx(dof, abs=1e-6)
        assert row["p_value"] == pytest.approx(p, abs=1e-6)


def test_default_mode(golden_events):
    check(golden_events, DEFAULT_SPEC, DEFAULT)


def test_textbook_mode(golden_events):
    check(golden_events, DEFAULT_SPEC.replace(kappa_scope="experiment", missing="zero"), TEXTBOOK)


def test_result_schema(golden_events):
    report = experiment_report(golden_events)
    assert tuple(report.columns) == RESULT_COLUMNS
    assert [f.dataType.simpleString() for f in report.schema.fields] == [
        "string", "string", "double", "double", "bigint", "bigint", "double"
    ]


def test_kappa_is_pooled_over_all_experiments(golden_events):
    # e3 has no arm B and gets no row, yet its control users move kappa.
    without_e3 = golden_events.where("experiment_uuid <> 'e3'")
    a = by_key(experiment_report(golden_events), "experiment_uuid", "metric_name")
    b = by_key(experiment_report(without_e3), "experiment_uuid", "metric_name")
    assert a[("e1", "pv2pa")]["p_value"] != pytest.approx(b[("e1", "pv2pa")]["p_value"], abs=1e-9)
    spec = DEFAULT_SPEC.replace(kappa_scope="experiment")
    a = by_key(experiment_report(golden_events, spec), "experiment_uuid", "metric_name")
    b = by_key(experiment_report(without_e3, spec), "experiment_uuid", "metric_name")
    assert a == b
