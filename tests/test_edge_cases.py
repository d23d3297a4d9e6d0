"""Degenerate inputs: the report keeps going and marks what it cannot compute."""

import datetime as dt

import pytest

from funnelab.operators.funnel import user_funnel
from funnelab.operators.report import experiment_report, welch_tests
from funnelab.spec import RESULT_COLUMNS

from conftest import GOLDEN, T0, by_key, expand, make_events


def report_of(spark, funnel_rows, extra=()):
    return by_key(experiment_report(make_events(spark, expand(funnel_rows) + list(extra))), "experiment_uuid", "metric_name")


def test_arm_without_numerator_events_has_null_conversion(spark):
    rows = [("x", "A", "a1", [2, 1, 0, 0, 0]), ("x", "A", "a2", [1, 1, 0, 0, 0]),
            ("x", "B", "b1", [2, 0, 0, 0, 0]), ("x", "B", "b2", [3, 0, 0, 0, 0])]
    r = report_of(spark, rows)[("x", "hv2pv")]
    assert r["val_b"] is None and r["val_a"] == pytest.approx(2 / 3)
    assert (r["n_1"], r["n_2"]) == (2, 2)


def test_single_user_arm_has_null_p_value(spark):
    rows = [("x", "A", "a1", [2, 1, 0, 0, 0]), ("x", "A", "a2", [1, 1, 0, 0, 0]), ("x", "B", "b1", [2, 1, 0, 0, 0])]
    r = report_of(spark, rows)[("x", "hv2pv")]
    assert r["n_2"] == 1 and r["p_value"] is None


def test_zero_variance_in_both_arms_has_null_p_value(spark):
    rows = [("x", "A", "a1", [2, 1, 0, 0, 0]), ("x", "A", "a2", [2, 1, 0, 0, 0]),
            ("x", "B", "b1", [2, 1, 0, 0, 0]), ("x", "B", "b2", [2, 1, 0, 0, 0])]
    r = report_of(spark, rows)[("x", "hv2pv")]
    assert (r["n_1"], r["n_2"]) == (2, 2) and r["p_value"] is None
    t = by_key(welch_tests(make_events(spark, expand(rows))), "experiment_uuid", "metric_name")[("x", "hv2pv")]
    assert t["var_a"] == 0.0 and t["var_b"] == 0.0 and t["t"] is None


def test_other_labels_and_unknown_steps_change_nothing(spark):
    base = report_of(spark, GOLDEN)
    # Made-up noise rows: wrong-case and padded labels, an unknown step.
    noise = [
        ("n1", "homepage_viewed", "e1", "a", "a1", T0),
        ("n2", "checkout_started", "e1", "A", "a1", T0),
        ("n3", "Product_Viewed", "e1", "B", "b1", T0),
        ("n4", "product_viewed", "e1", "B ", "b1", T0),
    ]
    assert report_of(spark, GOLDEN, noise) == base


def test_user_in_both_arms_counts_in_both(spark):
    rows = [("x", "A", "u", [1, 1, 0, 0, 0]), ("x", "A", "a2", [2, 1, 0, 0, 0]),
            ("x", "B", "u", [1, 0, 0, 0, 0]), ("x", "B", "b2", [3, 1, 0, 0, 0])]
    r = report_of(spark, rows)[("x", "hv2pv")]
    assert (r["n_1"], r["n_2"]) == (2, 2)


def test_null_experiment_moves_kappa_but_gets_no_row(spark):
    extra = [(f"z{i}", "product_viewed" if i % 3 else "homepage_viewed", None, "A", "zz", T0) for i in range(9)]
    base = report_of(spark, GOLDEN)
    moved = report_of(spark, GOLDEN, extra)
    assert set(moved) == set(base)
    assert moved[("e1", "hv2pv")]["p_value"] != pytest.approx(base[("e1", "hv2pv")]["p_value"], abs=1e-9)


def test_step_with_only_null_ids_counts_zero(spark):
    rows = [(None, "homepage_viewed", "x", "A", "u", T0), ("p1", "product_viewed", "x", "A", "u", T0)]
    f = user_funnel(make_events(spark, rows)).collect()
    assert len(f) == 1
    assert f[0]["homepage_viewed"] == 0 and f[0]["product_viewed"] == 1 and f[0]["order_placed"] is None


def test_id_under_two_experiments_counts_in_both(spark):
    rows = [("same", "homepage_viewed", "x", "A", "u", T0), ("same", "homepage_viewed", "y", "A", "u", T0)]
    f = by_key(user_funnel(make_events(spark, rows)), "experiment_uuid")
    assert f[("x",)]["homepage_viewed"] == 1 and f[("y",)]["homepage_viewed"] == 1


def test_no_events_gives_empty_report_with_schema(spark):
    empty = make_events(spark, [])
    report = experiment_report(empty)
    assert report.count() == 0 and tuple(report.columns) == RESULT_COLUMNS


def test_duplicates_and_order_do_not_matter(spark):
    rows = expand(GOLDEN)
    base = report_of(spark, GOLDEN)
    shuffled = list(reversed(rows)) + rows[::2]
    assert by_key(experiment_report(make_events(spark, shuffled)), "experiment_uuid", "metric_name") == base


def test_late_event_times_do_not_matter(spark):
    rows = expand(GOLDEN)
    late = [r[:5] + (r[5] + dt.timedelta(days=40 * (i % 2)),) for i, r in enumerate(rows)]
    assert by_key(experiment_report(make_events(spark, late)), "experiment_uuid", "metric_name") == report_of(spark, GOLDEN)


def test_control_kappa_lists_every_metric_without_events(spark):
    from funnelab.operators.linearized import control_kappa_table

    rows = control_kappa_table(user_funnel(make_events(spark, []))).collect()
    assert sorted(r["metric_name"] for r in rows) == ["hv2pv", "op2rw", "pa2op", "pv2pa"]
    assert all(r["kappa"] is None and r["sum_x"] is None for r in rows)
