"""Approximate counts, the cumulative report and A/A calibration."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from funnelab.operators import calibration, cumulative, monitoring
from funnelab.operators.report import experiment_report
from funnelab.spec import DEFAULT_SPEC
from funnelab.sources.store import read_events

from conftest import GOLDEN, T0, by_key, expand, make_events, sf_dir


def test_approx_counts_within_five_percent(spark):
    events = read_events(spark, sf_dir("0.01"))
    approx = by_key(monitoring.approx_arm_user_counts(events), "experiment_uuid", "experiment_group")
    exact = by_key(
        events.groupBy("experiment_uuid", "experiment_group").agg(F.count_distinct("user_uuid").alias("n")),
        "experiment_uuid", "experiment_group",
    )
    assert approx.keys() == exact.keys()
    for k, row in exact.items():
        assert abs(approx[k]["approx_users"] - row["n"]) <= 0.05 * row["n"]
        assert (approx[k]["approx_users"] == 0) == (row["n"] == 0)
    steps = monitoring.approx_step_event_counts(events)
    truth = events.groupBy("experiment_uuid", "experiment_group", "event_name").agg(
        F.count_distinct("event_uuid").alias("n"))
    keys = ["experiment_uuid", "experiment_group", "event_name"]
    got = {tuple(r[k] for k in keys): r["approx_events"] for r in steps.collect()}
    want = {tuple(r[k] for k in keys): r["n"] for r in truth.collect()}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n and (got[k] == 0) == (n == 0)


def test_cumulative_matches_report_per_day(spark):
    rows = expand(GOLDEN, minutes=60 * 7)
    events = make_events(spark, rows + [("nt", "homepage_viewed", "e1", "A", "a1", None)])
    got = cumulative.cumulative_daily_report(events)
    dates = sorted({r[5].date() for r in rows})
    by_date = {}
    for r in got.collect():
        by_date.setdefault(r["as_of"], {})[(r["experiment_uuid"], r["metric_name"])] = r
    for day in dates:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        brute = experiment_report(make_events(spark, [r for r in rows if r[5] < end]))
        want = {(r[0], r[1]): r for r in brute.collect()}
        have = by_date.get(day, {})
        assert have.keys() == want.keys(), day
        for k in want:
            for c in ("val_a", "val_b", "n_1", "n_2", "p_value"):
                if want[k][c] is None:
                    assert have[k][c] is None
                else:
                    assert have[k][c] == pytest.approx(want[k][c], rel=1e-9, abs=1e-12)


def test_aa_calibration_rejects_about_alpha(spark):
    rng = random.Random(7)
    funnel = []
    for i in range(400):
        hv = rng.randint(1, 4)
        pv = sum(rng.random() < 0.5 for _ in range(hv))
        funnel.append(("x", "A", f"u{i}", [hv, pv, 0, 0, 0]))
    events = make_events(spark, expand(funnel))
    out = {r["metric_name"]: r for r in calibration.aa_calibration(events, iterations=200).collect()}
    row = out["hv2pv"]
    assert row["splits"] == 200
    assert 0.01 <= row["rejection_rate"] <= 0.15
    assert 0.3 <= row["mean_p_value"] <= 0.7


def test_calibration_tests_each_split_like_a_report(spark):
    """One split, tested in plain Python with every user's own value."""
    from funnelab.functions.stats import student_t_two_sided_p

    rng = random.Random(3)
    funnel = [("x", "A", f"u{i}", [rng.randint(1, 5), rng.randint(0, 4), 0, 0, 0]) for i in range(60)]
    funnel += [("x", "B", "other", [50, 1, 0, 0, 0]), ("y", "A", "v", [3, 2, 0, 0, 0])]
    row = by_key(calibration.aa_calibration(make_events(spark, expand(funnel)), iterations=1, seed=5), "experiment_uuid", "metric_name")[("x", "hv2pv")]
    control = [(e, u, counts[0], counts[1]) for e, arm, u, counts in funnel if arm == "A"]
    kappa = sum(y for *_, y in control) / sum(x for *_, x, _ in control)
    users = spark.createDataFrame([c[:2] for c in control], "experiment_uuid STRING, user_uuid STRING")
    dealt = users.withColumn("bucket", F.expr("pmod(xxhash64(experiment_uuid, user_uuid, 5), 256)"))
    halves = {(r[0], r[1]): r["half"] for r in dealt.withColumn("half", F.expr("pmod(xxhash64(experiment_uuid, bucket, 0, 5), 2)")).collect()}
    sides = [[y - kappa * x if y else 0.0 for e, u, x, y in control if e == "x" and halves[e, u] == half] for half in (0, 1)]
    spread = [statistics.variance(v) / len(v) for v in sides]
    t = (statistics.mean(sides[0]) - statistics.mean(sides[1])) / sum(spread) ** 0.5
    dof = sum(spread) ** 2 / sum(s * s / (len(v) - 1) for s, v in zip(spread, sides))
    expected = spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(dof))).first()[0]
    assert row["splits"] == 1 and row["mean_p_value"] == pytest.approx(expected, rel=1e-9)


def test_sample_ratio_mismatch(spark):
    import math

    from funnelab.operators.quality import sample_ratio_mismatch

    rows = []
    for arm, n in (("A", 60), ("B", 40)):
        rows += [(f"{arm}{i}", "homepage_viewed", "x", arm, f"{arm}{i}", T0) for i in range(n)]
    rows += [("y1", "homepage_viewed", "y", "A", "u1", T0), ("y2", "homepage_viewed", "y", "A", "u1", T0),
             ("y3", "homepage_viewed", "y", "B", "u2", T0), ("c", "homepage_viewed", "y", "C", "u3", T0)]
    got = by_key(sample_ratio_mismatch(make_events(spark, rows)), "experiment_uuid")
    x = got[("x",)]
    assert (x["users_a"], x["users_b"]) == (60, 40)
    assert x["chi_square"] == pytest.approx(4.0)
    assert x["p_value"] == pytest.approx(math.erfc(math.sqrt(4.0 / 2)), rel=1e-10)
    y = got[("y",)]
    assert (y["users_a"], y["users_b"], y["chi_square"], y["p_value"]) == (1, 1, 0.0, 1.0)


def test_injected_uplift_is_detected(spark):
    # Made-up experiment: arm B converts homepage views to product views at 0.7, arm A at 0.4.
    rng = random.Random(11)
    funnel = []
    for arm, rate in (("A", 0.4), ("B", 0.7)):
        for i in range(300):
            hv = rng.randint(1, 3)
            pv = sum(rng.random() < rate for _ in range(hv))
            funnel.append(("x", arm, f"{arm}{i}", [hv, pv, 0, 0, 0]))
    events = make_events(spark, expand(funnel))
    spec = DEFAULT_SPEC.replace(kappa_scope="experiment", missing="zero")
    row = by_key(experiment_report(events, spec), "experiment_uuid", "metric_name")[("x", "hv2pv")]
    assert row["val_b"] > row["val_a"] and row["p_value"] < 1e-6
    aa = {r["metric_name"]: r for r in calibration.aa_calibration(events.where("experiment_group = 'A'"), spec, 100).collect()}
    assert aa["hv2pv"]["rejection_rate"] <= 0.15


def test_validation_writes_a_clean_and_a_quarantine_table(spark, scratch):
    from funnelab.operators.quality import write_validated

    rows = [("1", "order_placed", "e", "A", "u", T0), ("2", "Order_Placed", "e", "A", "u", T0), (None, "order_placed", "e", "A", "u", T0)]
    clean, quarantine = write_validated(make_events(spark, rows), f"{scratch}/validated")
    assert [r["event_uuid"] for r in clean.collect()] == ["1"]
    assert sorted(r["problem"] for r in quarantine.collect()) == ["null_field", "unknown_step"]
    assert spark.read.parquet(f"{scratch}/validated/passed=true").count() == 1
