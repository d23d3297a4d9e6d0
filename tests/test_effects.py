"""Corrected p-values and uplift intervals, on hand-computed values."""

import datetime as dt
import math
import random

import pytest

from funnelab.operators import effects
from funnelab.operators.effects import corrected_report, uplift_intervals

from conftest import T0, by_key, expand, make_events


def test_corrected_p_values(spark):
    p_values = [0.01, 0.04, 0.04, 0.5, None]
    rows = [(f"e{i}", "m", 0.1, 0.2, p) for i, p in enumerate(p_values)]
    report = spark.createDataFrame(rows, "experiment_uuid string, metric_name string, val_a double, val_b double, p_value double")
    got = {r["experiment_uuid"]: (r["q_value"], r["significant"]) for r in corrected_report(report).collect()}
    # Four tests: 0.01 * 4 / 1, 0.04 * 4 / 3 for both equal values, 0.5 * 4 / 4.
    assert got["e0"] == (pytest.approx(0.04), True)
    assert got["e1"] == got["e2"] == (pytest.approx(0.16 / 3), False)
    assert got["e3"] == (pytest.approx(0.5), False) and got["e4"] == (None, None)


def test_uplift_interval(spark):
    # Arm A: x = 2, 2 and y = 1, 0, so r = 1/4 and v = 2 * (0.25 + 0.25) / 16.  Arm B: every user has y / x = 1/2.
    users = [("e", "A", "a1", [2, 1, 0, 0, 0]), ("e", "A", "a2", [2, 0, 0, 0, 0]), ("e", "B", "b1", [2, 1, 0, 0, 0]), ("e", "B", "b2", [4, 2, 0, 0, 0])]
    row = uplift_intervals(make_events(spark, expand(users))).where("metric_name = 'hv2pv'").first()
    assert (row["n_1"], row["n_2"], row["val_a"], row["val_b"], row["diff"]) == (2, 2, 0.25, 0.5, 0.25)
    assert row["high"] - row["diff"] == pytest.approx(1.959964 * 0.25) and row["diff"] - row["low"] == pytest.approx(1.959964 * 0.25)


def shop(seed, users, experiment="e", days=6):
    """Made-up events of two arms over some days; arm B converts a little better."""
    rng, rows = random.Random(seed), []
    for i in range(users):
        arm, first = "AB"[i % 2], rng.randrange(days)
        for k in range(rng.randint(1, 3)):
            at = T0 + dt.timedelta(days=first + rng.randrange(days - first), minutes=rng.randrange(1000))
            rows.append((f"{experiment}h{i}-{k}", "homepage_viewed", experiment, arm, f"u{i}", at))
            if rng.random() < (0.45 if arm == "A" else 0.62):
                rows.append((f"{experiment}p{i}-{k}", "product_viewed", experiment, arm, f"u{i}", at + dt.timedelta(minutes=1)))
    return rows


def significant(row):
    return bool(row) and row["low"] is not None and (row["low"] > 0 or row["high"] < 0)


def test_fragile_results_match_removing_each_user(spark):
    rows = shop(3, 160)
    # An account that looks but never goes on hides the difference between the arms.
    rows += [(f"bot{k}", "homepage_viewed", "e", "B", "bot", T0) for k in range(70)]
    rows += [(f"x{k}", "product_viewed", "e", arm, "both", T0) for k, arm in enumerate("ABAABBB")] + [("n", "homepage_viewed", "e", "A", None, T0)]
    rows += [("y", "order_placed", "f", "A", "solo", T0), ("z", "product_added_to_cart", "f", "A", "solo", T0), ("w", "product_added_to_cart", "f", "B", "v", T0)]
    key = "experiment_uuid", "metric_name"
    before, wanted = by_key(effects.uplift_intervals(make_events(spark, rows)), *key), {}
    users = sorted({r[4] for r in rows if r[4]})
    tagged = [(*(u if i == 2 else x for i, x in enumerate(r)),) for u in users for r in rows if r[2] == "e" and r[4] != u]
    less = by_key(effects.uplift_intervals(make_events(spark, tagged)), *key)
    for (experiment, metric), row in before.items():
        for user in users if experiment == "e" else ():
            other = less.get((user, metric))
            if significant(row) != significant(other):
                wanted[experiment, metric, user] = (significant(row), pytest.approx(row["diff"]), other and pytest.approx(other["diff"]))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in effects.fragile_results(make_events(spark, rows * 2)).collect()}
    assert found == wanted and len(found) > 0


def test_sequential_report_matches_daily_intervals(spark):
    rows = shop(5, 700) + shop(6, 40, "small")
    events, daily = make_events(spark, rows), {}
    for day in range(6):
        upto = events.where(events.event_ts < T0 + dt.timedelta(days=day + 1))
        for r in effects.uplift_intervals(upto).where("n_1 >= 30 and n_2 >= 30 and high > low").collect():
            v = ((r.high - r.low) / 2 / effects.Z_95) ** 2
            p = math.sqrt((v + 0.0025) / v) * math.exp(-0.0025 * r.diff**2 / (2 * v * (v + 0.0025)))
            daily.setdefault((r.experiment_uuid, r.metric_name), []).append(((T0 + dt.timedelta(days=day)).date(), r.diff, p))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in effects.sequential_report(events).collect()}
    assert set(found) == set(daily) and any(x[0] for x in found.values())
    for cell, days in daily.items():
        decided = next(((d, diff) for d, diff, p in days if p <= 0.05), (None, days[-1][1]))
        assert found[cell] == (decided[0], pytest.approx(decided[1]), pytest.approx(min(1, *(p for _, _, p in days))))
