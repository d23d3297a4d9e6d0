"""Property tests: random small funnels through the report and the Welch test."""

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from funnelab.operators.report import experiment_report

from conftest import by_key, expand, make_events

counts = st.lists(st.integers(min_value=0, max_value=4), min_size=5, max_size=5)
users = st.lists(st.tuples(st.sampled_from(["e1", "e2"]), st.sampled_from(["A", "B"]), counts), min_size=2, max_size=14)

SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=list(HealthCheck),
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
)


def funnel_rows(drawn):
    return [(e, a, f"u{i}", c) for i, (e, a, c) in enumerate(drawn)]


@SETTINGS
@given(users)
def test_p_values_in_unit_interval_and_repeats_ignored(spark, drawn):
    rows = expand(funnel_rows(drawn))
    once = by_key(experiment_report(make_events(spark, rows)), "experiment_uuid", "metric_name")
    twice = by_key(experiment_report(make_events(spark, rows + rows[::-1])), "experiment_uuid", "metric_name")
    assert once == twice
    for r in once.values():
        assert r["p_value"] is None or 0.0 <= r["p_value"] <= 1.0


moments = st.tuples(
    st.integers(min_value=1, max_value=500), st.floats(-5, 5), st.floats(0, 10),
    st.integers(min_value=1, max_value=500), st.floats(-5, 5), st.floats(0, 10),
)


@SETTINGS
@given(st.lists(moments, min_size=1, max_size=20))
def test_swapping_arms_negates_t_and_keeps_p(spark, rows):
    from pyspark.sql import functions as F

    from funnelab.functions.stats import student_t_two_sided_p, welch

    df = spark.createDataFrame(rows, "na long, ma double, va double, nb long, mb double, vb double")
    t1, d1 = welch(F.col("na"), F.col("ma"), F.col("va"), F.col("nb"), F.col("mb"), F.col("vb"))
    t2, d2 = welch(F.col("nb"), F.col("mb"), F.col("vb"), F.col("na"), F.col("ma"), F.col("va"))
    out = df.select(
        t1.alias("t1"), d1.alias("d1"), t2.alias("t2"), d2.alias("d2")
    ).select("*", student_t_two_sided_p("t1", "d1").alias("p1"), student_t_two_sided_p("t2", "d2").alias("p2"))
    for r in out.collect():
        if r["t1"] is None:
            assert r["t2"] is None and r["p1"] is None
            continue
        assert r["t2"] == pytest.approx(-r["t1"], rel=1e-12, abs=1e-12)
        if r["d1"] is None:
            # Squared variances below the double range: no degrees of freedom, no p-value.
            assert r["d2"] is None and r["p1"] is None and r["p2"] is None
            continue
        assert r["d2"] == pytest.approx(r["d1"], rel=1e-12)
        assert r["p2"] == pytest.approx(r["p1"], rel=1e-9, abs=1e-15)
        assert 0.0 <= r["p1"] <= 1.0


field = st.text(alphabet="ab ,-:.Z9", max_size=6)


@SETTINGS
@given(st.lists(st.lists(field, min_size=6, max_size=6), min_size=1, max_size=30))
def test_csv_lines_round_trip(spark, records):
    from funnelab.sources.export_csv import HEADER, scan_export_lines

    def encode(value):
        return f'"{value}"' if "," in value else value

    lines = [("f.csv", 1, HEADER)] + [
        ("f.csv", i + 2, ",".join(encode(v) for v in rec) + ("\r" if i % 2 else "")) for i, rec in enumerate(records)
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = sorted((tuple(r) for r in scan_export_lines(df).collect()), key=repr)
    want = sorted((tuple(v if v != "" else None for v in rec) for rec in records), key=repr)
    # A record whose fields are all empty is a line of five commas: still six fields.
    assert got == want
