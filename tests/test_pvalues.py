"""Two-sided Student-t p-values against closed forms and independent values."""

import math

import pytest

from funnelab.functions.stats import student_t_two_sided_p

CASES = [
    (0.0, 5.0, 1.0),
    (1.0, 1.0, 0.5),
    (100.0, 1.0, 0.00636598552982),
    (2.0, 2.0, 0.183503419072),
    (2.228138851986274, 10.0, 0.05),
    (1.5, 3.7, 0.213598169202),
    (1.96, 1e6, 0.0499960676),
    (1e-4, 1e9, 0.999920211544),
]


def test_known_values(spark):
    df = spark.createDataFrame([(t, d) for t, d, _ in CASES], "t double, dof double")
    got = [r["p"] for r in df.select(student_t_two_sided_p("t", "dof").alias("p")).collect()]
    for (t, d, want), p in zip(CASES, got):
        assert p == pytest.approx(want, rel=1e-8), (t, d)


def test_far_tail_and_nulls(spark):
    df = spark.createDataFrame([(10.0, 30.0), (None, 3.0), (1.0, None), (-2.0, 2.0)], "t double, dof double")
    got = [r["p"] for r in df.select(student_t_two_sided_p("t", "dof").alias("p")).collect()]
    assert got[0] == pytest.approx(4.57525140823e-11, rel=1e-3)
    assert got[1] is None and got[2] is None
    assert got[3] == pytest.approx(1 - 2 / math.sqrt(6), rel=1e-10)


def test_closed_forms(spark):
    ts = [0.01, 0.3, 0.99, 1.0, 1.5, 7.0, 40.0]
    df = spark.createDataFrame([(t,) for t in ts], "t double")
    out = df.select(
        "t",
        student_t_two_sided_p("t", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1.0)).alias("p1"),
        student_t_two_sided_p("t", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(2.0)).alias("p2"),
    ).collect()
    for r in out:
        t = r["t"]
        assert r["p1"] == pytest.approx(2 / math.pi * math.atan(1 / t), rel=1e-10)
        assert r["p2"] == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-10)
        assert 0.0 <= r["p1"] <= 1.0
