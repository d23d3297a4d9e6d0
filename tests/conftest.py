"""Shared fixtures: one local Spark session and small hand-built event tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from funnelab.session import CHECKPOINT_DIR_KEY, local_session
from funnelab.spec import EVENT_SCHEMA, STEPS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Golden funnel: (experiment, arm, user, event counts per step in funnel order).
GOLDEN = [
    ("e1", "A", "a1", [4, 2, 1, 1, 1]),
    ("e1", "A", "a2", [2, 1, 1, 0, 0]),
    ("e1", "A", "a3", [2, 0, 0, 0, 0]),
    ("e1", "A", "a4", [2, 2, 1, 1, 0]),
    ("e1", "B", "b1", [3, 3, 2, 2, 1]),
    ("e1", "B", "b2", [2, 2, 1, 1, 0]),
    ("e1", "B", "b3", [1, 0, 0, 0, 0]),
    ("e1", "B", "b4", [0, 1, 1, 0, 0]),
    ("e1", "C", "c1", [9, 9, 0, 0, 0]),
    ("e2", "A", "a1", [5, 1, 1, 2, 1]),
    ("e2", "A", "a5", [5, 2, 1, 1, 0]),
    ("e2", "B", "b5", [2, 1, 1, 1, 0]),
    ("e2", "B", "b6", [4, 3, 2, 1, 1]),
    ("e3", "A", "a6", [5, 2, 3, 1, 1]),
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{scale}")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores=4, shuffle_partitions=4, app="funnelab-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.conf.set(CHECKPOINT_DIR_KEY, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def expand(funnel_rows, start=T0, minutes=1):
    """Events for a funnel table: ids '<experiment>-<user>-<step index>-<k>'."""
    rows = []
    n = 0
    for experiment, arm, user, counts in funnel_rows:
        for i, count in enumerate(counts):
            for k in range(count):
                n += 1
                rows.append(
                    (f"{experiment}-{user}-{i}-{k}", STEPS[i], experiment, arm, user, start + dt.timedelta(minutes=n * minutes))
                )
    return rows


def make_events(spark: SparkSession, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


@pytest.fixture()
def golden_events(spark):
    rows = expand(GOLDEN)
    # The first three deliveries arrive twice.
    return make_events(spark, rows[:3] + rows)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}
