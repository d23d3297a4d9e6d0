"""Schemas, funnel steps, metric definitions and analysis options.

Everything here is plain configuration: the names of the funnel steps, the
ratio metrics built from them and the knobs that choose between the two
linearization variants.  Operators take a ``FunnelSpec`` so that step lists,
arm labels and metric definitions are parameters rather than constants.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five funnel steps of the store, in funnel order.
STEPS: tuple[str, ...] = (
    "homepage_viewed",
    "product_viewed",
    "product_added_to_cart",
    "order_placed",
    "review_written",
)

# Adjacent-step ratio metrics: (metric name, denominator step, numerator step).
ADJACENT_METRICS: tuple[tuple[str, str, str], ...] = (
    ("hv2pv", "homepage_viewed", "product_viewed"),
    ("pv2pa", "product_viewed", "product_added_to_cart"),
    ("pa2op", "product_added_to_cart", "order_placed"),
    ("op2rw", "order_placed", "review_written"),
)

EVENT_COLUMNS: tuple[str, ...] = (
    "event_uuid",
    "event_name",
    "experiment_uuid",
    "experiment_group",
    "user_uuid",
    "event_ts",
)

EVENT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS[:-1]]
    + [T.StructField("event_ts", T.TimestampType(), True)]
)

# The six event fields as raw text, as they appear in CSV exports and JSON lines.
RAW_EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS])

EVENT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in EVENT_SCHEMA.fields)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("experiment_uuid", T.StringType(), True),
        T.StructField("metric_name", T.StringType(), True),
        T.StructField("val_a", T.DoubleType(), True),
        T.StructField("val_b", T.DoubleType(), True),
        T.StructField("n_1", T.LongType(), True),
        T.StructField("n_2", T.LongType(), True),
        T.StructField("p_value", T.DoubleType(), True),
    ]
)
RESULT_COLUMNS: tuple[str, ...] = tuple(f.name for f in RESULT_SCHEMA.fields)

KAPPA_SCOPES = ("pooled", "experiment")
MISSING_RULES = ("compat", "zero")


@dataclass(frozen=True)
class Metric:
    """A ratio metric: numerator-step events over denominator-step events."""

    name: str
    denominator: str
    numerator: str


@dataclass(frozen=True)
class FunnelSpec:
    """What the report compares and how it linearizes ratio metrics.

    ``kappa_scope``: ``"pooled"`` takes the control ratio over the control arm of
    every experiment together; ``"experiment"`` takes it within each experiment.

    ``missing``: ``"compat"`` gives a user with a denominator but no numerator
    event the value 0 and leaves users without a denominator out of the test;
    ``"zero"`` counts a missing step as 0 events, so every user with either step
    takes part.  ``kappa_scope="experiment", missing="zero"`` is the consistent
    linearization of ratio metrics; the defaults reproduce the historical report.
    """

    steps: tuple[str, ...] = STEPS
    metrics: tuple[Metric, ...] = field(
        default_factory=lambda: tuple(Metric(*m) for m in ADJACENT_METRICS)
    )
    control: str = "A"
    treatment: str = "B"
    kappa_scope: str = "pooled"
    missing: str = "compat"

    def __post_init__(self) -> None:
        if self.kappa_scope not in KAPPA_SCOPES:
            raise ValueError(f"kappa_scope must be one of {KAPPA_SCOPES}, got {self.kappa_scope!r}")
        if self.missing not in MISSING_RULES:
            raise ValueError(f"missing must be one of {MISSING_RULES}, got {self.missing!r}")
        if len(set(self.steps)) != len(self.steps):
            raise ValueError("steps must be distinct")
        names = [m.name for m in self.metrics]
        if len(set(names)) != len(names):
            raise ValueError("metric names must be distinct")
        for m in self.metrics:
            for step in (m.denominator, m.numerator):
                if step not in self.steps:
                    raise ValueError(f"metric {m.name} uses unknown step {step!r}")

    def replace(self, **changes) -> "FunnelSpec":
        values = {
            "steps": self.steps,
            "metrics": self.metrics,
            "control": self.control,
            "treatment": self.treatment,
            "kappa_scope": self.kappa_scope,
            "missing": self.missing,
        }
        values.update(changes)
        return FunnelSpec(**values)


DEFAULT_SPEC = FunnelSpec()


def step_pair_metrics(definitions: DataFrame) -> tuple[Metric, ...]:
    """One metric for each pair of steps that the definitions use, named ``denominator/numerator``.

    However many metrics are defined, there are at most as many of these as
    pairs of funnel steps.  Definitions with other steps are left out.
    """
    known = F.col("denominator_step").isin(*STEPS) & F.col("numerator_step").isin(*STEPS)
    pairs = definitions.where(known).select("denominator_step", "numerator_step").distinct().collect()
    return tuple(Metric(f"{x}/{y}", x, y) for x, y in sorted(map(tuple, pairs)))
