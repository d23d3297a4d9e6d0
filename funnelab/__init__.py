"""funnelab: A/B experiment analysis of conversion funnels on Spark.

Events of an online store's purchase funnel land from CSV exports and a
message stream into one table partitioned by experiment.  The report compares
step-to-step conversion between a control and a treatment arm for every
experiment and metric at once, using ratio-metric linearization and Welch's
t-test, in one distributed DataFrame plan.
"""

from funnelab.spec import DEFAULT_SPEC, FunnelSpec, Metric

__all__ = ["DEFAULT_SPEC", "FunnelSpec", "Metric"]
