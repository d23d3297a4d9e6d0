"""Analysis jobs over the stored events.

Each job takes a session and the folder holding the Parquet tables
(``funnel_events.parquet``, ``funnel_metrics.parquet``, ...) and returns a lazy
DataFrame.  ``experiment_report_job`` also publishes its result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelab.operators import effects
from funnelab.operators import funnel as fn
from funnelab.operators import linearized as lin
from funnelab.operators import report as rp
from funnelab.operators.journeys import time_to_convert, visit_exits
from funnelab.operators.overlap import experiment_overlap
from funnelab.sources.store import read_events, read_table
from funnelab.sources.tables import publish_results
from funnelab.spec import DEFAULT_SPEC, FunnelSpec
from funnelab.functions.stats import student_t_two_sided_p

RESULTS_TABLE = "funnelab.experiment_results"


def user_step_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.user_step_counts(read_events(spark, tables_dir))


def user_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.user_funnel(read_events(spark, tables_dir))


def metric_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.metric_pairs(fn.user_funnel(read_events(spark, tables_dir)))


def distinct_experiments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.distinct_experiments(read_events(spark, tables_dir))


def control_kappa_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lin.control_kappa_table(fn.user_funnel(read_events(spark, tables_dir)))


def linearized_user_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lin.linearized_user_funnel(fn.user_funnel(read_events(spark, tables_dir)))


def eligible_user_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lin.eligible_user_values(fn.user_funnel(read_events(spark, tables_dir)))


def arm_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.arm_conversion(fn.user_funnel(read_events(spark, tables_dir)))


def arm_moments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lin.arm_moments(fn.user_funnel(read_events(spark, tables_dir)))


def welch_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.welch_tests(read_events(spark, tables_dir))


def two_sided_p_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tests = rp.welch_tests(read_events(spark, tables_dir))
    return tests.select(
        "experiment_uuid", "metric_name", "t", "dof", student_t_two_sided_p(F.col("t"), F.col("dof")).alias("p_value")
    )


def experiment_report_job(
    spark: SparkSession, tables_dir: str, results_table: str = RESULTS_TABLE, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the report over the whole events table and replace the results table."""
    report = rp.experiment_report(read_events(spark, tables_dir), spec)
    return publish_results(spark, report, results_table)


def experiment_report_textbook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = DEFAULT_SPEC.replace(kappa_scope="experiment", missing="zero")
    return rp.experiment_report(read_events(spark, tables_dir), spec)


def experiment_report_experiment_kappa_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = DEFAULT_SPEC.replace(kappa_scope="experiment")
    return rp.experiment_report(read_events(spark, tables_dir), spec)


def experiment_report_zero_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = DEFAULT_SPEC.replace(missing="zero")
    return rp.experiment_report(read_events(spark, tables_dir), spec)


def single_experiment_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's rows for the largest experiment, kappa still pooled over all."""
    events = read_events(spark, tables_dir)
    experiment = fn.largest_experiment(events)
    if experiment is None:
        return rp.experiment_report(events).where(F.lit(False))
    return rp.single_experiment_report(events, experiment)


def report_from_metric_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report for every metric defined in the ``funnel_metrics`` table."""
    return rp.report_for_definitions(read_events(spark, tables_dir), read_table(spark, tables_dir, "funnel_metrics"))


def arm_pair_report_job(spark: SparkSession, tables_dir: str, treatment: str = "C") -> DataFrame:
    """Control 'A' against another treatment label; kappa still from arm 'A'."""
    spec = DEFAULT_SPEC.replace(treatment=treatment)
    return rp.experiment_report(read_events(spark, tables_dir), spec)



def corrected_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's p-values corrected for testing many experiments and metrics at once."""
    return effects.corrected_report(rp.experiment_report(read_events(spark, tables_dir)))


def uplift_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the treatment changes each conversion, with a 95% confidence interval."""
    return effects.uplift_intervals(read_events(spark, tables_dir))


def time_to_convert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each arm reach each step in order, and how long it takes them."""
    return time_to_convert(read_events(spark, tables_dir))


def experiment_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of experiments that share users, with a test that their arms are independent."""
    return experiment_overlap(read_events(spark, tables_dir))


def visit_exits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At which funnel step the visits of each arm end."""
    return visit_exits(read_events(spark, tables_dir))


def sequential_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each experiment's difference was settled, for results that are checked daily."""
    return effects.sequential_report(read_events(spark, tables_dir))


def fragile_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users without whom a difference would gain or lose its significance."""
    return effects.fragile_results(read_events(spark, tables_dir))
