"""Command-line entry point for running the jobs with ``spark-submit``.

    spark-submit --py-files funnelab.zip funnelab/cli.py report --tables /data/tables --results shop.ab_results
    spark-submit ... funnelab/cli.py refresh --landed /landing/reviews --csv /exports --events shop.events \\
        --results shop.ab_results --quarantine /quarantine
    spark-submit ... funnelab/cli.py land --source /messages --format parquet --out /landing/reviews \\
        --checkpoint /checkpoints/landing

The session comes from ``spark-submit`` (master, resources, catalog); nothing
here overrides the cluster's configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from funnelab.spec import DEFAULT_SPEC


def _spec(args: argparse.Namespace):
    return DEFAULT_SPEC.replace(
        kappa_scope=args.kappa_scope, missing=args.missing, control=args.control, treatment=args.treatment
    )


def _add_spec_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--kappa-scope", default="pooled", choices=["pooled", "experiment"])
    parser.add_argument("--missing", default="compat", choices=["compat", "zero"])
    parser.add_argument("--control", default="A")
    parser.add_argument("--treatment", default="B")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelab", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="compute the experiment report from stored events and publish it")
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding funnel_events.parquet")
    source.add_argument("--events-table", help="catalog table of stored events")
    report.add_argument("--results", required=True, help="results table to replace")
    report.add_argument("--location", help="folder of the results table (default: below the warehouse)")
    _add_spec_options(report)

    refresh = sub.add_parser("refresh", help="load landed JSON, then CSV exports, then publish the report")
    refresh.add_argument("--landed", required=True)
    refresh.add_argument("--csv", required=True)
    refresh.add_argument("--csv-glob", default="*.csv")
    refresh.add_argument("--events", required=True, help="events table (created if absent)")
    refresh.add_argument("--results", required=True)
    refresh.add_argument("--quarantine")
    refresh.add_argument("--location", help="folder of the results table")
    _add_spec_options(refresh)

    land = sub.add_parser("land", help="land raw messages as text in 5-minute window folders")
    land.add_argument("--source", required=True)
    land.add_argument("--format", default="parquet")
    land.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="an option of the source; may be repeated")
    land.add_argument("--out", required=True)
    land.add_argument("--checkpoint", required=True)
    land.add_argument("--window-seconds", type=int, default=300)
    land.add_argument("--processing-time", help="run continuously with this trigger interval instead of once")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"funnelab-{args.command}").getOrCreate()
    if args.command == "report":
        from funnelab.operators.report import experiment_report
        from funnelab.sources.store import read_events
        from funnelab.sources.tables import publish_results, read_events_table

        events = read_events(spark, args.tables) if args.tables else read_events_table(spark, args.events_table)
        published = publish_results(spark, experiment_report(events, _spec(args)), args.results, args.location)
        print(f"published {published.count()} rows to {args.results}")
    elif args.command == "refresh":
        from funnelab.plans.refresh import refresh_events_and_report

        published = refresh_events_and_report(
            spark, args.landed, args.csv, args.events, args.results, args.quarantine, args.location,
            csv_glob=args.csv_glob, spec=_spec(args),
        )
        print(f"published {published.count()} rows to {args.results}")
    elif args.command == "land":
        from funnelab.streaming.landing import land_messages, message_stream

        query = land_messages(
            message_stream(spark, args.source, args.format, dict(x.split("=", 1) for x in args.option)), args.out, args.checkpoint, args.window_seconds,
            available_now=args.processing_time is None, processing_time=args.processing_time,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
