"""Command-line entry points for the layer jobs, one per job.

    spark-submit -m tierline raw --feed car --landing /data/landing/car_feed.parquet
    spark-submit -m tierline trusted --feed car
    spark-submit -m tierline refined
    python -m tierline report late_arrivals --data-dir /data/landing --out /data/reports/late

Each job reads the table the previous one wrote.  The session comes from the
environment (spark-submit / spark-defaults); nothing here sets Spark options.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tierline.plans import layers
from tierline.plans.layers import REFINED_TABLE, TRUSTED_TABLES

REPORT_MODULES = ("quality", "duplicates", "vehicles", "approx", "landing", "catalog", "similarity")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tierline")
    sub = parser.add_subparsers(dest="job", required=True)
    raw = sub.add_parser("raw", help="landing Parquet to raw_vehicles.<feed>s")
    raw.add_argument("--feed", choices=["car", "bike"], required=True)
    raw.add_argument("--landing", required=True)
    raw.add_argument("--format", default="parquet", help="json for a folder of whole-file documents")
    trusted = sub.add_parser("trusted", help="raw table to trusted_vehicles.<feed>s")
    trusted.add_argument("--feed", choices=["car", "bike"], required=True)
    trusted.add_argument("--source", help="raw table, if not the feed's own")
    refined = sub.add_parser("refined", help="trusted tables to refined_analytics.vehicles")
    refined.add_argument("--bikes", default=TRUSTED_TABLES["bike"])
    refined.add_argument("--cars", default=TRUSTED_TABLES["car"])
    refined.add_argument("--table", default=REFINED_TABLE)
    for job in (raw, trusted):
        job.add_argument("--table", help="where to write, also catalog.namespace.table")
    report = sub.add_parser("report", help="run a named report and write it as Parquet")
    report.add_argument("name")
    report.add_argument("--data-dir", required=True)
    report.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tierline-{args.job}").getOrCreate()
    if args.job == "raw":
        layers.run_raw(spark, args.landing, args.feed, table=args.table, landing_format=args.format)
    elif args.job == "trusted":
        layers.run_trusted(spark, args.feed, source=args.source, table=args.table)
    elif args.job == "refined":
        layers.run_refined(spark, args.bikes, args.cars, args.table)
    else:
        from tierline.sinks.files import write_files

        for module in REPORT_MODULES:
            plans = importlib.import_module(f"tierline.plans.{module}")
            if hasattr(plans, args.name):
                # The default mode refuses an existing output folder rather than replacing it.
                write_files(getattr(plans, args.name)(spark, args.data_dir), args.out)
                break
        else:
            parser.error(f"unknown report {args.name!r}")


if __name__ == "__main__":
    main()
