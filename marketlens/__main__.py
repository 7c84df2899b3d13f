"""Command line: run the whole report run, or one query written out as Parquet.

    python -m marketlens run --tables /data/marketplace [--out /shared/runs/today]
    python -m marketlens query plans.demand.city_category_demand \\
        --tables /data/marketplace --out /shared/reports/demand

With ``spark-submit``, pass this file and the same arguments.  The session
comes from the environment (``spark-submit`` or a local default); the
recommended settings are applied on top.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from marketlens.plans.run import marketplace_report_run
from marketlens.session import apply_recommended_conf


def _query(path: str):
    module, _, name = path.rpartition(".")
    return getattr(importlib.import_module(f"marketlens.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="ingest, all reports and the classifier job, resumably")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="output folder (default: under spark.checkpoint.dir)")
    one = sub.add_parser("query", help="one query, written as Parquet")
    one.add_argument("function",
                     help="dotted path below marketlens, e.g. plans.demand.city_category_demand")
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("marketlens").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "run":
        marketplace_report_run(spark, args.tables, args.out).show(truncate=False)
    else:
        _query(args.function)(spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
