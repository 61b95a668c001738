"""Run one job over a folder of tables and write its result.

    python -m churnkit list
    python -m churnkit run JOB TABLES_DIR OUTPUT [--format parquet|json|csv]

TABLES_DIR may also be a folder of JSON files: it then is the activity log.

The session comes from the usual Spark configuration (spark-submit, spark-defaults);
jobs that store tables or models write them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from churnkit.jobs import catalogue


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnkit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.command == "list":
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m churnkit list`", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"churnkit-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
