"""Run one job from the command line.

    python -m tabflow JOB DATA_DIR [--rows N] [--output PATH]
    spark-submit --py-files tabflow.zip tabflow/__main__.py JOB DATA_DIR

``DATA_DIR`` is a folder of ``<table>.parquet`` files. The result is shown
(``--rows``) or written as Parquet to a new folder (``--output``).
``python -m tabflow --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from tabflow.plans.registry import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabflow", description="Run a tabflow job.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:38s} {summary}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tabflow-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
