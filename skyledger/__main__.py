"""Command line: run one job over a data folder and show or store its result.

    python -m skyledger list
    python -m skyledger rainfall_patterns /data/climate --show 20
    python -m skyledger daily_facts /data/climate --output /shared/out/daily_facts --format parquet
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder of the stored Parquet tables")
    parser.add_argument("--master", default=None, help="Spark master; default: the launcher's setting")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; run 'list'")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"skyledger {args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    for kv in args.conf:
        key, _, value = kv.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        w = result.write.mode("error")
        if args.format == "csv":
            w = w.option("header", True)
        w.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
