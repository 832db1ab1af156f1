"""Run one job from the command line.

    python -m shopstar <job> <folder with the tables> [--show N] [--out PATH]
    spark-submit shopstar/__main__.py <job> <folder> --out s3a://bucket/results/<job>

With ``--out`` the result is written as Parquet; otherwise the first rows are
printed. ``python -m shopstar --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shopstar import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopstar", description="Run one shopstar job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding <name>.parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.root or args.job not in job_names():
        parser.error("give a job from --list and the folder holding the tables")
    spark = SparkSession.builder.appName(f"shopstar-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
