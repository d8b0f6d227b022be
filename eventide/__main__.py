"""Run a job by name: python -m eventide <job> <data_dir> [--show N] [--out PATH] [--list]."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventide.plans.registry import JOBS


def main() -> None:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    parser.add_argument("--list", action="store_true", help="list job names")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    spark = SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
