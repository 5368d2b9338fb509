"""Run one job from the command line.

    python -m forgeline list
    python -m forgeline run <job> <tables_dir> [--show N] [--output PATH] [--master URL]

``tables_dir`` holds the raw tables as ``<name>.parquet``.  ``--output``
writes the result as Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from forgeline.jobs import JOBS
from forgeline.session import configure


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forgeline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    run.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0

    builder = SparkSession.builder.appName(f"forgeline-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = configure(builder.getOrCreate())
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
