"""Run one job from the command line and write its result as Parquet.

    python -m corvane <job> <data_dir> <output_dir> [--master local[8]]
    python -m corvane --list

Jobs are the functions of ``corvane.plans`` that take a session and a data
set folder.  The session's ``spark.checkpoint.dir`` must name a folder the
cluster shares (pass it with ``--conf``) unless the master is local.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("catalog", "corating", "ratings", "names", "graph", "approx", "learn")


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"corvane.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "data_dir"] \
                    and not fname.startswith("_"):
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m corvane")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("need a job from --list, a data folder and an output folder")
    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"corvane-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    available[args.job](spark, args.data_dir).write.parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
