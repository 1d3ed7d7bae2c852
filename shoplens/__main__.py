"""Command-line runner: ``python -m shoplens run <job> --input ROOT --output PATH``.

Runs one job over the tables in ROOT and writes its result as Parquet to PATH
(which must not exist yet).  ``python -m shoplens list`` prints the job names.
Spark submit options (master, resources, ``spark.checkpoint.dir`` on shared
storage for a cluster) are passed in ``PYSPARK_SUBMIT_ARGS``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shoplens.config import DEFAULT_CONF
from shoplens.plans import (ads, messages, ratings, sales, sessions, shop, storage, traffic,
                            trips, users, weblogs)
from shoplens.streaming import jobs as streams

MODULES = [sessions, shop, ads, traffic, sales, users, messages, weblogs, ratings, trips, storage,
           streams]


def jobs() -> dict:
    """Every ``run_<name>`` function of the job modules, by ``<name>``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name.removeprefix("run_")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--output", required=True, help="new folder for the Parquet result")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `list`")
    builder = SparkSession.builder.appName(f"shoplens-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    registry[args.job](spark, args.input).write.parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
