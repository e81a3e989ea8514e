"""Run one job from the command line.

    spark-submit cadence/__main__.py collab_pairs /data/catalog --out /data/out/collab_pairs
    python -m cadence --list

The result is written as Parquet to ``--out`` (or shown when no output is
given). Jobs that store their own outputs also write those under the folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

MODULES = (
    "approximate",
    "catalog",
    "collaboration",
    "deliveries",
    "features",
    "films",
    "graph",
    "history",
    "models",
    "profiling",
    "quality",
    "refresh",
    "similarity",
    "streams",
    "summaries",
)


def jobs() -> dict:
    """Every public job: functions of the plans modules taking (spark, base_dir)
    and otherwise only parameters with defaults."""
    found = {}
    for m in MODULES:
        mod = importlib.import_module(f"cadence.plans.{m}")
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "base_dir"] and runnable:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cadence", description="Run a catalog job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. collab_pairs")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            print(name)
        return
    if args.job not in table or not args.base_dir:
        parser.error(f"unknown job or missing base_dir: {args.job}")
    spark = SparkSession.builder.appName(f"cadence-{args.job}").getOrCreate()
    df = table[args.job](spark, args.base_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
