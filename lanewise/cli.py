"""Run a job from the command line.

    python -m lanewise JOB FOLDER [--out PATH] [--show N]

JOB is any job of `lanewise.plans` (for example daily_trend_report) and
FOLDER the dataset folder holding the raw tables.  With --out the result is
written there as Parquet; otherwise the first N rows are shown.
"""

import argparse
import inspect

from pyspark.sql import SparkSession

from lanewise.plans import distributions, failures, geo, lanes, models, quality, readings, streams, trends

_MODULES = [readings, quality, trends, distributions, geo, failures, lanes, models, streams]


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, folder)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="lanewise", description="Run a lanewise job on a dataset folder.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the raw tables as Parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lanewise-{args.job}").getOrCreate()
    df = available[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
