"""Run one job from the command line and write its result as Parquet.

    python -m sheetflow <job> <exports folder> <output folder> [--location L]
    spark-submit --py-files sheetflow.zip sheetflow/cli.py <job> <exports folder> <output folder> [...]

``<job>`` is a job function named as ``module.function`` under
``sheetflow.plans`` or ``sheetflow.streaming`` (for example
``models.orders_model`` or ``publish.extract_publish``). The session comes
from ``spark-submit``; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

PACKAGES = ("sheetflow.plans", "sheetflow.streaming")


def resolve(name: str):
    module, _, func = name.rpartition(".")
    for package in PACKAGES:
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, func):
            return getattr(mod, func)
    raise SystemExit(f"unknown job {name!r}; use module.function under {', '.join(PACKAGES)}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sheetflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder", help="folder holding the exports, one <name>.parquet each")
    parser.add_argument("output", help="where to write the job's result as Parquet")
    parser.add_argument("--location", help="where jobs that publish or stage keep their files")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the result")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"sheetflow {args.job}").getOrCreate()
    kwargs = {}
    if args.location and "location" in inspect.signature(job).parameters:
        kwargs["location"] = args.location
    job(spark, args.folder, **kwargs).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
