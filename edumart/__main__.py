"""Run one job from the command line and publish its result.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files edumart.zip \\
        edumart/__main__.py whitespace <raw root> <output folder> [--partition-by nu_ano_censo]
    python -m edumart group_view <raw root> --show 20

Sales jobs take another current year (``--year 2023``) and can read the marts that a release published
(``--marts <folder>``).  The result becomes a new version of the table at <output folder> (see
``edumart.sources.publish``); ``--show N`` prints N rows instead of writing.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from edumart import jobs
from edumart.session import apply_recommended_conf
from edumart.sources.publish import publish


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="edumart", description="Run one edumart job over a folder of raw tables.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder holding one Parquet dataset per raw table")
    parser.add_argument("output", nargs="?", help="table folder to publish the result to")
    parser.add_argument("--partition-by", action="append", default=[], help="partition column of the output")
    parser.add_argument("--year", help="current census year of a sales job (default: the model's)")
    parser.add_argument("--marts", help="folder of published marts that a sales job reads instead of building them")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)
    if not args.output and not args.show:
        parser.error("give an output folder or --show")
    options = {name: value for name in ("year", "marts") if (value := getattr(args, name)) is not None}
    if unknown := options.keys() - inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --{' or --'.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"edumart-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = registry[args.job](spark, args.root, **options)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(publish(result, args.output, args.partition_by or None))


if __name__ == "__main__":
    main()
