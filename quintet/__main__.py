"""Run one query from the command line.

    spark-submit --py-files quintet.zip --conf spark.checkpoint.dir=hdfs:///shared/work \\
        quintet/__main__.py monthly_kpis hdfs:///landing/sales --output hdfs:///reports/monthly_kpis

or ``python -m quintet <query> <folder> [--output PATH] [--format parquet|csv] [--show N]``.
Without ``--output`` the first rows are printed. The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings are those of the
launcher.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from quintet import queries


def available() -> dict:
    """Query name to function, for every public ``(spark, folder)`` job."""
    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    jobs = available()
    parser = argparse.ArgumentParser(prog="quintet", description="Run one sales-analytics query.")
    parser.add_argument("query", choices=sorted(jobs), metavar="query")
    parser.add_argument("folder", help="folder holding the landed tables (<name>.parquet)")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quintet-{args.query}").getOrCreate()
    result = jobs[args.query](spark, args.folder)
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
