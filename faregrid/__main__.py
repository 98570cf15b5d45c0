"""Run one job from the command line.

    spark-submit faregrid/__main__.py monthly_trip_summary /data/input --warehouse s3://bucket/warehouse
    python -m faregrid top_routes /data/input --show 20

The job's result is counted (every row computed) and, with ``--show``, its
first rows are printed.  Jobs that store their result write it to the
warehouse root given by ``--warehouse`` (else ``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from faregrid.plans import allocation, audit, ingest, raw, seeds, trips

MODULES = (trips, allocation, seeds, audit, raw, ingest)


def jobs() -> dict:
    """Every job taking ``(spark, source_dir)``, by name."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "source_dir"] and not name.startswith("_"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="faregrid", description="Run a faregrid job over an input folder.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--warehouse", default=None, help="warehouse root for stored results")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"faregrid-{args.job}").getOrCreate()
    fn = registry[args.job]
    kwargs = {"warehouse_root": args.warehouse} if "warehouse_root" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source_dir, **kwargs)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
