"""Run one query from the command line.

    python -m tillroll plans.stores.busiest_store /data/retail first=2025-03-01 last=2025-03-31
    python -m tillroll plans.behaviour.spend_trend /data/retail k=20 --output /data/out/trend

The query is named by its module path inside the package; parameters are
``name=value`` pairs (integers and decimals are converted, everything else
is passed as text, so dates are given as 'YYYY-MM-DD'). The result is shown,
or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run one retail query.")
    parser.add_argument("query", help="module path and function, e.g. plans.stores.busiest_store")
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("params", nargs="*", help="name=value parameters")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=50, help="rows to show when not writing")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.rpartition(".")
    query = getattr(importlib.import_module(f"tillroll.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.params)
    spark = SparkSession.builder.appName(f"tillroll {args.query}").getOrCreate()
    result = query(spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
