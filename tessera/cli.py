"""Command line: list the queries or run one over a folder of input tables.

    python -m tessera list
    python -m tessera run poi_exposure /data/location --show 20
    python -m tessera run daily_tile_regroup /data/location --out /data/results/daily

A query is any public function of the plan and streaming modules whose
first parameters are ``(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import devices, exposure, feed, graphs, ingest, interchange, models, tiles
from tessera.streaming import feed_jobs

MODULES = [exposure, tiles, devices, ingest, feed, interchange, graphs, models, feed_jobs]


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Name -> function for every query of the library."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        for name, fn in queries.items():
            doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {doc}")
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; see 'python -m tessera list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tessera {args.query}").getOrCreate()
    result = queries[args.query](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0
