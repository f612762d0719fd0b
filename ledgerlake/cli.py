"""Command line: build the marts, run an ingest, or write any query's result.

    python -m ledgerlake.cli build  --tables DIR --out DIR [--cores N] [--strict]
    python -m ledgerlake.cli ingest --tables DIR --lake DIR [--run-id N]
    python -m ledgerlake.cli query  NAME --tables DIR --out DIR [--cores N]

``--tables`` is the folder holding the landed tables; ``--cores`` applies
cluster sizing. Run it with ``spark-submit`` on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlake.plans import analyses, jobs
from ledgerlake.plans.build import QualityGateError
from ledgerlake.plans.ingest import BronzePaths, run_ingest, with_landed
from ledgerlake.session import configure


def available_queries() -> dict:
    """Job functions of (spark, tables folder) by name."""
    return {name: fn for module in (jobs, analyses)
            for name, fn in inspect.getmembers(module, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == module.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="rebuild and store the marts, then check them")
    b.add_argument("--tables", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--strict", action="store_true", help="fail when an error rule fails")
    i = sub.add_parser("ingest", help="run one ingest into a bronze folder")
    i.add_argument("--tables", required=True)
    i.add_argument("--lake", required=True)
    i.add_argument("--run-id", type=int, default=None)
    q = sub.add_parser("query", help="write one query's result as Parquet")
    q.add_argument("name", choices=sorted(available_queries()))
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    for p in (b, i, q):
        p.add_argument("--cores", type=int, default=None, help="total cluster cores")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"ledgerlake-{args.command}"),
                      args.cores).getOrCreate()
    if args.command == "build":
        try:
            report = jobs.build_marts(spark, args.tables, args.out, fail_on_error=args.strict)
        except QualityGateError as err:
            err.report.show(50, truncate=False)
            print(err, file=sys.stderr)
            return 1
        report.show(50, truncate=False)
    elif args.command == "ingest":
        t = jobs.Tables(spark, args.tables)
        run_id = args.run_id
        if run_id is None:
            run_id = (t.universe_requests.orderBy("requested_at", ascending=False)
                      .select("run_id").first().run_id)
        paths = BronzePaths(args.lake)
        landed = run_ingest(spark, t.raw_responses, t.universe_requests, t.ticker_map,
                            with_landed(spark, t.company_facts, paths.facts),
                            with_landed(spark, t.submissions, paths.submissions), paths, run_id)
        landed.show(truncate=False)
    else:
        available_queries()[args.name](spark, args.tables).write.mode("overwrite").parquet(
            args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
