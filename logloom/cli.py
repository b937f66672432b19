"""Run one job over a folder of input tables and write its result.

    python -m logloom.cli list
    python -m logloom.cli run daily_top_pages --tables /data/tables --out /data/reports/top3

On a cluster, ship the package with ``--py-files`` and submit this module;
the session's own settings (master, checkpoint folder, partitions) apply.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logloom.plans import access_logs, cells, journeys, people, products, students, visits, words, workers
from logloom.streaming import products as product_streams
from logloom.streaming import requests as request_streams
from logloom.streaming import words as word_streams

JobFn = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, JobFn]:
    """Every runnable job by name: each reads its tables from a folder."""
    modules = [access_logs, visits, words, students, people, products, workers, cells,
               journeys, word_streams, product_streams, request_streams]
    found: dict[str, JobFn] = {}
    for module in modules:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logloom", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output folder (must not exist)")
    run.add_argument("--format", default="parquet", help="output format (parquet, json, orc, csv)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        print("\n".join(available))
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from logloom.session import build_session
    spark = build_session(f"logloom-{args.job}")
    result = available[args.job](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
