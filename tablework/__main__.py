"""Command-line entry point for scheduled runs.

    python -m tablework job NAME --tables DIR --out PATH
    python -m tablework sql-job --job-type TYPE --statements FILE --target PATH \\
        [--view NAME=PATH ...] [--arg KEY=VALUE ...]
    python -m tablework steps --steps FILE

``job`` runs one report job over a folder of ``<name>.parquet`` tables and writes its
result as Parquet. ``sql-job`` registers Parquet folders as views and runs a list of
statements as a report, a load or a daily, weekly or monthly historical load; the
statements file is JSON: a list of ``[label, sql]`` or ``[label, sql, comment]``.
``steps`` runs a JSON step list (see ``tablework.plans.pipeline``).
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablework.plans import (calendars, catalog, event_load, exports, purchases, reports,
                             store_events, texts, ticket_groups, tickets)
from tablework.plans.pipeline import run_pipeline
from tablework.session import build_session


def report_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Report jobs that read a folder of tables, by name."""
    modules = (purchases, store_events, catalog, tickets, ticket_groups, texts, calendars,
               exports, reports, event_load)
    jobs = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = list(getattr(fn, "__code__").co_varnames[:2]) if hasattr(fn, "__code__") else []
                if params == ["spark", "tables_dir"]:
                    jobs[name] = fn
    return jobs


def _pairs(values: Sequence[str] | None) -> dict[str, str]:
    out = {}
    for item in values or []:
        key, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"expected KEY=VALUE, got {item!r}")
        out[key] = value
    return out


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the command line and run the chosen job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m tablework")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run a report job over a folder of tables")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--mode", default="errorifexists")
    sql = sub.add_parser("sql-job", help="run statements as a report, load or historical load")
    sql.add_argument("--job-type", required=True, choices=reports.JOB_TYPES)
    sql.add_argument("--statements", required=True)
    sql.add_argument("--target", required=True)
    sql.add_argument("--view", action="append", help="NAME=PATH of a Parquet folder")
    sql.add_argument("--arg", action="append", help="KEY=VALUE bound as a parameter")
    steps = sub.add_parser("steps", help="run a JSON step list")
    steps.add_argument("--steps", required=True)
    args = parser.parse_args(argv)

    spark = spark or build_session(app_name=f"tablework-{args.command}")
    if args.command == "job":
        jobs = report_jobs()
        if args.name not in jobs:
            raise SystemExit(f"unknown job {args.name!r}; known: {', '.join(sorted(jobs))}")
        jobs[args.name](spark, args.tables).write.mode(args.mode).parquet(args.out)
    elif args.command == "sql-job":
        for name, path in _pairs(args.view).items():
            spark.read.parquet(path).createOrReplaceTempView(name)
        with open(args.statements) as fh:
            statements = [tuple(s) for s in json.load(fh)]
        if args.job_type == "report":
            statements = [(s[0], s[1], s[2] if len(s) > 2 else None) for s in statements]
        else:
            statements = [(s[0], s[1]) for s in statements]
        reports.run_sql_job(spark, args.job_type, statements, _pairs(args.arg), args.target)
    else:
        with open(args.steps) as fh:
            run_pipeline(spark, json.load(fh)).write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
