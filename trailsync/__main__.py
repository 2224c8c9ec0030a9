"""Run one job over a tables folder and write its result.

    python -m trailsync audit_page /data/audit --out /data/out/page --page 2
    spark-submit --py-files trailsync.zip trailsync/__main__.py sync_by_session /data/audit \
        --append-to /data/audit/replica_keyed.parquet
    python -m trailsync poll_sync_by_session /data/audit --append-to /data/audit/replica_keyed.parquet --every 300

Jobs are the public functions of ``trailsync.plans`` and
``trailsync.streaming.jobs`` that take ``(spark, folder)``.
"""

from __future__ import annotations

import argparse
import inspect
import itertools
import sys
import time

from pyspark.sql import DataFrame, SparkSession

from trailsync.plans import detail, ingest, integrity, listing, lookups, replica, replication, security, trail
from trailsync.plans.replication import store
from trailsync.session import checkpoint_folder
from trailsync.streaming import jobs as stream_jobs

_MODULES = (listing, replication, replica, detail, trail, lookups, ingest, security, integrity, stream_jobs)
# Table readers that take (spark, folder) but are not jobs.
_HELPERS = {"trail_of", "detail_of"}


def available_jobs() -> dict:
    """Every public function whose first two parameters are ``spark`` and ``folder``."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "folder"] and rest_optional and name not in _HELPERS:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="trailsync", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding <table>.parquet tables")
    parser.add_argument("--out", help="write the result here (parquet, or JSON lines for a json column)")
    parser.add_argument("--append-to", help="append the result to this replica table, once")
    parser.add_argument("--page", type=int, help="page number, for jobs that take one")
    parser.add_argument("--as-of", help="calendar day YYYY-MM-DD, for jobs that take one")
    parser.add_argument("--target", help="table that a landing job replaces")
    parser.add_argument("--hours", help="the listing's rows in each hour, kept by a stream; a page then reads only its own hours")
    parser.add_argument("--work", help="folder where a stream job keeps its rows and takes up where it stopped")
    parser.add_argument("--every", type=float, metavar="SECONDS", help="with --append-to: run the job again and again, starts this far apart")
    parser.add_argument("--times", type=int, help="with --every: stop after so many runs")
    args = parser.parse_args(argv)
    if args.every is not None and not args.append_to:
        parser.error("--every needs --append-to")

    fn = jobs[args.job]
    given = {name: getattr(args, name) for name in ("page", "as_of", "target", "hours", "work")}
    kwargs = {name: value for name, value in given.items() if value is not None}
    for name in kwargs.keys() - inspect.signature(fn).parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")

    spark = SparkSession.builder.appName(f"trailsync-{args.job}").getOrCreate()
    for run in itertools.count(1):
        started = time.monotonic()
        write(args, fn(spark, args.folder, **kwargs))
        if args.every is None or run == args.times:
            return 0
        time.sleep(max(0.0, started + args.every - time.monotonic()))


def write(args: argparse.Namespace, result: DataFrame) -> None:
    """Put a job's result where the arguments say."""
    if args.append_to:
        checkpoint_folder(result.sparkSession)
        print(f"{args.job}: appended {store(result, args.append_to)} rows to {args.append_to}")
    elif args.out:
        if "json" in result.columns:
            result.select("json").write.mode("errorifexists").text(args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
        print(f"{args.job}: wrote {args.out}")
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    sys.exit(main())
