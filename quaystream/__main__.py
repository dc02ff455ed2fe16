"""Run one job on a folder of terminal tables from the command line.

    python -m quaystream live_zone_stats /data/terminal --show 20
    python -m quaystream ingest_batch /data/terminal --output /data/out/events
    python -m quaystream --list

Jobs are looked up by name in the batch, ingest, lake and streaming modules;
every one takes the table folder and returns a DataFrame, which is shown or
written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from quaystream.plans import audit, batch, compaction, cycle, dashboard, ingest, lake_jobs
from quaystream.streaming import containers as container_streams
from quaystream.streaming import jobs as stream_jobs

MODULES = (batch, ingest, lake_jobs, cycle, dashboard, compaction, audit, stream_jobs, container_streams)


def jobs() -> dict:
    """Public functions of the job modules whose first two parameters are (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith(("_", "start_")) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quaystream", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--lake", help="lake folder for jobs that write tiers or run streams")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing table folder")
    fn = available[args.job]
    kwargs = {"lake": args.lake} if args.lake and "lake" in inspect.signature(fn).parameters else {}
    spark = SparkSession.builder.appName(f"quaystream-{args.job}").getOrCreate()
    result = fn(spark, args.root, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
