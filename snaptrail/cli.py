"""Run one job from the command line.

    python -m snaptrail JOB TABLES_DIR [--param name=value ...] [--out PATH]
    spark-submit snaptrail/cli.py JOB TABLES_DIR --out PATH

Every public function ``job(spark, root, ...)`` of the plan and streaming
modules is a job. ``--param`` passes its keyword parameters (days as
``yyyy-MM-dd``); ``--out`` writes the result as Parquet to a new folder,
otherwise the first rows are shown. ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from snaptrail.plans import alerts, issues, landing, reports, review, roadmap, runs
from snaptrail.session import build_session
from snaptrail.streaming import events, markers
from snaptrail.streaming import landed as landed_stream

MODULES = [issues, roadmap, review, reports, landing, runs, alerts, events, markers, landed_stream]
# functions of (spark, root) that return a live stream rather than a result
STREAM_VIEWS = {"event_stream", "watch_markers"}


def jobs() -> dict:
    """Every ``job(spark, root, ...)`` defined in the plan and stream modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "root"]:
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]) and name not in STREAM_VIEWS:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="snaptrail", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.root:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = table[args.job](spark, args.root, **params)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
