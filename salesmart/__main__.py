"""Run one job from the command line.

    python -m salesmart list
    python -m salesmart profit_yoy_monthly /data/sales --show 20
    spark-submit --py-files salesmart.zip salesmart/__main__.py wide_extract /data/sales --output /exports/extract

``--output`` writes the result as Parquet into a folder that must not exist
yet; without it the result is shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesmart import jobs
from salesmart.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters) == ["spark", "folder"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description="Run a salesmart job on an input folder.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job == "list":
        for name in sorted(registry):
            first = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {first[0] if first else ''}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
