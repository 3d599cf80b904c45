"""Run one warehouse job from the command line and store its result as Parquet.

    python -m salesmart JOB ROOT OUTPUT
    python -m salesmart --list

ROOT holds the landed tables; OUTPUT must not exist yet. Jobs are the
public (spark, root) functions of the ``salesmart.plans`` modules.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from salesmart.plans import analytics, incremental, ingest, lineage, reports, stored, warehouse
from salesmart.session import configure

MODULES = (warehouse, stored, lineage, reports, analytics, incremental, ingest)


def jobs() -> dict:
    """Public functions taking exactly (spark, root) in the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.root or not args.output:
        parser.error("need a known JOB, ROOT and OUTPUT (see --list)")
    spark = configure(SparkSession.builder.appName(f"salesmart {args.job}").getOrCreate())
    available[args.job](spark, args.root).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
