"""Run a named job over a table directory, or the scheduled cleaning of delivered text files.

    python -m paysift list
    python -m paysift run clean_transactions /data/tables --show 20
    python -m paysift run corpus_quality_report /data/tables --output /data/reports/quality
    python -m paysift refresh /data/landing --run-log /data/run_log --output /data/clean

Writing jobs put their own output under ``spark.checkpoint.dir`` and print
their status table.  ``--output`` writes a job's result as Parquet.

``refresh`` cleans the text files that changed since their last successful run, as
the run log tells, and prints their status; ``--full`` cleans every file again.
It fails if a file failed, so that a scheduler notices; the next run retries it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from paysift.plans import alerts, cleaning, corpus, inventory, modeling, profiling, reports, writing
from paysift.session import build_session

MODULES = [cleaning, profiling, inventory, reports, writing, modeling, alerts]


def jobs() -> dict:
    """Every job of the plan modules: name -> function of (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m paysift", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--output", help="write the result as Parquet here")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    refresh = sub.add_parser("refresh", help="clean new and changed text files")
    refresh.add_argument("landing", help="folder of delivered text files")
    refresh.add_argument("--run-log", required=True, help="Parquet folder that remembers earlier runs")
    refresh.add_argument("--output", required=True, help="folder of the clean dataset")
    refresh.add_argument("--full", action="store_true", help="clean every file again")
    refresh.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.command == "refresh":
        spark = build_session("paysift-refresh", master=args.master)
        status = corpus.refresh_from_text(spark, args.landing, args.run_log, args.output, args.full)
        found = status.groupBy("status").count().collect()
        status.orderBy("source_file").show(1000, truncate=False)
        return int(any(r["status"] == "failed" for r in found))
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m paysift list'")
    spark = build_session(f"paysift-{args.job}", master=args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
