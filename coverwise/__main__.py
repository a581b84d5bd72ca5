"""Command line: rebuild the layer tables or run one report.

    python -m coverwise refresh RAW_DIR [--as-of 2024-06-30] [--tables DIR]
    python -m coverwise run NAME RAW_DIR OUT_DIR [--as-of 2024-06-30] [--folder DIR] [--published]

``refresh`` writes the twelve bronze, silver and gold tables into the table
store (default: ``tables`` under ``spark.checkpoint.dir``).  ``run`` writes one
job's result as Parquet to ``OUT_DIR``; a streaming job given the same
``--folder`` again goes on where it stopped.  With ``--published``, ``RAW_DIR``
is a table store that ``refresh`` has written, and no raw feed is read.  Both
work under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect

from coverwise import jobs
from coverwise.session import build_session
from coverwise.sources.tables import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coverwise")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild all layer tables from the raw feeds")
    refresh.add_argument("raw_dir")
    refresh.add_argument("--as-of", type=dt.date.fromisoformat, default=None,
                         help="day the active-policy screen is evaluated on (default: today)")
    refresh.add_argument("--tables", default=None, help="table store folder")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("name")
    run.add_argument("raw_dir")
    run.add_argument("out_dir")
    run.add_argument("--as-of", type=dt.date.fromisoformat, default=None,
                     help="day that reports on active policies or open claims look at (default: today)")
    run.add_argument("--folder", default=None, help="folder in which a streaming job keeps its table and progress")
    run.add_argument("--published", action="store_true", help="raw_dir is a table store written by refresh")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        store = TableStore(spark, args.tables) if args.tables else TableStore.in_work_root(spark)
        rules = dataclasses.replace(jobs.REPORT_RULES, as_of=args.as_of)
        jobs.refresh_all_layers(spark, args.raw_dir, store=store, rules=rules).show(truncate=False)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name}")
        takes = inspect.signature(job).parameters
        options = {name: getattr(args, name) for name in ("as_of", "folder") if name in takes}
        source = TableStore(spark, args.raw_dir, register=False) if args.published else args.raw_dir
        job(spark, source, **options).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
