"""Command line: run a load of the payments fact, or any job.

    python -m farthing load --sources DIR --target DIR [--full-refresh] [--clock 2025-02-01T00:00:00]
    python -m farthing job NAME --sources DIR [--output DIR] [--clock 2025-02-01T00:00:00]

``load`` does a full load when the target has no published version (or with
``--full-refresh``) and an incremental refresh otherwise, then prints the
mode, the published version and the contract report. ``job`` runs one job of
``farthing.jobs`` and writes its result as Parquet to ``--output`` or shows it.
The clock defaults to now (UTC).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime, timezone

from farthing.jobs import activity, fact, functions, operators, pricing
from farthing.plans.refresh import load_fact
from farthing.session import local_session
from farthing.sources.tables import read_payment_sources

JOB_MODULES = (functions, operators, pricing, fact, activity)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def parse_clock(text: str | None) -> datetime:
    if not text:
        return datetime.now(timezone.utc)
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farthing", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="full or incremental load of the fact table")
    load.add_argument("--sources", required=True, help="folder holding <table>.parquet for the twelve sources")
    load.add_argument("--target", required=True, help="root folder of the published fact table")
    load.add_argument("--full-refresh", action="store_true")
    load.add_argument("--clock", help="run clock, ISO format, UTC unless a zone is given")
    job = sub.add_parser("job", help="run one job")
    job.add_argument("name")
    job.add_argument("--sources", required=True)
    job.add_argument("--output", help="write the result here as Parquet instead of showing it")
    job.add_argument("--clock", help="run clock of jobs that depend on one, as for load")
    args = parser.parse_args(argv)

    spark = local_session()
    if args.command == "load":
        src = read_payment_sources(spark, args.sources)
        result = load_fact(spark, src, args.target, parse_clock(args.clock), full_refresh=args.full_refresh)
        print(f"{result.mode} load published {result.path}")
        if result.watermark is not None:
            print(f"watermark {result.watermark}")
        for row in result.report:
            print(f"{row['check_name']:<12} {row['column_name']:<24} {row['violations']}")
        return 0
    run = find_job(args.name)
    timed = {"now": parse_clock(args.clock)} if "now" in inspect.signature(run).parameters else {}
    df = run(spark, args.sources, **timed)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.output}")
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
