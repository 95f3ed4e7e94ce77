"""Command line: run the warehouse refresh or any job over a folder of raw tables.

    python -m barrelhouse refresh (--raw RAW_DIR | --files DELIVERED_DIR) --warehouse WAREHOUSE_DIR
    python -m barrelhouse run NAME --raw RAW_DIR [--out PARQUET_DIR] [--show N]
    python -m barrelhouse list

``run`` calls ``run_<NAME>(spark, RAW_DIR)`` from the job modules and either writes the
result as Parquet (a new folder) or shows its first rows. Under ``spark-submit`` the
session comes from the submit settings; otherwise a local session is started.
"""

from __future__ import annotations

import argparse
import sys

from barrelhouse.plans import competition, consumption, deliveries, mart, modelling, profiling, refresh, restatement, staging, star, weather
from barrelhouse.session import build_session
from barrelhouse.sources import Warehouse

JOB_MODULES = [staging, star, refresh, consumption, deliveries, profiling, weather, modelling, competition, restatement, mart]


def job_names() -> list[str]:
    return sorted(n[len("run_"):] for m in JOB_MODULES for n in dir(m) if n.startswith("run_"))


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, f"run_{name}", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}; see `python -m barrelhouse list`")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barrelhouse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    ref = sub.add_parser("refresh", help="stage the sources, gate, rebuild the star, gate again")
    source = ref.add_mutually_exclusive_group(required=True)
    source.add_argument("--raw", help="folder of raw Parquet tables")
    source.add_argument("--files", help="folder of delivered CSV and JSON files")
    ref.add_argument("--warehouse", required=True)
    ref.add_argument("--check-widths", action="store_true", help="fail on text wider than declared")
    run = sub.add_parser("run", help="run one job and write or show its result")
    run.add_argument("name")
    run.add_argument("--raw", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command == "refresh":
        sources = refresh.read_sources(spark, args.raw) if args.raw else refresh.read_delivered_sources(spark, args.files)
        report = refresh.gated_full_refresh(Warehouse(spark, args.warehouse), sources, args.check_widths)
        report.show(truncate=False)
        return 0
    result = find_job(args.name)(spark, args.raw)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
