"""Run one job over a folder of tables and write its result.

    spark-submit --py-files fundlens.zip fundlens/__main__.py committee.overlap /data/master /data/out/overlap
    python -m fundlens checks.load_report /data/master /data/out/load_report --format csv

The job is ``<plan module>.<function>`` from :mod:`fundlens.plans` (valuation,
master, committee, loads, checks, reports). The session is the one
``spark-submit`` provides; run directly, a local session is started. The
result is written as a new folder (an existing one is an error).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ("valuation", "master", "committee", "loads", "checks", "reports")


def resolve(name: str):
    """The job function for ``module.function``."""
    module, _, function = name.partition(".")
    if module not in PLAN_MODULES or not function or function.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; use one of {PLAN_MODULES} as module.function")
    job = getattr(importlib.import_module(f"fundlens.plans.{module}"), function, None)
    if not callable(job):
        raise SystemExit(f"unknown job {name!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fundlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="plan module and function, e.g. committee.overlap")
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("out", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    job = resolve(args.job)
    active = SparkSession.getActiveSession()
    if active is None:
        from fundlens.session import local_session

        active = local_session()
    result = job(active, args.root)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)


if __name__ == "__main__":
    main()
