"""Command line: run one job over a folder of tables, e.g. under ``spark-submit``.

    python -m strata daily_layers_run --tables /data/trips --output /data/out/daily

Without ``--output`` the job's row count is printed.  Jobs that store tables
create them under the session's shared folder; ``--output`` additionally writes
the returned rows as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import deliveries, fare_models, layers, registry, reports


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that takes only a session and a tables folder."""
    found = {}
    for module in (layers, reports, registry, deliveries, fare_models):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "tables"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="strata", description="Run a strata job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    parser.add_argument("--env", help="environment whose stored tables the job refreshes; without it each run has its own")
    parser.add_argument("--output", help="write the job's rows here as Parquet")
    args = parser.parse_args(argv)
    job = available[args.job]
    if args.env and "env" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables between runs, so it takes no --env")
    options = {"env": args.env} if args.env else {}

    from strata.session import build_session

    spark = SparkSession.getActiveSession() or build_session(app_name=f"strata-{args.job}")
    result = job(spark, args.tables, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
