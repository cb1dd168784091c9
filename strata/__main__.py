"""Command line: ``python -m strata <command> ...``.

Global option ``--time-zone`` (before the command) names the zone of the
wall-clock trip times; UTC by default.

Commands:

* ``full-refresh --source DIR --root DIR --year Y --month M [M ...] [--skip-checks] [--min-rows N]``
  loads, cleans and publishes the months with quality gates; exits 1 when a gate fails.
  ``--pattern`` gives the files' names, by default tripdata_{year:04d}_{month:02d}.parquet.
* ``refresh-month --source DIR --root DIR --year Y --month M [--skip-checks] [--min-rows N]``
  adds one month to a warehouse with the same gates, rebuilding only what it reaches.
* ``quality --root DIR [--layer bronze|silver|gold|all]`` prints the check results
  of a warehouse and exits 1 when any check fails.
* ``reload --source-file PATH --root DIR --year Y --month M`` replaces one load
  period with a new delivery and brings Silver and Gold in line.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.plans import jobs
from strata.sources.lakehouse import Lakehouse
from strata.sources.monthly import DEFAULT_PATTERN


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m strata")
    parser.add_argument(
        "--time-zone", default="UTC", help="zone of the wall-clock trip times in the files (default UTC)"
    )
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("full-refresh")
    refresh.add_argument("--source", required=True, help="folder of monthly files")
    refresh.add_argument("--root", required=True, help="warehouse folder, shared by all executors")
    refresh.add_argument("--year", type=int, required=True)
    refresh.add_argument("--month", type=int, nargs="+", required=True)
    refresh.add_argument("--skip-checks", action="store_true")
    refresh.add_argument("--min-rows", type=int, default=quality.MIN_BRONZE_ROWS)
    refresh.add_argument("--as-of", default=None, help="latest accepted pickup time; default now")
    refresh.add_argument("--pattern", default=DEFAULT_PATTERN, help="name of a monthly file")
    month = sub.add_parser("refresh-month")
    month.add_argument("--source", required=True)
    month.add_argument("--root", required=True)
    month.add_argument("--year", type=int, required=True)
    month.add_argument("--month", type=int, required=True)
    month.add_argument("--skip-checks", action="store_true")
    month.add_argument("--min-rows", type=int, default=quality.MIN_BRONZE_ROWS)
    month.add_argument("--as-of", default=None)
    check = sub.add_parser("quality")
    check.add_argument("--root", required=True)
    check.add_argument("--layer", default="all", choices=["bronze", "silver", "gold", "all"])
    check.add_argument("--min-rows", type=int, default=quality.MIN_BRONZE_ROWS)
    reload = sub.add_parser("reload")
    reload.add_argument("--source-file", required=True)
    reload.add_argument("--root", required=True)
    reload.add_argument("--year", type=int, required=True)
    reload.add_argument("--month", type=int, required=True)
    reload.add_argument("--as-of", default=None)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", args.time_zone)
    lake = Lakehouse(spark, args.root)
    if args.command in ("full-refresh", "refresh-month"):
        gates = (args.skip_checks, args.as_of, args.min_rows)
        if args.command == "refresh-month":
            stages = jobs.refresh_month(lake, args.source, (args.year, args.month), *gates)
        else:
            stages = jobs.full_refresh(lake, args.source, [(args.year, m) for m in args.month], *gates, args.pattern)
        stages.show(truncate=False)
        return 1 if stages.where(F.col("status") == "failed").count() else 0
    if args.command == "quality":
        results = jobs.quality_report(lake, args.layer, args.min_rows).cache()
        results.show(truncate=False)
        quality.summarize(results).show(truncate=False)
        return 1 if results.where(F.col("status") == "FAIL").count() else 0
    jobs.reload_month(lake, args.source_file, (args.year, args.month), args.as_of).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
