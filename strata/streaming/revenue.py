"""Keep daily revenue current while monthly files arrive.

Each arriving file is loaded into Bronze; then only the pickup periods its
valid rows reach (before and after the load) are rebuilt in Silver from all
of Bronze, and the daily revenue rows of those periods are recomputed and
replace their partitions of the daily table.  A late file that adds trips to
days of another month therefore corrects those days, no day is counted twice,
and the result equals the batch daily revenue over the same files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.trips import PICKUP_PERIOD
from strata.operators.reporting import daily_revenue
from strata.plans import jobs
from strata.sources.lakehouse import Lakehouse, Period
from strata.streaming.arrivals import run_ingest_stream

TABLE = "daily_revenue_by_period"


def _table_path(lake: Lakehouse) -> str:
    return lake.path("gold", "stream", TABLE)


def refresh_daily_revenue(lake: Lakehouse, periods: set[Period]) -> None:
    """Recompute the daily revenue rows of some pickup periods and replace them."""
    if not periods:
        return
    periods = sorted(periods)
    keys = [y * 12 + m for y, m in periods]
    trips = lake.gold_input().where((F.col("pickup_year") * 12 + F.col("pickup_month")).isin(keys))
    daily = daily_revenue(trips, sort=False).withColumns(
        {"pickup_year": F.year("pickup_date"), "pickup_month": F.month("pickup_date")}
    )
    seen = Observation()
    daily.observe(seen, F.collect_set(F.struct(*PICKUP_PERIOD)).alias("periods")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*PICKUP_PERIOD).parquet(_table_path(lake))
    written = {(r[0], r[1]) for r in seen.get["periods"]}
    for y, m in periods:
        if (y, m) not in written:
            daily.drop(*PICKUP_PERIOD).limit(0).write.mode("overwrite").parquet(
                f"{_table_path(lake)}/pickup_year={y}/pickup_month={m}"
            )


def run_daily_revenue_stream(
    lake: Lakehouse,
    landing_dir: str,
    checkpoint_dir: str,
    as_of: str | dt.datetime | None = None,
    names: str = "*.parquet",
) -> None:
    """Process every file that arrived since the last run, then stop."""

    def load(lake: Lakehouse, path: str, period: Period) -> None:
        jobs.ingest_file(lake, path, period)
        jobs.refresh_silver(lake, as_of)
        changed = lake.silver_changes(TABLE)
        if changed is None:
            changed = set().union(*[jobs.touched_pickup_periods(lake, p, as_of) for p in lake.bronze_periods()])
        refresh_daily_revenue(lake, changed)
        lake.mark(TABLE, lake.version())

    run_ingest_stream(lake, landing_dir, checkpoint_dir, load, names)


def daily_revenue_table(lake: Lakehouse) -> DataFrame:
    """The maintained daily revenue, one row per pickup date."""
    df = lake.spark.read.parquet(_table_path(lake))
    return df.drop(*PICKUP_PERIOD).orderBy("pickup_date")
