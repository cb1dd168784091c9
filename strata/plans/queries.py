"""Runnable queries over a folder of monthly trip files.

Each function takes a SparkSession and the folder holding the monthly files
(``tripdata_YYYY_MM.parquet``) and returns a DataFrame.  Read-only queries run
on a warehouse built once per session and folder: January to March 2024 are
loaded, cleaned with pickups accepted up to 2025-01-01, and published.  Job
queries (loads, reloads, refreshes) build their own warehouse, so their
effects can be read back in isolation.

Wall-clock trip times are read in UTC, the session time zone these queries
set.  Warehouses live under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.trips import LOAD_PERIOD, SILVER_COLUMNS, TRIP_COLUMNS, with_derived_columns
from strata.operators import anomalies, deliveries, demand, profiling, quality, reporting, rule_review
from strata.operators.cleaning import REASON, classify, drop_duplicate_trips
from strata.operators.standardize import schema_report, standardize
from strata.plans import jobs
from strata.sources.lakehouse import Lakehouse, stamp_lineage
from strata.sources.monthly import monthly_path, read_months, read_source, source_name
from strata.sources.workspace import new_workspace
from strata.streaming import silver as silver_stream

YEAR = 2024
LOADED_MONTHS = (1, 2, 3)
LOADED = [(YEAR, m) for m in LOADED_MONTHS]
ALL_FILES = ("tripdata_2024_01", "tripdata_2024_02", "tripdata_2024_02_resent", "tripdata_2024_03", "tripdata_2024_04")
RESENT_FILE = "tripdata_2024_02_resent.parquet"
AS_OF = "2025-01-01 00:00:00"
TIME_ZONE = "UTC"
STAGES = ("bronze", "silver", "gold")

_warehouses: dict[tuple[str, str], tuple[Lakehouse, set[str]]] = {}
_building = threading.Lock()


def session(spark: SparkSession) -> SparkSession:
    """Read wall-clock trip times as UTC."""
    spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)
    return spark


def fresh_lake(spark: SparkSession, label: str) -> Lakehouse:
    return Lakehouse(session(spark), new_workspace(spark, label))


def warehouse(spark: SparkSession, source_dir: str, stage: str = "gold") -> Lakehouse:
    """The shared warehouse of ``source_dir``, built up to ``stage`` on first use."""
    session(spark)
    key = (spark.conf.get("spark.app.id", "") or spark.conf.get("spark.app.name", ""), source_dir.rstrip("/"))
    with _building:
        if key not in _warehouses:
            _warehouses[key] = (Lakehouse(spark, new_workspace(spark, "shared")), set())
        lake, done = _warehouses[key]
        for needed in STAGES[: STAGES.index(stage) + 1]:
            if needed in done:
                continue
            if needed == "bronze":
                jobs.ingest_months(lake, source_dir, LOADED)
            elif needed == "silver":
                jobs.clean_trips(lake, AS_OF)
            else:
                jobs.build_gold(lake)
            done.add(needed)
    return lake


def _source(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


# Sources and Bronze ------------------------------------------------------------


def schema_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns present or missing, and extra columns, per delivered file."""
    files = {name: read_source(spark, _source(source_dir, name)) for name in ALL_FILES}
    return schema_report(spark, files)


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of each delivered file."""
    shapes = [profiling.table_shape(read_source(spark, _source(source_dir, n)), n) for n in ALL_FILES]
    result = shapes[0]
    for s in shapes[1:]:
        result = result.unionByName(s)
    return result


def monthly_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The January 2024 file as delivered, found by its period."""
    return read_source(spark, monthly_path(source_dir, YEAR, 1))


def bronze_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """January 2024 rows stamped with the lineage columns Bronze adds, without writing them."""
    path = monthly_path(source_dir, YEAR, 1)
    now = dt.datetime.now(dt.timezone.utc)
    return stamp_lineage(read_source(session(spark), path), (YEAR, 1), source_name(path), now)


def ingest_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load January 2024 into a new warehouse's Bronze."""
    return jobs.ingest_month(fresh_lake(spark, "ingest"), source_dir, (YEAR, 1))


def ingest_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load January to March 2024 into a new warehouse's Bronze."""
    return jobs.ingest_months(fresh_lake(spark, "ingest"), source_dir, LOADED)


def bronze_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append January, February, then January again; Bronze rows per load period."""
    lake = fresh_lake(spark, "append")
    for period in [(YEAR, 1), (YEAR, 2), (YEAR, 1)]:
        jobs.append_file(lake, monthly_path(source_dir, *period), period)
    return profiling.row_counts(lake.bronze().select(*LOAD_PERIOD), LOAD_PERIOD, "row_count")


def bronze_period_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """All of Bronze read back as one table with lineage."""
    return jobs.bronze_period_scan(warehouse(spark, source_dir, "bronze"))


def _four_loads(spark: SparkSession, source_dir: str, label: str) -> Lakehouse:
    """A new warehouse with January to March loaded, then February as it was sent again (versions 0 to 3)."""
    lake = fresh_lake(spark, label)
    for period in LOADED:
        jobs.ingest_file(lake, monthly_path(source_dir, *period), period)
    jobs.ingest_file(lake, _source(source_dir, RESENT_FILE[: -len(".parquet")]), (YEAR, 2))
    return lake


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit trail of four loads: January to March, then February sent again."""
    lake = _four_loads(spark, source_dir, "history")
    return lake.history().select("version", "written_at", "operation", *LOAD_PERIOD, "rows_written")


def bronze_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze as it stood after the third load, before February was replaced."""
    return _four_loads(spark, source_dir, "versions").bronze(version=2)


def rollback_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undo the second delivery of February in all layers; trips and revenue per pickup period."""
    lake = _four_loads(spark, source_dir, "rollback")
    jobs.clean_trips(lake, AS_OF)
    jobs.build_gold(lake)
    return jobs.roll_back(lake, 2, AS_OF)


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load period, Bronze rows against the rows of the file loaded last."""
    lake = fresh_lake(spark, "reconcile")
    for period in LOADED + [(YEAR, 2)]:
        jobs.ingest_file(lake, monthly_path(source_dir, *period), period)
    return reconcile(lake)


def content_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which Bronze holds other rows than the files now offered, after February was sent again."""
    lake = warehouse(spark, source_dir, "bronze")
    offered = {p: monthly_path(source_dir, *p) for p in LOADED} | {(YEAR, 2): _source(source_dir, ALL_FILES[2])}
    return deliveries.content_by_day(read_months(spark, offered), lake.bronze_scans(lake.bronze_periods()))


def monthly_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the values of each raw column moved from one load period to the next."""
    lake = warehouse(spark, source_dir, "bronze")
    return deliveries.drift(lake.bronze_for_cleaning(), lake.bronze_periods())


def reconcile(lake: Lakehouse) -> DataFrame:
    """source_rows of each period's latest file, bronze_rows held, and whether they match."""
    latest = {period: held[-1].source_path for period, held in lake.deliveries().items()}
    offered = [df.select(*LOAD_PERIOD) for df in read_months(lake.spark, latest)]
    counts = profiling.row_counts(reduce(DataFrame.unionByName, offered), LOAD_PERIOD, "source_rows")
    held = profiling.row_counts(lake.bronze().select(*LOAD_PERIOD), LOAD_PERIOD, "bronze_rows")
    return (
        counts.join(held, list(LOAD_PERIOD), "full")
        .select(
            *LOAD_PERIOD,
            F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
            F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"),
        )
        .withColumn("matched", F.col("source_rows") == F.col("bronze_rows"))
        .orderBy(*LOAD_PERIOD)
    )


def partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows per load period."""
    bronze = warehouse(spark, source_dir, "bronze").bronze()
    return profiling.row_counts(bronze.select(*LOAD_PERIOD), LOAD_PERIOD)


def profile_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of key raw measures."""
    columns = profiling.RAW_PROFILE_COLUMNS
    return profiling.profile(warehouse(spark, source_dir, "bronze").bronze_measures(columns), columns)


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in critical raw columns per load period."""
    return profiling.null_counts(warehouse(spark, source_dir, "bronze").bronze_measures(profiling.RAW_PROFILE_COLUMNS))


def payment_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw payment code in Bronze."""
    return profiling.value_counts(warehouse(spark, source_dir, "bronze").bronze(), "payment_type")


def pickup_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest pickup per load period."""
    return profiling.pickup_range(warehouse(spark, source_dir, "bronze").bronze())


# Silver ------------------------------------------------------------------------


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean January to March 2024 into a new warehouse's Silver and read it back."""
    lake = fresh_lake(spark, "clean")
    jobs.ingest_months(lake, source_dir, LOADED)
    jobs.clean_trips(lake, AS_OF)
    return lake.silver().select(*SILVER_COLUMNS)


def standardize_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """All Bronze rows with cleaned names and types, and their load period."""
    bronze = warehouse(spark, source_dir, "bronze").bronze_for_cleaning()
    return bronze.select(*TRIP_COLUMNS, *LOAD_PERIOD)


def dedup_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid Bronze rows, one per (vendor_id, tpep_pickup_datetime), before derived columns."""
    bronze = warehouse(spark, source_dir, "bronze").bronze_for_cleaning()
    valid = classify(bronze, AS_OF).where(F.col(REASON).isNull()).drop(REASON)
    return drop_duplicate_trips(valid).select(*TRIP_COLUMNS, *LOAD_PERIOD)


def rejected_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows per load period and first failed rule."""
    return profiling.rejections_by_rule(warehouse(spark, source_dir, "silver").rejected())


def cleaning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Input rows, kept rows, rejections per rule and duplicates of cleaning all of Bronze."""
    return jobs.cleaning_summary(warehouse(spark, source_dir, "bronze"), None, AS_OF)


def removed_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid rows dropped as duplicates, and whether their trip is lost with them."""
    return rule_review.removed_duplicates(warehouse(spark, source_dir, "bronze").bronze_for_cleaning(), AS_OF)


def rule_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue that each validity rule alone keeps out of the reports."""
    return rule_review.rule_impact(warehouse(spark, source_dir, "bronze").bronze_for_cleaning(), AS_OF)


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows that fail a rule, as written by the cleaning job."""
    return warehouse(spark, source_dir, "silver").rejected()


def silver_period_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows of all pickup periods without fare outliers (the Gold input)."""
    return jobs.silver_period_scan(warehouse(spark, source_dir, "silver")).select(*SILVER_COLUMNS)


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir, "silver").silver()


def _gold_input(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir, "silver").gold_input()


def late_arrivals_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips per load period and pickup period."""
    return profiling.late_arrivals(_silver(spark, source_dir))


def silver_partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips and outliers per pickup period."""
    return profiling.silver_partition_counts(_silver(spark, source_dir))


def silver_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five Silver rows by pickup time, then vendor."""
    silver = _silver(spark, source_dir).select(*SILVER_COLUMNS)
    return profiling.preview(silver, ["tpep_pickup_datetime", "vendor_id"], 5)


def outlier_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare outliers in Silver and their percentage."""
    return profiling.outlier_rate(_silver(spark, source_dir))


def profile_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of trip duration over all Silver trips."""
    return profiling.profile(_silver(spark, source_dir), ["trip_duration_minutes"])


def profile_fare_per_mile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of fare per mile over non-outlier Silver trips."""
    return profiling.profile(_gold_input(spark, source_dir), ["fare_per_mile"])


def trips_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips per pickup hour, outliers included."""
    return reporting.trips_by_hour(_silver(spark, source_dir))


def tips_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean tip per payment label over all Silver trips."""
    return reporting.tips_by_payment(_silver(spark, source_dir))


def trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of minutes with the same number of trips under way."""
    return demand.trips_under_way(_silver(spark, source_dir))


def route_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips whose fare is far out of line for their own route."""
    return anomalies.route_outliers(_silver(spark, source_dir))


# Gold --------------------------------------------------------------------------


def daily_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from which a daily figure runs at a lastingly different level."""
    return anomalies.level_shifts(daily_revenue(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected trips per pickup zone and hour of March 2024, from January and February, against what came."""
    known = _silver_from_files(session(spark), {p: monthly_path(source_dir, *p) for p in LOADED[:2]})
    expected = demand.forecast(
        known.where(F.col("is_outlier") == F.lit(False)),
        dt.date(YEAR, 1, 1), dt.date(YEAR, 2, 29), dt.date(YEAR, 3, 1), dt.date(YEAR, 4, 1),
    )
    return demand.against_actual(expected, _gold_input(spark, source_dir))


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, trips, tips and averages per pickup date."""
    return reporting.daily_revenue(_gold_input(spark, source_dir))


def hourly_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand and averages per pickup hour and weekday."""
    return reporting.hourly_patterns(_gold_input(spark, source_dir))


def payment_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue, tips and shares per payment label."""
    return reporting.payment_analysis(_gold_input(spark, source_dir))


def top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 busiest zone pairs."""
    return reporting.top_routes(_gold_input(spark, source_dir))


def distance_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and averages per distance band."""
    return reporting.distance_bands(_gold_input(spark, source_dir))


def distance_band_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance bands with their share of trips."""
    return reporting.distance_band_share(_gold_input(spark, source_dir))


def pickup_zone_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per pickup zone with the zone's share of all trips."""
    return reporting.pickup_zone_share(_gold_input(spark, source_dir))


def revenue_rolling_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with a seven-row trailing mean of total revenue."""
    return reporting.revenue_rolling_avg(daily_revenue(spark, source_dir))


def route_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top routes ranked within their pickup zone."""
    return reporting.route_rank(top_routes(spark, source_dir))


def top_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each top pickup zone's most frequent destination, five busiest."""
    return reporting.top_destinations(route_rank(spark, source_dir))


def busiest_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five busiest hour-and-weekday slots."""
    return reporting.busiest_slots(hourly_patterns(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of headline figures."""
    tables = reporting.tables_from_measures(warehouse(spark, source_dir, "gold").measures())
    return reporting.kpi_summary(
        tables["daily_revenue"],
        tables["payment_analysis"],
        tables["hourly_patterns"],
        reporting.with_share(tables["distance_bands"]),
    )


def daily_revenue_from_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue straight from the raw files in one job, with no stored layer."""
    return _daily_from_files(session(spark), {p: monthly_path(source_dir, *p) for p in LOADED})


def _silver_from_files(spark: SparkSession, files: dict[tuple[int, int], str]) -> DataFrame:
    """Silver of some monthly files alone, without any stored layer."""
    parts = []
    for period, path in files.items():
        raw = read_source(spark, path).withColumns(
            {
                "source_file": F.lit(source_name(path)),
                "pipeline_year": F.lit(period[0]),
                "pipeline_month": F.lit(period[1]),
            }
        )
        parts.append(standardize(raw))
    trips = parts[0]
    for p in parts[1:]:
        trips = trips.unionByName(p, allowMissingColumns=True)
    valid = classify(trips, AS_OF).where(F.col(REASON).isNull()).drop(REASON)
    return with_derived_columns(drop_duplicate_trips(valid))


def _daily_from_files(spark: SparkSession, files: dict[tuple[int, int], str]) -> DataFrame:
    silver = _silver_from_files(spark, files)
    return reporting.daily_revenue(silver.where(F.col("is_outlier") == F.lit(False)))


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the five reporting tables of a new warehouse for all pickup periods; rows per table."""
    lake = fresh_lake(spark, "gold")
    jobs.ingest_months(lake, source_dir, LOADED)
    jobs.clean_trips(lake, AS_OF)
    return jobs.build_gold(lake)


def reload_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load January to March, build all layers, then replace February with its resent file."""
    lake = fresh_lake(spark, "reload")
    jobs.ingest_months(lake, source_dir, LOADED)
    jobs.clean_trips(lake, AS_OF)
    jobs.build_gold(lake)
    return jobs.reload_month(lake, _source(source_dir, RESENT_FILE[: -len(".parquet")]), (YEAR, 2), AS_OF)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, clean and publish January to March 2024 with quality gates between layers."""
    return jobs.full_refresh(fresh_lake(spark, "refresh"), source_dir, LOADED, as_of=AS_OF)


def _streamed(spark: SparkSession, source_dir: str) -> Lakehouse:
    lake = fresh_lake(spark, "silver-stream")
    checkpoint = lake.path("_checkpoints", "silver")
    jobs.ingest_file(lake, monthly_path(source_dir, YEAR, 3), (YEAR, 3))
    silver_stream.run_silver_stream(lake, checkpoint, AS_OF)
    for period in [(YEAR, 1), (YEAR, 2)]:
        jobs.ingest_file(lake, monthly_path(source_dir, *period), period)
    silver_stream.run_silver_stream(lake, checkpoint, AS_OF)
    return lake


def streaming_clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver kept by a stream over Bronze loads: March arrives first, then January and February.

    The stream runs once after the first load and is restarted from its
    checkpoint after the other two, as a long-running job would be.
    """
    return silver_stream.streamed_silver(_streamed(spark, source_dir))


def compact_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the small files of a streamed Silver; rows and files per pickup period."""
    return jobs.compact_silver(_streamed(spark, source_dir))


def silver_stream_survivor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver kept by a stream of loads in which February is sent again, equal to a clean rebuild."""
    lake = fresh_lake(spark, "silver-stream")
    checkpoint = lake.path("_checkpoints", "silver")
    arriving = [("tripdata_2024_03", 3), ("tripdata_2024_02", 2), ("tripdata_2024_02_resent", 2), ("tripdata_2024_01", 1)]
    for at, (name, month) in enumerate(arriving):
        jobs.ingest_file(lake, _source(source_dir, name), (YEAR, month))
        if at % 2:
            silver_stream.run_silver_stream(lake, checkpoint, AS_OF)
    return silver_stream.streamed_silver(lake)


def refresh_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add March 2024 to a warehouse of January and February, with gates between the layers."""
    lake = fresh_lake(spark, "month")
    jobs.ingest_months(lake, source_dir, LOADED[:2])
    jobs.clean_trips(lake, AS_OF)
    jobs.build_gold(lake)
    return jobs.refresh_month(lake, source_dir, LOADED[2], as_of=AS_OF, min_rows=1000)


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose published revenue or trips changed after February 2024 was sent again."""
    session(spark)
    before = _daily_from_files(spark, {p: monthly_path(source_dir, *p) for p in LOADED})
    resent = {p: monthly_path(source_dir, *p) for p in LOADED} | {(YEAR, 2): _source(source_dir, ALL_FILES[2])}
    return reporting.restated_days(before, _daily_from_files(spark, resent))


def delivery_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips withdrawn from February 2024 next to the added ones that correct them."""
    old, new = (read_source(session(spark), _source(source_dir, name)) for name in ALL_FILES[1:3])
    return deliveries.corrections(old, new)


def delivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of February 2024 that were added, withdrawn or altered in the second delivery."""
    old, new = (read_source(session(spark), _source(source_dir, name)) for name in ALL_FILES[1:3])
    return profiling.changed_rows(old, new)


# Quality -------------------------------------------------------------------------


def dq_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-layer checks over all of Bronze."""
    return jobs.bronze_results(warehouse(spark, source_dir, "bronze"))


def dq_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned-layer checks over all of Silver."""
    return jobs.silver_results(warehouse(spark, source_dir, "silver"))


def dq_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporting-layer checks over the published tables."""
    return jobs.gold_results(warehouse(spark, source_dir, "gold"))


def dq_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Presence of the lineage columns in Bronze and the derived columns in Silver."""
    lake = warehouse(spark, source_dir, "silver")
    checks = quality.column_checks("bronze", lake.bronze(), ("ingested_at", "source_file")) + quality.column_checks(
        "silver", lake.silver(), ("trip_duration_minutes", "pickup_year")
    )
    return quality.evaluate(spark.range(1), checks)


def dq_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks of all layers as one table."""
    return jobs.quality_report(warehouse(spark, source_dir, "gold"), "all")


def dq_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals, failing checks and the verdict of all layers' checks."""
    return quality.summarize(dq_report(spark, source_dir))


def dq_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze and Silver checks per period and as a whole, after March joined January and February."""
    lake = fresh_lake(spark, "dq-periods")
    jobs.ingest_months(lake, source_dir, LOADED[:2])
    jobs.clean_trips(lake, AS_OF)
    jobs.refresh_check_counts(lake)
    jobs.ingest_months(lake, source_dir, LOADED[2:])
    jobs.refresh_silver(lake, AS_OF)
    return jobs.quality_by_period(lake)
