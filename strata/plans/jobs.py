"""Layer jobs: load monthly files, clean them, publish reporting tables, gate on checks.

Every job is rerunnable: Bronze periods, Silver pickup periods and Gold
tables are replaced, never appended to (except by the explicit append job),
so running a job again after a stop leaves the same tables as one clean run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.rounding import exact_sum
from strata.functions.trips import LOAD_PERIOD, PICKUP_PERIOD, TRIP_COLUMNS, TRIP_KEY, with_derived_columns
from strata.operators import quality
from strata.operators.cleaning import REASON, RULE_NAMES, audit_summary, classify, cleaning_audit, drop_duplicate_trips
from strata.operators.reporting import GOLD_TABLES, order_columns, tables_from_measures, trip_measures
from strata.operators.standardize import validate_required_columns
from strata.sources.lakehouse import Lakehouse, Period, gathered_by_month
from strata.sources.monthly import DEFAULT_PATTERN, find_month, monthly_path, read_source, source_name
from strata.sources.monthly import period as as_period

INGEST_SCHEMA = (
    "year int, month int, source_file string, rows_ingested bigint, ingested_at timestamp, status string"
)
# Data files below this many bytes cost more to open than to read.
SMALL_FILE = 64 * 1024 * 1024
GOLD_COLUMNS_USED = (
    "pickup_year", "pickup_month", "pickup_date", "pickup_hour", "pickup_dow", "payment_type_label", "pickup_location_id",
    "dropoff_location_id", "fare_amount", "total_amount", "tip_amount", "trip_distance",
    "trip_duration_minutes", "passenger_count",
)


# Bronze ------------------------------------------------------------------------


def ingest_file(
    lake: Lakehouse, path: str, period: Period, append: bool = False, df: DataFrame | None = None
) -> dict:
    """Validate one monthly file and write it to Bronze under ``period``.

    Raises SchemaContractError, writing nothing, when a required column is
    missing.  The write replaces the period (or appends) and is recorded in
    the load history.  ``df`` is the file already opened, if it was.
    """
    df = read_source(lake.spark, path) if df is None else df
    name = source_name(path)
    validate_required_columns(df, name)
    written = lake.write_bronze(df, period, name, append=append)
    lake.record_write("APPEND" if append else "REPLACE PARTITION", period, {**written, "source_path": path})
    return {
        "year": period[0], "month": period[1], "source_file": name,
        "rows_ingested": written["rows_written"], "ingested_at": written["written_at"], "status": "success",
    }


def ingest_month(lake: Lakehouse, source_dir: str, period: Period, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Load the file of one month into its Bronze period; one summary row."""
    result = ingest_file(lake, monthly_path(source_dir, *period, pattern), period)
    return lake.spark.createDataFrame([tuple(result.values())], INGEST_SCHEMA)


def ingest_months(
    lake: Lakehouse, source_dir: str, periods: list[Period], pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Load several months; one row per period plus a total row (year and month NULL).

    Every file's required columns are checked before anything is written.
    Periods are replaced, so a rerun after a stop neither loses nor doubles
    a month.  A period listed twice is loaded once.
    """
    unique = list(dict.fromkeys(tuple(p) for p in periods))
    paths = {p: monthly_path(source_dir, *p, pattern) for p in unique}
    sources = {p: read_source(lake.spark, path) for p, path in paths.items()}
    for p, path in paths.items():
        validate_required_columns(sources[p], source_name(path))
    results = [ingest_file(lake, path, p, df=sources[p]) for p, path in paths.items()]
    rows = [(r["year"], r["month"], r["source_file"], r["rows_ingested"]) for r in results]
    rows.append((None, None, None, sum(r["rows_ingested"] for r in results)))
    return lake.spark.createDataFrame(rows, "year int, month int, source_file string, rows_ingested bigint")


def append_file(lake: Lakehouse, path: str, period: Period) -> dict:
    """Append a file to its Bronze period without replacing earlier loads."""
    return ingest_file(lake, path, period, append=True)


def bronze_period_scan(lake: Lakehouse, year: int | None = None, month: int | None = None) -> DataFrame:
    """Bronze rows of one load period, or all of Bronze, with lineage and one type per column."""
    return lake.bronze(as_period(year, month))


def roll_back(lake: Lakehouse, version: int, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Return Bronze, Silver and Gold to the state after an earlier load; trips and revenue per pickup period.

    The return is a version of its own, so it can be undone like any other.
    Only pickup periods that the undone deliveries reach are rebuilt.  An
    unknown version is an error and changes nothing.
    """
    if lake.deliveries(version) != lake.deliveries():
        lake.restore_bronze(version)
    refresh_silver(lake, as_of)
    refresh_gold(lake)
    trips = lake.silver().groupBy(*PICKUP_PERIOD)
    return trips.agg(F.count(F.lit(1)).alias("trip_count"), exact_sum("total_amount").alias("total_revenue"))


# Silver ------------------------------------------------------------------------


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def clean_trips(lake: Lakehouse, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Rebuild Silver and the rejected rows from all of Bronze; one audit row.

    Two passes over Bronze and one shuffle: the rejected rows are written
    straight from the scan, and the valid rows are deduplicated on the trip
    key and written by pickup period.  The audit counts come from
    observations of those same writes, not from extra jobs.
    """
    version = lake.version()
    lake.mark("silver", None)
    classified = classify(lake.bronze_for_cleaning(), as_of)
    rejected_seen = Observation()
    rejected = classified.where(F.col(REASON).isNotNull()).observe(
        rejected_seen, *[F.count_if(F.col(REASON) == name).alias(name) for name in RULE_NAMES]
    )
    lake.write_rejected(rejected)

    valid_seen = Observation()
    valid = classified.where(F.col(REASON).isNull()).drop(REASON).observe(
        valid_seen, F.count(F.lit(1)).alias("valid_rows")
    )
    # Derived after the trips are gathered, so that less is shuffled.
    silver = with_derived_columns(gathered_by_month(drop_duplicate_trips(valid)), F.lit(_now()))
    silver_rows = lake.write_silver(silver)
    lake.mark("silver", version)

    counts = dict(rejected_seen.get)
    # Spark drops the count from the plan once it finds that no valid row is left to gather.
    valid_rows = int(valid_seen.get["valid_rows"]) if silver_rows else 0
    row = (valid_rows + sum(counts.values()), silver_rows, valid_rows, *[counts[n] for n in RULE_NAMES])
    schema = "bronze_rows bigint, silver_rows bigint, _valid_rows bigint, " + ", ".join(
        f"{n} bigint" for n in RULE_NAMES
    )
    return audit_summary(lake.spark.createDataFrame([row], schema))


def cleaning_summary(lake: Lakehouse, period: Period | None = None, as_of: str | dt.datetime | None = None) -> DataFrame:
    """The audit of cleaning all of Bronze, or one load period, without writing anything."""
    return cleaning_audit(classify(lake.bronze_for_cleaning(period), as_of))


def rejected_rows(lake: Lakehouse, period: Period | None = None, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Bronze rows failing a rule, with the first rule failed, without writing anything."""
    classified = classify(lake.bronze_for_cleaning(period), as_of)
    return classified.where(F.col(REASON).isNotNull()).select(*TRIP_COLUMNS, *LOAD_PERIOD, REASON)


def by_then(periods: set[Period], as_of: str | dt.datetime | None) -> set[Period]:
    """Pickup periods that have begun by ``as_of``; no valid trip lies in the others."""
    moment = _now() if as_of is None else dt.datetime.fromisoformat(str(as_of))
    last = moment + dt.timedelta(days=1)  # wherever the session's time zone is
    return {p for p in periods if p <= (last.year, last.month)}


def touched_pickup_periods(
    lake: Lakehouse, load_period: Period, as_of: str | dt.datetime | None = None
) -> set[Period]:
    """Pickup periods reached by the valid rows of one Bronze load period, as recorded when it was loaded."""
    held = lake.deliveries().get(tuple(load_period), ())
    return by_then({tuple(p) for delivery in held for p in delivery.pickups}, as_of)


def refresh_pickup_periods(
    lake: Lakehouse, periods: set[Period] | list[Period], as_of: str | dt.datetime | None = None
) -> int:
    """Rebuild the Silver rows of some pickup periods from all of Bronze.

    Duplicates stay exact because the trip key contains the pickup time, so
    every copy of a trip falls in the same pickup period.  Periods left
    without rows are emptied; other periods keep their rows and processing
    time.  Returns the rows written.
    """
    periods = sorted(periods)
    if not periods:
        return 0
    valid = classify(lake.bronze_for_cleaning(pickup_periods=periods), as_of).where(F.col(REASON).isNull())
    silver = with_derived_columns(gathered_by_month(drop_duplicate_trips(valid.drop(REASON))), F.lit(_now()))
    return lake.write_silver(silver, pickup_periods=periods)


def refresh_rejected(lake: Lakehouse, load_period: Period, as_of: str | dt.datetime | None = None) -> None:
    """Rewrite the rejected rows of one load period."""
    lake.write_rejected(rejected_rows(lake, load_period, as_of), load_periods=[load_period])


def reload_month(
    lake: Lakehouse, path: str, period: Period, as_of: str | dt.datetime | None = None
) -> DataFrame:
    """Replace a Bronze period with a new delivery and bring Silver and Gold in line.

    The pickup periods reached by the old and the new delivery are rebuilt
    from all of Bronze; all others are untouched.  Gold is refreshed from the
    partial sums of those periods.  Returns Silver trips per pickup period.
    """
    ingest_file(lake, path, period)
    refresh_silver(lake, as_of)
    refresh_gold(lake)
    return silver_period_counts(lake)


def refresh_silver(lake: Lakehouse, as_of: str | dt.datetime | None = None) -> None:
    """Bring Silver and the rejected rows in line with every load since they were last built.

    It does not matter which job loaded the data, or whether a gate or a stop
    kept an earlier run from going on.
    """
    if lake.reflected() is None:
        clean_trips(lake, as_of)
        return
    version = lake.version()
    loads, touched = lake.waiting()
    touched = by_then(touched, as_of)
    refresh_pickup_periods(lake, touched, as_of)
    for load in sorted(loads):
        refresh_rejected(lake, load, as_of)
    if loads:
        lake.mark("silver", version, touched)


def silver_files(lake: Lakehouse, small: int) -> DataFrame:
    """Per pickup period of Silver: rows, data files, how many of them are small, and bytes."""
    scan = lake.silver_scan()
    if scan.isEmpty():
        return scan.select(*PICKUP_PERIOD, *[F.lit(0).alias(c) for c in ("trip_count", "files", "small", "size")])
    # Row counts come from the files' footers; no data column is read.
    files = scan.groupBy(*PICKUP_PERIOD, "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("n"))
    return files.groupBy(*PICKUP_PERIOD).agg(
        F.sum("n").alias("trip_count"), F.count("*").alias("files"),
        F.count_if(F.col("file_size") < small).alias("small"), F.sum("file_size").alias("size"),
    )


def compact_silver(lake: Lakehouse, small: int = SMALL_FILE) -> DataFrame:
    """Rewrite pickup periods of Silver that hold more than one file below ``small`` bytes.

    No row changes.  A period's new files are written in full before they
    replace the old ones.  Returns rows and files before and after.
    """
    before = silver_files(lake, small).collect()  # one row per calendar month
    # Files of about twice the limit, so that none but a single one falls below it.
    parts = {(r.pickup_year, r.pickup_month): max(1, r.size // (2 * small)) for r in before if r.small > 1}
    if parts:
        dealt = lake.spark.createDataFrame([(*p, n) for p, n in parts.items()], "pickup_year int, pickup_month int, parts bigint")
        rows = _of_periods(lake.silver(), set(parts)).join(F.broadcast(dealt), list(PICKUP_PERIOD))
        rows = rows.withColumn("part", F.pmod(F.xxhash64(*TRIP_KEY), F.col("parts")))
        rows = rows.repartition(sum(parts.values()), *PICKUP_PERIOD, "part").drop("part", "parts")
        lake.switch_silver(rows, sorted(parts))
    after = silver_files(lake, small).select(*PICKUP_PERIOD, F.col("files").alias("files_after"))
    counts = [(r.pickup_year, r.pickup_month, r.trip_count, r.files) for r in before]
    known = lake.spark.createDataFrame(counts, "pickup_year int, pickup_month int, trip_count bigint, files_before bigint")
    return known.join(after, list(PICKUP_PERIOD))


def silver_period_counts(lake: Lakehouse) -> DataFrame:
    return (
        lake.silver()
        .groupBy(*PICKUP_PERIOD)
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(*PICKUP_PERIOD)
    )


def silver_period_scan(lake: Lakehouse, year: int | None = None, month: int | None = None) -> DataFrame:
    """The Gold input: Silver rows of one pickup period, or all, without fare outliers."""
    return lake.gold_input(as_period(year, month))


# Gold --------------------------------------------------------------------------


def gold_scope(period: Period | None) -> str:
    return "all" if period is None else f"{period[0]:04d}-{period[1]:02d}"


def build_gold(lake: Lakehouse, period: Period | None = None) -> DataFrame:
    """Publish the five reporting tables for all pickup periods or one.

    One scan of Silver computes exact partial sums for all five tables per
    pickup period (see ``trip_measures``); they are stored, read back and
    finished into the tables.  Tables of one period go to their own scope,
    so they never replace the all-period tables.  Returns rows per table.
    """
    trips = lake.gold_input(period).select(*GOLD_COLUMNS_USED)
    if period is not None:
        lake.write_measures(trip_measures(trips), [period])
        return _publish(lake, lake.measures(period), gold_scope(period))
    lake.mark("gold", None)
    lake.write_measures(trip_measures(trips))
    built = _publish(lake, lake.measures(), gold_scope(None))
    lake.mark("gold", lake.version())
    return built


def refresh_gold(lake: Lakehouse) -> DataFrame:
    """Bring the all-period reporting tables in line with what has changed in Silver since.

    Only the changed Silver partitions are read again; the stored partial sums
    of every other period are reused, so the cost follows the size of the
    change, not of Silver.
    """
    periods = lake.silver_changes("gold")
    if periods is None:
        return build_gold(lake)
    if periods:
        lake.write_measures(trip_measures(_of_periods(lake.gold_input(), periods).select(*GOLD_COLUMNS_USED)), sorted(periods))
    built = _publish(lake, lake.measures(), "all")
    lake.mark("gold", lake.version())
    return built


def _of_periods(silver: DataFrame, periods: set[Period]) -> DataFrame:
    year, month = (F.col(c) for c in PICKUP_PERIOD)
    return silver.where((year * 12 + month).isin([y * 12 + m for y, m in periods]))


def _publish(lake: Lakehouse, measures: DataFrame, scope: str) -> DataFrame:
    # The partial sums are bounded by periods x groups, so they are held for the
    # five writes; a lost copy is read again from their stored file.
    measures = measures.cache()
    try:
        tables = tables_from_measures(measures)
        rows = [(name, lake.write_gold(name, tables[name], scope, order_columns(name))) for name in GOLD_TABLES]
    finally:
        measures.unpersist()
    return lake.spark.createDataFrame(rows, "table_name string, row_count bigint")


# Checks and the full refresh ---------------------------------------------------


def bronze_results(lake: Lakehouse, min_rows: int = quality.MIN_BRONZE_ROWS) -> DataFrame:
    bronze = lake.bronze()
    return quality.evaluate(bronze, quality.bronze_checks(bronze, min_rows=min_rows))


def silver_results(lake: Lakehouse) -> DataFrame:
    silver = lake.silver()
    return quality.evaluate(silver, quality.silver_checks(silver))


def gold_results(lake: Lakehouse, scope: str = "all") -> DataFrame:
    return quality.gold_results(
        lake.spark, lake.gold("daily_revenue", scope), lake.gold("payment_analysis", scope)
    )


def refresh_check_counts(lake: Lakehouse) -> None:
    """Count again what the Silver checks need, in the pickup periods that have changed since."""
    silver, changed = lake.silver(), lake.silver_changes("checks")
    counts = [c.cast("bigint").alias(name) for name, c in quality.silver_counts(silver).items()]
    if changed is None:
        lake.mark("checks", None)
        lake.write_check_counts(silver.groupBy(*PICKUP_PERIOD).agg(*counts))
    elif changed:
        lake.write_check_counts(_of_periods(silver, changed).groupBy(*PICKUP_PERIOD).agg(*counts), sorted(changed))
    if changed is None or changed:
        lake.mark("checks", lake.version())


def bronze_results_kept(lake: Lakehouse, min_rows: int = quality.MIN_BRONZE_ROWS, by: tuple[str, ...] = ()) -> DataFrame:
    """The Bronze checks from the counts taken when each delivery was loaded, per load period with ``by``."""
    names = tuple(quality.bronze_counts())
    held = [
        (*period, d.rows_written, d.fare_nulls, d.pickup_nulls)
        for period, deliveries in lake.deliveries().items() for d in deliveries if d.rows_written
    ]
    counted = lake.spark.createDataFrame(
        held, ", ".join([f"{c} int" for c in LOAD_PERIOD] + [f"{name} bigint" for name in names])
    )
    counts = quality.added_up(quality.bronze_counts())
    return quality.evaluate(counted, quality.bronze_checks(lake.bronze(), min_rows, counts=counts), by)


def silver_results_kept(lake: Lakehouse, by: tuple[str, ...] = ()) -> DataFrame:
    """The Silver checks from stored counts, of which only those of changed pickup periods are taken again."""
    refresh_check_counts(lake)
    silver = lake.silver()
    counts = quality.silver_counts(silver)
    schema = ", ".join([f"{name} bigint" for name in counts] + [f"{c} int" for c in PICKUP_PERIOD])
    return quality.evaluate(
        lake.check_counts(schema), quality.silver_checks(silver, counts=quality.added_up(counts)), by
    )


def quality_by_period(lake: Lakehouse, min_rows: int = quality.MIN_BRONZE_ROWS) -> DataFrame:
    """Every Bronze and Silver check per load or pickup period, and for the whole layer (period NULL)."""
    parts = []
    for run, period in (
        (lambda by: bronze_results_kept(lake, min_rows, by), LOAD_PERIOD),
        (lambda by: silver_results_kept(lake, by), PICKUP_PERIOD),
    ):
        for year, month, by in ((*map(F.col, period), period), (F.lit(None), F.lit(None), ())):
            parts.append(
                run(by).select(
                    "layer", "check_name", year.cast("int").alias("period_year"), month.cast("int").alias("period_month"),
                    "metric", "threshold", "status",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def quality_report(lake: Lakehouse, layer: str = "all", min_rows: int = quality.MIN_BRONZE_ROWS) -> DataFrame:
    """Results of the chosen layer's checks, or of all layers, as one table."""
    suites = {
        "bronze": lambda: bronze_results(lake, min_rows),
        "silver": lambda: silver_results(lake),
        "gold": lambda: gold_results(lake),
    }
    if layer not in (*suites, "all"):
        raise ValueError(f"unknown layer {layer!r}; choose bronze, silver, gold or all")
    chosen = list(suites) if layer == "all" else [layer]
    result = suites[chosen[0]]()
    for name in chosen[1:]:
        result = result.unionByName(suites[name]())
    return result


def full_refresh(
    lake: Lakehouse,
    source_dir: str,
    periods: list[Period],
    skip_checks: bool = False,
    as_of: str | dt.datetime | None = None,
    min_rows: int = quality.MIN_BRONZE_ROWS,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Load, clean and publish, checking each layer and stopping at the first failed gate.

    One row per stage: status 'passed' or 'failed' after its checks,
    'skipped' when an earlier gate failed (or, with ``skip_checks``, when
    its checks were skipped); row_count is what the stage wrote and
    failed_checks the number of failed checks.
    """
    stages = [
        ("bronze", lambda: _total(ingest_months(lake, source_dir, periods, pattern)), lambda: bronze_results(lake, min_rows)),
        ("silver", lambda: clean_trips(lake, as_of).first()["silver_rows"], lambda: silver_results(lake)),
        ("gold", lambda: _gold_rows(build_gold(lake)), lambda: gold_results(lake)),
    ]
    report, blocked = [], False
    for stage, run, check in stages:
        if blocked:
            report.append((stage, "skipped", None, None))
            continue
        rows = int(run())
        if skip_checks:
            report.append((stage, "skipped", rows, None))
            continue
        failed = check().where(F.col("status") == "FAIL").count()
        report.append((stage, "failed" if failed else "passed", rows, failed))
        blocked = failed > 0
    return lake.spark.createDataFrame(report, "stage string, status string, row_count bigint, failed_checks bigint")


def refresh_month(
    lake: Lakehouse,
    source_dir: str,
    period: Period,
    skip_checks: bool = False,
    as_of: str | dt.datetime | None = None,
    min_rows: int = quality.MIN_BRONZE_ROWS,
) -> DataFrame:
    """Add or replace one month in all layers, with the gates of ``full_refresh``.

    Only the pickup periods that this load, or any other that the later layers
    do not reflect yet, has changed are rebuilt and checked.  One row per stage: its status, the rows
    its layer holds afterwards and the number of failed checks.
    """
    path = find_month(lake.spark, source_dir, *period)

    def gold_rows() -> int:
        tables = [lake.gold(name) for name in GOLD_TABLES]
        return sum(t.count() for t in tables if t is not None)

    def bronze_rows() -> int:
        return sum(d.rows_written for deliveries in lake.deliveries().values() for d in deliveries)

    stages = [
        ("bronze", lambda: ingest_file(lake, path, period), bronze_rows, lambda: bronze_results_kept(lake, min_rows)),
        ("silver", lambda: refresh_silver(lake, as_of), lambda: _held(lake.silver), lambda: silver_results_kept(lake)),
        ("gold", lambda: refresh_gold(lake), gold_rows, lambda: gold_results(lake)),
    ]
    report, blocked = [], False
    for stage, run, held, check in stages:
        failed = None
        if not blocked:
            run()
            failed = None if skip_checks else check().where(F.col("status") == "FAIL").count()
        status = "skipped" if failed is None else "failed" if failed else "passed"
        report.append((stage, status, held(), failed))
        blocked = blocked or bool(failed)
    return lake.spark.createDataFrame(report, "stage string, status string, layer_rows bigint, failed_checks bigint")


def _held(table) -> int:
    """Rows of a layer that may not exist yet."""
    try:
        return table().count()
    except FileNotFoundError:
        return 0


def _total(ingested: DataFrame) -> int:
    return ingested.where(F.col("year").isNull()).first()["rows_ingested"]


def _gold_rows(built: DataFrame) -> int:
    return built.agg(F.sum("row_count")).first()[0]
