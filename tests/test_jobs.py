"""Storage round trips: loads, reruns, reloads, gates and published tables."""

import pytest
from pyspark.sql import functions as F

from strata.functions.trips import SILVER_COLUMNS
from strata.operators.standardize import SchemaContractError
from strata.plans import jobs
from strata.plans.queries import AS_OF, LOADED, fresh_lake
from strata.sources.monthly import monthly_path

NON_CLOCK = [c for c in SILVER_COLUMNS if c not in ("ingested_at", "silver_processed_at")]


def silver_rows(lake):
    return sorted(map(tuple, lake.silver().select(*NON_CLOCK).collect()), key=repr)


def test_missing_column_writes_nothing(spark, sf0001):
    lake = fresh_lake(spark, "test")
    jobs.ingest_month(lake, sf0001, (2024, 1))
    with pytest.raises(SchemaContractError, match="tripdata_2024_04.*congestion_surcharge"):
        jobs.ingest_month(lake, sf0001, (2024, 4))
    assert lake.bronze_periods() == [(2024, 1)]
    assert lake.history().count() == 1


def test_ingest_rerun_keeps_one_copy(spark, sf0001):
    lake = fresh_lake(spark, "test")
    first = jobs.ingest_months(lake, sf0001, LOADED + [(2024, 2)]).collect()
    again = jobs.ingest_months(lake, sf0001, LOADED).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again]
    assert len(first) == 4
    counts = {(r.pipeline_year, r.pipeline_month): r["count"] for r in
              lake.bronze().groupBy("pipeline_year", "pipeline_month").count().collect()}
    assert counts == {(2024, 1): 1004, (2024, 2): 1004, (2024, 3): 1004}


def test_bronze_keeps_file_values_and_types(spark, sf0001):
    lake = fresh_lake(spark, "test")
    jobs.ingest_months(lake, sf0001, [(2024, 3)])
    stored = lake.read_bronze_period((2024, 3))
    source = spark.read.parquet(monthly_path(sf0001, 2024, 3))
    assert dict(stored.dtypes)["passenger_count"] == "double"
    assert "airport_fee" in stored.columns
    assert stored.select(*source.columns).exceptAll(source).count() == 0
    assert source.exceptAll(stored.select(*source.columns)).count() == 0


def test_clean_job_audit_equals_lazy_audit_and_rejected_rows(spark, sf0001):
    lake = fresh_lake(spark, "test")
    jobs.ingest_months(lake, sf0001, LOADED)
    written = jobs.clean_trips(lake, AS_OF).first().asDict()
    assert written == jobs.cleaning_summary(lake, None, AS_OF).first().asDict()
    assert lake.rejected().exceptAll(jobs.rejected_rows(lake, None, AS_OF)).count() == 0
    assert lake.rejected().count() == written["total_removed"]
    assert lake.silver().count() == written["silver_rows"]
    assert written["bronze_rows"] == written["silver_rows"] + written["total_removed"] + written["duplicates_removed"]


def processing_times(lake):
    times = lake.silver().groupBy("pickup_year", "pickup_month").agg(F.max("silver_processed_at").alias("t"))
    return {(r.pickup_year, r.pickup_month): r.t for r in times.collect()}


def test_reload_equals_clean_build_and_is_rerunnable(spark, sf0001):
    lake = fresh_lake(spark, "test")
    jobs.ingest_months(lake, sf0001, LOADED)
    jobs.clean_trips(lake, AS_OF)
    jobs.build_gold(lake)
    before = processing_times(lake)
    resent = sf0001 + "/tripdata_2024_02_resent.parquet"
    touched = jobs.touched_pickup_periods(lake, (2024, 2), AS_OF)
    jobs.reload_month(lake, resent, (2024, 2), AS_OF)
    touched |= jobs.touched_pickup_periods(lake, (2024, 2), AS_OF)
    once = silver_rows(lake)
    after = processing_times(lake)
    untouched = [p for p in before if p not in touched]
    assert untouched and all(after[p] == before[p] for p in untouched)

    jobs.reload_month(lake, resent, (2024, 2), AS_OF)
    assert silver_rows(lake) == once

    expected = fresh_lake(spark, "test")
    for period in LOADED:
        path = resent if period == (2024, 2) else monthly_path(sf0001, *period)
        jobs.ingest_file(expected, path, period)
    jobs.clean_trips(expected, AS_OF)
    jobs.build_gold(expected)
    assert silver_rows(expected) == once
    for table in ("daily_revenue", "hourly_patterns", "payment_analysis", "top_routes", "distance_bands"):
        assert sorted(map(tuple, lake.gold(table).collect()), key=repr) == sorted(
            map(tuple, expected.gold(table).collect()), key=repr
        )
    assert sorted(map(tuple, lake.rejected().collect()), key=repr) == sorted(
        map(tuple, expected.rejected().collect()), key=repr
    )


def test_period_gold_leaves_all_period_tables(spark, sf0001):
    lake = fresh_lake(spark, "test")
    jobs.ingest_months(lake, sf0001, LOADED)
    jobs.clean_trips(lake, AS_OF)
    all_rows = jobs.build_gold(lake).collect()
    daily = sorted(map(tuple, lake.gold("daily_revenue").collect()))
    jobs.build_gold(lake, (2024, 2))
    assert sorted(map(tuple, lake.gold("daily_revenue").collect())) == daily
    assert lake.gold("daily_revenue", "2024-02").count() == 29
    assert [tuple(r) for r in jobs.build_gold(lake).collect()] == [tuple(r) for r in all_rows]


def test_full_refresh_gates(spark, sf0001):
    stopped = jobs.full_refresh(fresh_lake(spark, "test"), sf0001, LOADED, as_of=AS_OF).collect()
    assert [(r.stage, r.status) for r in stopped] == [("bronze", "failed"), ("silver", "skipped"), ("gold", "skipped")]
    lake = fresh_lake(spark, "test")
    passed = jobs.full_refresh(lake, sf0001, LOADED, as_of=AS_OF, min_rows=1000).collect()
    assert [(r.stage, r.status, r.failed_checks) for r in passed] == [
        ("bronze", "passed", 0), ("silver", "passed", 0), ("gold", "passed", 0)
    ]
    rerun = jobs.full_refresh(lake, sf0001, LOADED, as_of=AS_OF, min_rows=1000).collect()
    assert [tuple(r) for r in rerun] == [tuple(r) for r in passed]
    skipped = jobs.full_refresh(fresh_lake(spark, "test"), sf0001, LOADED, skip_checks=True, as_of=AS_OF).collect()
    assert [(r.status, r.failed_checks) for r in skipped] == [("skipped", None)] * 3
    assert all(r.row_count > 0 for r in skipped)


def test_quality_report_layers(spark, sf0001):
    lake = fresh_lake(spark, "test")
    jobs.ingest_months(lake, sf0001, LOADED)
    jobs.clean_trips(lake, AS_OF)
    jobs.build_gold(lake)
    assert jobs.quality_report(lake, "bronze").count() == 4
    assert jobs.quality_report(lake, "all").count() == 15
    with pytest.raises(ValueError, match="unknown layer"):
        jobs.quality_report(lake, "platinum")


def test_append_refuses_a_different_layout(spark, sf0001):
    lake = fresh_lake(spark, "test")
    jobs.append_file(lake, monthly_path(sf0001, 2024, 2), (2024, 2))
    with pytest.raises(ValueError, match="differ"):
        jobs.append_file(lake, sf0001 + "/tripdata_2024_02_resent.parquet", (2024, 2))


def test_published_tables_equal_direct_builders(spark, sf001):
    from strata.operators import reporting
    from tests.sql_compare import assert_same_rows

    lake = fresh_lake(spark, "test")
    jobs.ingest_months(lake, sf001, LOADED)
    jobs.clean_trips(lake, AS_OF)
    jobs.build_gold(lake)
    for name, builder in reporting.GOLD_TABLES.items():
        stored = lake.gold(name)
        direct = builder(lake.gold_input())
        assert stored.columns == direct.columns
        assert_same_rows(stored.collect(), direct.collect(), rel=0)
    ordered = [r.pickup_date for r in lake.gold("daily_revenue").collect()]
    assert ordered == sorted(ordered)


def test_period_scans_need_year_and_month_together(spark, sf0001):
    lake = fresh_lake(spark, "test")
    jobs.ingest_months(lake, sf0001, LOADED)
    assert jobs.bronze_period_scan(lake, 2024, 2).count() == 1004
    assert jobs.bronze_period_scan(lake).count() == 3012
    for year, month in [(2024, None), (None, 2)]:
        with pytest.raises(ValueError, match="both year and month"):
            jobs.bronze_period_scan(lake, year, month)
    jobs.clean_trips(lake, AS_OF)
    january = jobs.silver_period_scan(lake, 2024, 1)
    assert january.where((F.col("pickup_year") != 2024) | (F.col("pickup_month") != 1)).count() == 0
    assert january.where(F.col("is_outlier")).count() == 0
    with pytest.raises(ValueError, match="both year and month"):
        jobs.silver_period_scan(lake, None, 1)


def test_stored_silver_keeps_extra_source_columns(spark, sf0001):
    lake = fresh_lake(spark, "test")
    jobs.ingest_months(lake, sf0001, LOADED)
    jobs.clean_trips(lake, AS_OF)
    silver = lake.silver()
    assert [c.lower() for c in silver.columns if c not in SILVER_COLUMNS] == ["airport_fee"]
    assert silver.where(F.col("Airport_fee").isNotNull()).count() > 0


def test_reload_after_single_period_builds_gives_whole_tables(spark, sf0001):
    lake = fresh_lake(spark, "test")
    jobs.ingest_months(lake, sf0001, LOADED)
    jobs.clean_trips(lake, AS_OF)
    jobs.build_gold(lake, (2024, 1))
    resent = sf0001 + "/tripdata_2024_02_resent.parquet"
    jobs.reload_month(lake, resent, (2024, 2), AS_OF)
    refreshed = {t: sorted(map(tuple, lake.gold(t).collect()), key=repr) for t in ("daily_revenue", "top_routes")}
    jobs.build_gold(lake)
    for table, rows in refreshed.items():
        assert rows == sorted(map(tuple, lake.gold(table).collect()), key=repr)
