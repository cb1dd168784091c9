"""Bronze by version, rollbacks, and refreshes after whatever ran before."""

import pytest

from strata.operators.reporting import GOLD_TABLES
from strata.plans import jobs, queries
from strata.plans.queries import AS_OF, LOADED, fresh_lake
from strata.sources.monthly import monthly_path

CLOCKS = ("ingested_at", "silver_processed_at")
VALID = "fare_amount > 5 AND trip_distance > 1 AND passenger_count = 1 AND tpep_dropoff_datetime > tpep_pickup_datetime"
VALID += " AND tpep_pickup_datetime < '2025-01-01'"


def rows(df):
    return sorted(map(tuple, df.select(*[c for c in sorted(df.columns) if c not in CLOCKS]).collect()), key=repr)


def layers(lake):
    return [rows(lake.silver())] + [rows(lake.gold(name)) for name in GOLD_TABLES]


@pytest.fixture(scope="module")
def rebuilt(spark, sf0001):
    """All layers of the three months, built at once."""
    lake = fresh_lake(spark, "test-clean")
    jobs.ingest_months(lake, sf0001, LOADED)
    jobs.clean_trips(lake, AS_OF)
    jobs.build_gold(lake)
    return layers(lake)


def test_versions_and_rollback(spark, sf0001, rebuilt):
    lake = fresh_lake(spark, "test-versions")
    jobs.ingest_months(lake, sf0001, LOADED)
    before = rows(lake.bronze())
    jobs.clean_trips(lake, AS_OF)
    jobs.build_gold(lake)
    jobs.reload_month(lake, sf0001 + "/tripdata_2024_02_resent.parquet", (2024, 2), AS_OF)
    resent = rows(lake.bronze())
    assert rows(lake.bronze(version=2)) == before != resent
    assert rows(lake.bronze(version=3)) == resent
    assert lake.bronze(version=0).count() == 1004
    for unknown in (-1, 4):
        with pytest.raises(ValueError, match="no version"):
            lake.bronze(version=unknown)
        with pytest.raises(ValueError, match="no version"):
            jobs.roll_back(lake, unknown, AS_OF)

    jobs.roll_back(lake, 2, AS_OF)
    assert rows(lake.bronze()) == before
    assert layers(lake) == rebuilt
    assert lake.history().count() == 5
    jobs.roll_back(lake, 3, AS_OF)
    assert rows(lake.bronze()) == resent
    assert layers(lake) != rebuilt


def stopped_at_a_gate(lake, folder):
    assert jobs.full_refresh(lake, folder, LOADED[:2], as_of=AS_OF).first().status == "failed"


def loaded_only(lake, folder):
    jobs.ingest_months(lake, folder, LOADED[:2])


def cleaned_then_loaded(lake, folder):
    jobs.ingest_months(lake, folder, LOADED[:1])
    jobs.clean_trips(lake, AS_OF)
    jobs.build_gold(lake)
    jobs.ingest_file(lake, monthly_path(folder, 2024, 2), (2024, 2))


@pytest.mark.parametrize("earlier", [stopped_at_a_gate, loaded_only, cleaned_then_loaded])
def test_a_month_brings_in_all_that_waits(spark, sf0001, rebuilt, earlier):
    lake = fresh_lake(spark, "test-waiting")
    earlier(lake, sf0001)
    report = jobs.refresh_month(lake, sf0001, (2024, 3), as_of=AS_OF, min_rows=1000).collect()
    assert [r.status for r in report] == ["passed"] * 3
    assert layers(lake) == rebuilt


def test_checks_by_period_agree_with_whole_checks(spark, sf0001):
    found = queries.dq_by_period(spark, sf0001).collect()
    whole = {(r.layer, r.check_name): (r.metric, r.threshold, r.status) for r in found if r.period_year is None}
    expected = queries.dq_bronze(spark, sf0001).union(queries.dq_silver(spark, sf0001)).collect()
    assert whole == {(r.layer, r.check_name): (r.metric, r.threshold, r.status) for r in expected}
    assert {r.period_month for r in found if r.layer == "bronze"} == {1, 2, 3, None}
    per_period = {(r.period_year, r.period_month) for r in found if r.layer == "silver"}
    silver = queries.warehouse(spark, sf0001, "silver").silver()
    assert per_period - {(None, None)} == {tuple(r) for r in silver.select("pickup_year", "pickup_month").distinct().collect()}


def test_tables_without_rows(spark, sf0001, tmp_path):
    """A month of valid rows only has nothing to reject; one without any leaves empty reports."""
    raw = spark.read.parquet(monthly_path(sf0001, 2024, 1))
    for month, rule in ((1, VALID), (2, "fare_amount < 0")):
        raw.where(rule).write.parquet(monthly_path(str(tmp_path), 2024, month))
    for month in (1, 2):
        lake = fresh_lake(spark, "test-empty")
        jobs.ingest_months(lake, str(tmp_path), [(2024, month)])
        audit = jobs.clean_trips(lake, AS_OF).first()
        built = {r.table_name: r.row_count for r in jobs.build_gold(lake).collect()}
        assert lake.rejected().count() == audit.total_removed
        assert lake.silver().count() == audit.silver_rows
        empty = (audit.total_removed == 0, audit.silver_rows == 0, set(built.values()) == {0})
        assert empty == ((True, False, False) if month == 1 else (False, True, True))
        assert lake.gold("payment_analysis").count() == built["payment_analysis"]


def test_small_silver_files_are_merged_without_a_change(spark, sf0001):
    lake = fresh_lake(spark, "test-compact")
    jobs.ingest_months(lake, sf0001, LOADED)
    jobs.clean_trips(lake, AS_OF)
    lake.switch_silver(lake.silver().repartition(5))
    reading, stored = lake.silver(), sorted(lake.silver().collect(), key=repr)
    found = {(r.pickup_year, r.pickup_month): r for r in jobs.compact_silver(lake).collect()}
    assert found[(2024, 2)].files_before == 5 and {r.files_after for r in found.values()} == {1}
    assert sorted(lake.silver().collect(), key=repr) == stored
    assert sorted(reading.collect(), key=repr) == stored
    folders = lake.replaced_silver_folders()
    assert all(r.files_before == 1 for r in jobs.compact_silver(lake).collect())
    assert lake.replaced_silver_folders() == folders
    limit = 20_000  # made-up: small enough to split a month of this size
    split = {(r.pickup_year, r.pickup_month): r.files_after for r in jobs.compact_silver(lake, limit).collect()}
    assert split == {p: 1 for p in split}
