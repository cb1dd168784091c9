"""Physical plans: pruning, pushdown, one shuffle for dedup, partial aggregation, no Python."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from strata.operators import reporting
from strata.operators.cleaning import REASON, classify, drop_duplicate_trips
from strata.plans import jobs
from strata.plans.queries import AS_OF, LOADED, fresh_lake


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def lake(spark, sf0001):
    lake = fresh_lake(spark, "plans")
    jobs.ingest_months(lake, sf0001, LOADED)
    jobs.clean_trips(lake, AS_OF)
    return lake


def test_period_read_prunes_partitions(lake):
    text = plan(lake.gold_input((2024, 2)))
    assert "PartitionFilters: [isnotnull(pickup_year" in text
    assert "(pickup_year#" in text and "= 2024)" in text


def test_pickup_bounds_reach_the_bronze_scan(lake):
    text = plan(lake.bronze_for_cleaning(pickup_periods=[(2024, 1)]))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in text


def test_dedup_limits_rows_before_its_single_shuffle(lake):
    valid = classify(lake.bronze_for_cleaning(), AS_OF).where(F.col(REASON).isNull()).drop(REASON)
    text = plan(drop_duplicate_trips(valid))
    assert text.count("WindowGroupLimit") >= 2 and "Partial" in text
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange (") == 1
    assert "hashpartitioning(vendor_id" in text


def test_aggregates_are_partial_then_final_without_python(lake):
    text = plan(reporting.daily_revenue(lake.gold_input(), sort=False))
    assert "partial_sum" in text and "HashAggregate" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_top_routes_is_a_top_k(lake):
    text = plan(reporting.top_routes(lake.gold_input()))
    assert "TakeOrderedAndProject" in text


def test_gold_input_reads_only_needed_columns(lake):
    text = plan(reporting.hourly_patterns(lake.gold_input().select(*jobs.GOLD_COLUMNS_USED), sort=False))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "vendor_id" not in read_schema and "fare_amount" in read_schema


def test_periods_with_one_layout_share_a_scan(lake):
    # January and February files have one layout, March another: two scans, not three.
    scans = lake.bronze_scans(lake.bronze_periods())
    assert len(scans) == 2
    assert sorted(df.count() for df in scans) == [1004, 2008]
