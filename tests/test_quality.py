"""Quality checks pass and fail as defined, including on empty tables."""

import pytest
from pyspark.sql import functions as F

from strata.operators import quality
from strata.functions.trips import with_derived_columns
from strata.operators.standardize import standardize
from tests.trip_rows import RAW_SCHEMA, TRIPS, raw_frame


def statuses(df):
    return {r.check_name: (r.status, r.metric) for r in df.collect()}


def test_unknown_comparison_is_an_error(spark):
    with pytest.raises(ValueError, match="cannot compare by"):
        quality.Check("x", "bronze", F.lit(1), 1, "approx", "")


def test_bronze_checks_on_empty_table_fail_without_error(spark):
    empty = raw_frame(spark, [])
    got = statuses(quality.evaluate(empty, quality.bronze_checks(empty)))
    assert got["minimum_row_count"] == ("FAIL", 0.0)
    assert got["fare_amount_null_rate"] == ("FAIL", 1.0)
    assert got["pickup_datetime_null_rate"] == ("FAIL", 1.0)
    assert got["audit_columns_present"] == ("PASS", 1.0)


def test_bronze_checks_with_low_minimum(spark):
    bronze = raw_frame(spark, TRIPS)
    got = statuses(quality.evaluate(bronze, quality.bronze_checks(bronze, min_rows=5)))
    assert all(status == "PASS" for status, _ in got.values())


def test_silver_checks_catch_bad_rows(spark):
    silver = with_derived_columns(standardize(raw_frame(spark, TRIPS)))
    got = statuses(quality.evaluate(silver, quality.silver_checks(silver)))
    assert got["no_negative_fares"] == ("FAIL", 1.0)
    assert got["passenger_count_in_range"] == ("FAIL", 1.0)
    assert got["trip_duration_positive_rate"] == ("FAIL", 0.1111)
    assert got["duplicate_rate"] == ("FAIL", 0.111111)
    assert got["fare_per_mile_column_exists"] == ("PASS", 1.0)


def test_silver_checks_on_empty_table(spark):
    silver = with_derived_columns(standardize(spark.createDataFrame([], RAW_SCHEMA)))
    got = statuses(quality.evaluate(silver, quality.silver_checks(silver)))
    assert got["trip_duration_positive_rate"] == ("FAIL", 1.0)
    assert got["duplicate_rate"] == ("PASS", 0.0)


def test_missing_gold_tables_fail(spark):
    got = statuses(quality.gold_results(spark, None, None))
    assert all(metric == 0.0 for _, metric in got.values())
    assert {name: s for name, (s, _) in got.items()} == {
        "daily_revenue_has_rows": "FAIL", "total_revenue_positive": "FAIL", "avg_fare_reasonable_low": "FAIL",
        "avg_fare_reasonable_high": "FAIL", "payment_analysis_has_types": "FAIL",
    }


def test_summary_of_no_checks_passes(spark):
    row = quality.summarize(quality.empty_results(spark)).first()
    assert (row.total_checks, row.failed, row.failed_checks, row.all_passed) == (0, 0, [], True)


def test_summary_lists_failures_sorted(spark):
    results = spark.createDataFrame(
        [("b_check", "silver", "FAIL"), ("a_check", "bronze", "FAIL"), ("c_check", "gold", "PASS")],
        "check_name string, layer string, status string",
    )
    row = quality.summarize(results).first()
    assert (row.total_checks, row.passed, row.failed, row.failed_checks, row.all_passed) == (
        3, 1, 2, ["a_check", "b_check"], False
    )
