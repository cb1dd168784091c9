"""A few made-up trips through cleaning and every reporting table, with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.trips import fare_per_mile, with_derived_columns
from strata.operators import reporting
from strata.operators.cleaning import REASON, classify, cleaning_audit, drop_duplicate_trips
from strata.operators.standardize import standardize
from tests.trip_rows import TRIPS, raw_frame

AS_OF = "2025-01-01 00:00:00"


@pytest.fixture(scope="module")
def silver(spark):
    classified = classify(standardize(raw_frame(spark, TRIPS)), AS_OF)
    valid = classified.where(F.col(REASON).isNull()).drop(REASON)
    return with_derived_columns(drop_duplicate_trips(valid)).cache()


@pytest.fixture(scope="module")
def trips(silver):
    return silver.where("NOT is_outlier")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_summary(spark):
    audit = cleaning_audit(classify(standardize(raw_frame(spark, TRIPS)), AS_OF)).first().asDict()
    assert audit == {
        "bronze_rows": 9, "silver_rows": 4, "rows_removed": 5, "removal_rate_pct": 55.56,
        "duplicates_removed": 1, "negative_fares": 1, "negative_distance": 1, "invalid_pickup_time": 0,
        "dropoff_before_pickup": 1, "invalid_passengers": 1, "total_removed": 4,
    }


def test_derived_columns(silver):
    got = silver.orderBy("tpep_pickup_datetime").select(
        "trip_duration_minutes", "fare_per_mile", "pickup_hour", "pickup_dow", "tip_amount", "is_outlier"
    )
    # 24.8 / 6.4 = 3.875 and 70 / 17 = 4.1176; of the two copies the one with the lower tip stays.
    assert rows(got) == [
        (24.0, 3.88, 7, 4, 4.1, False),
        (6.0, 4.94, 22, 4, 0.0, False),
        (30.0, 4.12, 7, 5, 14.0, False),
        (190.0, 4.0, 13, 5, 0.0, True),
    ]


def test_daily_revenue(trips):
    assert rows(reporting.daily_revenue(trips)) == [
        (dt.date(2024, 1, 10), 2, 32.7, 44.9, 4.1, 16.35, 4.0, 15.0, 2.5),
        (dt.date(2024, 1, 11), 1, 70.0, 91.6, 14.0, 70.0, 17.0, 30.0, 2.0),
    ]


def test_hourly_patterns(trips):
    assert rows(reporting.hourly_patterns(trips)) == [
        (7, 4, 1, 24.8, 6.4, 24.0, "Wednesday"),
        (22, 4, 1, 7.9, 1.6, 6.0, "Wednesday"),
        (7, 5, 1, 70.0, 17.0, 30.0, "Thursday"),
    ]


def test_payment_analysis(trips):
    assert rows(reporting.payment_analysis(trips)) == [
        ("Credit card", 2, 124.3, 62.15, 9.05, 19.09, 66.67),
        ("Cash", 1, 12.2, 12.2, 0.0, 0.0, 33.33),
    ]


def test_top_routes(trips):
    assert rows(reporting.top_routes(trips)) == [
        (43, 236, 1, 24.8, 6.4, 4.1),
        (79, 90, 1, 7.9, 1.6, 0.0),
        (132, 230, 1, 70.0, 17.0, 14.0),
    ]


def test_distance_bands(trips):
    bands = {r[0]: r[1:] for r in rows(reporting.distance_bands(trips))}
    assert sorted(bands.values()) == [(1, 7.9, 0.0, 6.0), (1, 24.8, 4.1, 24.0), (1, 70.0, 14.0, 30.0)]
    assert bands["3–7 miles"] == (1, 24.8, 4.1, 24.0)
    assert {r.share_pct for r in reporting.distance_band_share(trips).collect()} == {33.33}


def test_kpi_summary(trips):
    kpi = reporting.kpi_summary(
        reporting.daily_revenue(trips),
        reporting.payment_analysis(trips),
        reporting.hourly_patterns(trips),
        reporting.distance_band_share(trips),
    ).first().asDict()
    assert kpi == {
        "total_trips": 3, "total_revenue": 136.5, "avg_daily_revenue": 68.25, "avg_fare": 43.175,
        "avg_distance": 10.5, "top_payment_label": "Credit card", "top_payment_share_pct": 66.67,
        "peak_hour": 7, "peak_day": "Wednesday", "short_trip_share_pct": 0.0,
    }


@pytest.mark.parametrize("fare, miles, expected", [(10.0, 0.0000004, 25e6), (1e13, 0.00001, 1e18), (9.0, 0.0, None)])
def test_fare_per_mile_of_extreme_values(spark, fare, miles, expected):
    row = spark.createDataFrame([(fare, miles)], "fare double, miles double")
    assert row.select(fare_per_mile(F.col("fare"), F.col("miles"))).first()[0] == expected
