"""Rule, band and survivor boundaries on made-up trips."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.functions.trips import distance_band, with_derived_columns
from strata.operators.cleaning import REASON, classify, drop_duplicate_trips
from strata.operators.standardize import SchemaContractError, standardize, validate_required_columns
from tests.trip_rows import RAW_SCHEMA, at, raw_frame, trip

AS_OF = "2025-01-01 00:00:00"
GOOD = dict(vendor=1, pickup=at("09:00"), dropoff=at("09:10"), passengers=1, miles=2.0, pu=1, do=2, payment=1,
            fare=10.0, extra=0.0, tip=1.0, total=12.0, congestion=2.5)


def one(**changes):
    fields = {**GOOD, **changes}
    return trip(*fields.values())


def reasons(spark, rows):
    df = classify(standardize(raw_frame(spark, rows)), AS_OF)
    return [r[REASON] for r in df.collect()]


@pytest.mark.parametrize(
    "changes, reason",
    [
        (dict(fare=0.0), "negative_fares"),
        (dict(fare=None), "negative_fares"),
        (dict(miles=0.0), None),
        (dict(miles=-0.01), "negative_distance"),
        (dict(miles=None), "negative_distance"),
        (dict(pickup=dt.datetime(2025, 1, 1), dropoff=dt.datetime(2025, 1, 1, 0, 5)), None),
        (dict(pickup=dt.datetime(2025, 1, 1, 0, 0, 1), dropoff=dt.datetime(2025, 1, 1, 0, 5)), "invalid_pickup_time"),
        (dict(pickup=None), "invalid_pickup_time"),
        (dict(dropoff=at("09:00")), "dropoff_before_pickup"),
        (dict(dropoff=None), "dropoff_before_pickup"),
        (dict(passengers=1), None),
        (dict(passengers=8), None),
        (dict(passengers=0), "invalid_passengers"),
        (dict(passengers=9), "invalid_passengers"),
        (dict(passengers=None), "invalid_passengers"),
        (dict(fare=-1.0, passengers=0), "negative_fares"),
    ],
)
def test_first_failed_rule(spark, changes, reason):
    assert reasons(spark, [one(**changes)]) == [reason]


def test_zero_distance_has_no_fare_per_mile_and_outlier_cut(spark):
    rows = [one(miles=0.0), one(fare=500.0, pickup=at("10:00"), dropoff=at("10:30")),
            one(fare=500.01, pickup=at("11:00"), dropoff=at("11:30"))]
    df = with_derived_columns(standardize(raw_frame(spark, rows))).orderBy("tpep_pickup_datetime")
    got = [(r.fare_per_mile, r.is_outlier) for r in df.collect()]
    assert got == [(None, False), (250.0, False), (250.01, True)]


def test_sub_second_trip_lasts_zero_minutes(spark):
    rows = [one(pickup=dt.datetime(2024, 1, 15, 9, 0, 0, 200000), dropoff=dt.datetime(2024, 1, 15, 9, 0, 0, 900000))]
    df = with_derived_columns(standardize(raw_frame(spark, rows)))
    assert df.first().trip_duration_minutes == 0.0


@pytest.mark.parametrize(
    "miles, band",
    [(0.99, "< 1 mile"), (1.0, "1–3 miles"), (3.0, "3–7 miles"), (7.0, "7–15 miles"), (15.0, "15+ miles"),
     (None, "15+ miles")],
)
def test_distance_band_edges(spark, miles, band):
    df = spark.createDataFrame([(miles,)], "d double")
    assert df.select(distance_band(F.col("d"))).first()[0] == band


def test_invalid_row_sharing_a_key_is_not_a_duplicate(spark):
    rows = [one(fare=-3.0), one(tip=2.0)]
    classified = classify(standardize(raw_frame(spark, rows)), AS_OF)
    valid = classified.where(F.col(REASON).isNull()).drop(REASON)
    kept = drop_duplicate_trips(valid).collect()
    assert len(kept) == 1 and kept[0].tip_amount == 2.0


def test_survivor_does_not_depend_on_input_order(spark):
    # Made-up copies of one trip (NULL vendor included) that differ by a cent.
    rows = [one(vendor=None, tip=t, total=12.0 + t) for t in (1.0, 0.99, 1.01)] + [one(tip=None), one(tip=0.5)]
    survivors = set()
    for seed in range(4):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = standardize(raw_frame(spark, shuffled)).repartition(3)
        kept = drop_duplicate_trips(df).orderBy(F.asc_nulls_first("vendor_id"))
        survivors.add(tuple((r.vendor_id, r.tip_amount) for r in kept.collect()))
    assert survivors == {((None, 0.99), (1, 0.5))}


def test_payment_labels(spark):
    rows = [one(payment=p, pickup=at(f"0{i}:00"), dropoff=at(f"0{i}:30")) for i, p in enumerate([0, 1, 6, 7, None])]
    df = with_derived_columns(standardize(raw_frame(spark, rows))).orderBy("tpep_pickup_datetime")
    assert [r.payment_type_label for r in df.collect()] == [None, "Credit card", "Voided trip", None, None]


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([], RAW_SCHEMA).drop("congestion_surcharge").withColumn("cbd_congestion_fee", F.lit(1.0))
    with pytest.raises(SchemaContractError, match="congestion_surcharge"):
        validate_required_columns(df, "made_up_file")


def test_extra_columns_pass_through(spark):
    df = raw_frame(spark, [one()]).withColumn("Airport_fee", F.lit(1.75))
    assert standardize(df).first().Airport_fee == 1.75
