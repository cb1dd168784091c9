"""Small trip tables built in the tests; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double"
)


def at(hh_mm: str, day: int = 15) -> dt.datetime:
    h, m = hh_mm.split(":")
    return dt.datetime(2024, 1, day, int(h), int(m))


def trip(vendor, pickup, dropoff, passengers, miles, pu, do, payment, fare, extra, tip, total, congestion):
    return (vendor, pickup, dropoff, passengers, miles, 1, "N", pu, do, payment, fare, extra, 0.5, tip, 0.0, 0.3,
            total, congestion)


# Made-up trips on Wednesday 2024-01-10 and Thursday 2024-01-11.  Four survive (one of
# them above the outlier fare), one is a later copy of the first with a higher tip, and
# one each fails the fare, distance, time-order and passenger rules.
TRIPS = [
    trip(6, at("07:05", 10), at("07:29", 10), 1, 6.4, 43, 236, 1, 24.8, 1.0, 4.1, 32.7, 2.5),
    trip(2, at("22:40", 10), at("22:46", 10), 4, 1.6, 79, 90, 2, 7.9, 1.0, 0.0, 12.2, 2.5),
    trip(6, at("07:05", 10), at("07:29", 10), 1, 6.4, 43, 236, 1, 24.8, 1.0, 4.4, 33.0, 2.5),
    trip(1, at("07:50", 11), at("08:20", 11), 2, 17.0, 132, 230, 1, 70.0, 0.0, 14.0, 91.6, 2.5),
    trip(2, at("13:00", 11), at("16:10", 11), 1, 160.0, 161, 265, 3, 640.0, 0.0, 0.0, 641.3, 0.0),
    trip(1, at("05:15", 11), at("05:31", 11), 1, 3.3, 12, 88, 2, 0.0, 0.0, 0.0, 1.3, 0.0),
    trip(2, at("05:20", 11), at("05:31", 11), 1, -2.2, 12, 88, 2, 9.3, 0.0, 0.0, 10.6, 0.0),
    trip(1, at("18:12", 11), at("18:12", 11), 3, 2.9, 48, 68, 1, 13.5, 2.5, 3.0, 22.3, 2.5),
    trip(6, at("19:45", 11), at("19:58", 11), 9, 2.4, 68, 48, 1, 12.1, 2.5, 2.0, 19.9, 2.5),
]


# A made-up load time, fixed so separately run queries see the same lineage.
LOADED_AT = dt.datetime(2024, 2, 1, 6, 0, 0)


def raw_frame(spark, rows, year=2024, month=1):
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, RAW_SCHEMA).withColumns(
        {
            "ingested_at": F.lit(LOADED_AT),
            "source_file": F.lit("made_up"),
            "pipeline_year": F.lit(year),
            "pipeline_month": F.lit(month),
        }
    )
