"""Trip-record vocabulary: required columns, types, code labels and derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rounding import MICROS_PER_UNIT, half_up_div, micros, short_half_up_div

# The 18 columns every monthly trip file must carry, in file order.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)

# Source names that the cleaned layer renames.
RENAMES: dict[str, str] = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}

# Types of the required columns when Bronze is read back as one table.
BRONZE_TYPES: dict[str, str] = {
    "VendorID": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "int",
    "DOLocationID": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# Types of the required columns in the cleaned layer, under their cleaned names.
SILVER_TYPES: dict[str, str] = {
    RENAMES.get(name, name): {
        "VendorID": "int",
        "passenger_count": "int",
        "RatecodeID": "int",
        "payment_type": "int",
        "tpep_pickup_datetime": "timestamp",
        "tpep_dropoff_datetime": "timestamp",
    }.get(name, BRONZE_TYPES[name])
    for name in REQUIRED_COLUMNS
}

TRIP_COLUMNS: tuple[str, ...] = tuple(SILVER_TYPES)

LINEAGE_COLUMNS: tuple[str, ...] = ("ingested_at", "source_file", "pipeline_year", "pipeline_month")
LOAD_PERIOD: tuple[str, str] = ("pipeline_year", "pipeline_month")
PICKUP_PERIOD: tuple[str, str] = ("pickup_year", "pickup_month")
TRIP_KEY: tuple[str, str] = ("vendor_id", "tpep_pickup_datetime")

DERIVED_COLUMNS: tuple[str, ...] = (
    "trip_duration_minutes",
    "fare_per_mile",
    "pickup_date",
    "pickup_hour",
    "pickup_dow",
    "pickup_month",
    "pickup_year",
    "payment_type_label",
    "is_outlier",
    "silver_processed_at",
)

SILVER_COLUMNS: tuple[str, ...] = TRIP_COLUMNS + LINEAGE_COLUMNS + DERIVED_COLUMNS

# Payment codes and their labels; any other code has no label.
PAYMENT_LABELS: dict[int, str] = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Day-of-week numbers as Spark's dayofweek returns them (1 = Sunday) and their names.
DAY_LABELS: dict[int, str] = {
    1: "Sunday",
    2: "Monday",
    3: "Tuesday",
    4: "Wednesday",
    5: "Thursday",
    6: "Friday",
    7: "Saturday",
}

# Trip-distance bands: (upper bound in miles, exclusive; label).  The dash is U+2013.
DISTANCE_BANDS: tuple[tuple[float, str], ...] = (
    (1.0, "< 1 mile"),
    (3.0, "1–3 miles"),
    (7.0, "3–7 miles"),
    (15.0, "7–15 miles"),
)
LONGEST_BAND = "15+ miles"

OUTLIER_FARE = 500.0


def _lookup(mapping: dict[int, str], key: Column) -> Column:
    literal_map = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(literal_map, key.cast("int"))


def payment_label(payment_type: Column) -> Column:
    """Label of a payment code; NULL for codes without one (0, 7, NULL...)."""
    return _lookup(PAYMENT_LABELS, payment_type)


def day_of_week_label(dow: Column) -> Column:
    """'Sunday' for 1 through 'Saturday' for 7."""
    return _lookup(DAY_LABELS, dow)


def distance_band(distance: Column) -> Column:
    """Band label of a trip distance; NULL distances fall in the longest band."""
    expr = None
    for upper, label in DISTANCE_BANDS:
        expr = F.when(distance < upper, label) if expr is None else expr.when(distance < upper, label)
    return expr.otherwise(LONGEST_BAND)


def trip_duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Whole seconds between pickup and dropoff, in minutes rounded half up to 2 decimals."""
    seconds = F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)
    return short_half_up_div(seconds, F.lit(60).cast("bigint"), 2)


def fare_per_mile(
    fare: Column, distance: Column, fares: Column | None = None, distances: Column | None = None
) -> Column:
    """Fare divided by distance, rounded half up to 2 decimals; NULL unless distance > 0.

    Distances with more than six decimals are divided as they are.  ``fares`` and
    ``distances`` are the ``micros`` of both, if the caller has them as columns.
    """
    fares = micros(fare) if fares is None else fares
    distances = micros(distance) if distances is None else distances
    whole = distances.cast("double") / F.lit(float(MICROS_PER_UNIT)) == distance
    short = (F.abs(fares) < F.lit(10**15)) & (distances < F.lit(10**15))
    quick = short_half_up_div(fares.cast("bigint"), distances.cast("bigint"), 2)
    exact = F.when(whole & short, quick).when(whole, half_up_div(fares, distances, 2))
    return F.when(distance > 0, F.coalesce(exact, F.round(fare / distance, 2)))


def with_derived_columns(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Add the ten derived Silver columns to standardised, valid trips."""
    pickup = F.col("tpep_pickup_datetime")
    # Columns of their own, as written out at each use they make code too long for Java to compile.
    exact = df.withColumns({"_fares": micros("fare_amount"), "_distances": micros("trip_distance")})
    return exact.withColumns(
        {
            "trip_duration_minutes": trip_duration_minutes(pickup, F.col("tpep_dropoff_datetime")),
            "fare_per_mile": fare_per_mile(
                *map(F.col, ("fare_amount", "trip_distance", "_fares", "_distances"))
            ),
            "pickup_date": F.to_date(pickup),
            "pickup_hour": F.hour(pickup),
            "pickup_dow": F.dayofweek(pickup),
            "pickup_month": F.month(pickup),
            "pickup_year": F.year(pickup),
            "payment_type_label": payment_label(F.col("payment_type")),
            "is_outlier": F.col("fare_amount") > F.lit(OUTLIER_FARE),
            "silver_processed_at": processed_at if processed_at is not None else F.current_timestamp(),
        }
    ).drop("_fares", "_distances")
