"""What cleaning takes away: the duplicates dropped, and what each validity rule alone keeps out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rounding import MICROS_PER_UNIT, micros
from strata.functions.trips import LOAD_PERIOD, OUTLIER_FARE, TRIP_COLUMNS, TRIP_KEY
from strata.operators.cleaning import REASON, classify, rules, survivor_order

# Rows of one key that agree in these, too, are the same trip; amounts may have been corrected.
SAME_TRIP = ("tpep_dropoff_datetime", "trip_distance", "pickup_location_id", "dropoff_location_id")


def removed_duplicates(bronze: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Valid rows that duplicate removal drops, and whether their trip is lost with them.

    ``kind`` is 'lost trip' for the first row of a trip that shares vendor and
    pickup time with another trip that was kept, else 'repeat'.  Both rankings
    run in one shuffle on the trip key.
    """
    valid = classify(bronze, as_of).where(F.col(REASON).isNull()).drop(REASON)
    order = survivor_order(valid)
    key = Window.partitionBy(*TRIP_KEY).orderBy(*order)
    trip = Window.partitionBy(*TRIP_KEY, *SAME_TRIP).orderBy(*order)
    ranked = valid.withColumn("_in_key", F.row_number().over(key)).withColumn("_in_trip", F.row_number().over(trip))
    kind = F.when(F.col("_in_trip") == 1, "lost trip").otherwise("repeat")
    return ranked.where("_in_key > 1").select(*TRIP_COLUMNS, *LOAD_PERIOD, kind.alias("kind"))


def rule_impact(bronze: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Trips and revenue that the reports would gain or lose if one rule were left out.

    A row counts for a rule if it fails no other.  It may take its key from the
    row that survives now, so each key's survivor is found with and without
    the rows every rule holds back, all in one aggregate.
    """
    named = rules(as_of)
    failed = [F.when(~F.coalesce(passes, F.lit(False)), F.lit(name)) for name, passes in named]
    rest = [c for c in TRIP_COLUMNS if c not in TRIP_KEY] + list(LOAD_PERIOD)
    # The order of survivors, NULLs last, as a value of which the least wins.
    order = F.struct(*[x for c in rest for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    rows = bronze.select(*TRIP_KEY, order.alias("row"), F.array_compact(F.array(*failed)).alias("failed"))
    held_back = lambda name: (F.size("failed") == 1) & F.array_contains("failed", name)
    keys = rows.where(F.size("failed") < 2).groupBy(*TRIP_KEY).agg(
        F.min(F.when(F.size("failed") == 0, F.col("row"))).alias("kept"),
        *[F.min(F.when(held_back(name), F.col("row"))).alias(name) for name, _ in named],
    )
    names = [name for name, _ in named]
    freed = keys.select(
        "kept", F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("freed")) for n in names]))
    ).where("freed IS NOT NULL")
    freed = freed.withColumn("then", F.least("kept", "freed"))

    reported = lambda row: F.coalesce(F.col(f"{row}.fare_amount") <= OUTLIER_FARE, F.lit(False))
    trips = lambda row: reported(row).cast("int")
    revenue = lambda row: F.coalesce(F.when(reported(row), micros(f"{row}.total_amount")), F.lit(0))
    found = freed.groupBy("rule").agg(
        F.sum(trips("then") - trips("kept")).alias("trips"), F.sum(revenue("then") - revenue("kept")).alias("revenue")
    )
    every = bronze.sparkSession.createDataFrame([(name,) for name in names], "rule string")
    return every.join(found, "rule", "left").select(
        "rule",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips_change"),
        (F.coalesce("revenue", F.lit(0)).cast("double") / MICROS_PER_UNIT).alias("revenue_change"),
    )
