"""Trips out of line for their route, and days from which a figure stays at another level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rounding import MICROS_PER_UNIT, micros

LEAST_TRIPS = 10
FENCE = 3
HALF = 14
LEAST_SCORE = 6.0


def route_outliers(silver: DataFrame) -> DataFrame:
    """Trips whose fare lies far outside the middle half of their route's fares, with the route's limits.

    Quartiles come from counts of distinct fares, which tasks merge, and the
    limits are exact.  Routes with fewer than ``LEAST_TRIPS`` trips are not
    judged.
    """
    route = ["pickup_location_id", "dropoff_location_id"]
    trips = silver.select("vendor_id", "tpep_pickup_datetime", *route, "fare_amount", "is_outlier")
    trips = trips.withColumn("fare", micros("fare_amount").try_cast("bigint")).where("fare IS NOT NULL")
    quartile = lambda share: F.expr(f"cast(percentile_disc({share}) WITHIN GROUP (ORDER BY fare) AS bigint)")
    limits = trips.groupBy(*[F.col(c).alias(f"of_{c}") for c in route]).agg(
        F.count("*").alias("n"), quartile(0.25).alias("q1"), quartile(0.75).alias("q3")
    )
    limits = limits.where(F.col("n") >= LEAST_TRIPS).select(
        *[f"of_{c}" for c in route],
        F.expr(f"q1 - {FENCE} * (q3 - q1)").alias("low"),
        F.expr(f"q3 + {FENCE} * (q3 - q1)").alias("high"),
    )
    same = trips[route[0]].eqNullSafe(limits[f"of_{route[0]}"]) & trips[route[1]].eqNullSafe(limits[f"of_{route[1]}"])
    return trips.join(limits, same & ((F.col("fare") < F.col("low")) | (F.col("fare") > F.col("high")))).select(
        "vendor_id", "tpep_pickup_datetime", *route, "fare_amount",
        (F.col("low") / MICROS_PER_UNIT).alias("lower_limit"),
        (F.col("high") / MICROS_PER_UNIT).alias("upper_limit"),
        "is_outlier",
    )


def level_shifts(daily: DataFrame) -> DataFrame:
    """Days from which a daily figure runs at a lastingly different level, whatever its weekly rhythm.

    Two weeks from a day on are compared, weekday by weekday, with the two
    before.  Sums are exact, so equal differences have no deviation at all.
    Works on one row per day and figure.
    """
    names = [c for c in daily.columns if c != "pickup_date"]
    figures = F.array(*[F.struct(F.lit(c).alias("measure"), micros(c).alias("x")) for c in names])
    days = daily.where("pickup_date IS NOT NULL").select("pickup_date", F.inline(figures)).where("x IS NOT NULL")
    days = days.withColumn("day", F.unix_date("pickup_date"))
    by_day = Window.partitionBy("measure").orderBy("day")
    ahead = by_day.rangeBetween(0, HALF - 1)
    step = F.col("x") - F.first("x").over(by_day.rangeBetween(-HALF, -HALF))
    days = days.withColumn("step", step).select(
        "measure", "pickup_date", "day",
        F.count("*").over(by_day.rangeBetween(-HALF, HALF - 1)).alias("present"),
        (F.sum("x").over(by_day.rangeBetween(-HALF, -1)).cast("double") / (HALF * MICROS_PER_UNIT)).alias("level_before"),
        (F.sum("x").over(ahead).cast("double") / (HALF * MICROS_PER_UNIT)).alias("level_after"),
        F.sum("step").over(ahead).alias("total"),
        F.sum(F.col("step") * F.col("step")).over(ahead).alias("squares"),
    )
    spread = F.col("squares") * HALF - F.col("total") * F.col("total")
    score = F.when(F.col("total") == 0, 0.0).when(
        spread == 0, F.signum(F.col("total").cast("double")) * F.lit(float("inf"))
    ).otherwise(F.col("total").cast("double") * F.sqrt(F.lit(HALF - 1.0) / spread.cast("double")))
    judged = days.where(F.col("present") == 2 * HALF).withColumn("score", score).withColumn("size", F.abs("score"))
    nearby = lambda low, high: F.coalesce(F.max("size").over(by_day.rangeBetween(low, high)), F.lit(-1.0))
    peak = (F.col("size") > nearby(1 - HALF, -1)) & (F.col("size") >= nearby(1, HALF - 1))
    return judged.select(
        "measure", "pickup_date", "level_before", "level_after", "score", ((F.col("size") >= LEAST_SCORE) & peak).alias("is_shift")
    )
