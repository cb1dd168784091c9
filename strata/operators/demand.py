"""How many trips are under way at any minute, and how many to expect per zone and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000
MINUTES_A_DAY = 1440
# How many trips a zone needs at a weekday and hour before they count as much as the general pattern.
PATTERN_WEIGHT = 400.0


def _next_minute(time: str) -> Column:
    """The first full minute at or after a time, in minutes since 1970."""
    return F.expr(f"(unix_micros({time}) + pmod(-unix_micros({time}), {MINUTE})) div {MINUTE}")


def trips_under_way(silver: DataFrame) -> DataFrame:
    """Stretches of minutes with the same number of trips under way (pickup <= minute < dropoff).

    A trip adds one at its first full minute and takes one away at its end.
    Changes are summed up within days, next to running sums of whole days, so
    no task meets more than the minutes of a day or one line per day.
    """
    ends = silver.select(
        _next_minute("tpep_pickup_datetime").alias("first"), _next_minute("tpep_dropoff_datetime").alias("end")
    ).where("first < end")
    steps = ends.select(F.expr("inline(array(struct(first AS minute, 1 AS step), struct(end AS minute, -1 AS step)))"))
    changes = steps.groupBy("minute").agg(F.sum("step").alias("step")).where("step <> 0")
    changes = changes.withColumn("day", F.floor(F.col("minute") / MINUTES_A_DAY))

    days = Window.orderBy("day")
    totals = changes.groupBy("day").agg(F.sum("step").alias("total"), F.min("minute").alias("first"))
    totals = totals.select(
        "day",
        F.coalesce(F.sum("total").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(days).alias("next_day"),
    )
    day = Window.partitionBy("day").orderBy("minute")
    counted = changes.join(totals, "day").select(
        "minute",
        (F.col("before") + F.sum("step").over(day)).alias("trip_count"),
        F.coalesce(F.lead("minute").over(day), F.col("next_day")).alias("next"),
    )
    return counted.where("trip_count > 0").select(
        F.timestamp_seconds(F.col("minute") * 60).alias("first_minute"),
        F.timestamp_seconds((F.col("next") - 1) * 60).alias("last_minute"),
        "trip_count",
    )


def forecast(trips: DataFrame, first: dt.date, last: dt.date, start: dt.date, end: dt.date) -> DataFrame:
    """Expected trips per pickup zone and hour from ``start`` up to ``end``, learned from ``first`` to ``last``.

    The general pattern is the zone's share of all trips times the mean number
    of trips at that weekday and hour.  The zone's own mean replaces it the
    more, the more trips it rests on.
    """
    known = trips.where(
        F.col("pickup_location_id").isNotNull() & F.col("pickup_date").between(F.lit(first), F.lit(last))
    )
    cells = known.groupBy("pickup_location_id", "pickup_dow", "pickup_hour").agg(F.count("*").alias("n"))
    zones = cells.groupBy("pickup_location_id").agg(F.sum("n").alias("zone_trips"))
    slots = cells.groupBy("pickup_dow", "pickup_hour").agg(F.sum("n").alias("slot_trips"))
    total = zones.agg(F.sum("zone_trips").alias("all_trips"))
    spark = trips.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    ).groupBy(F.dayofweek("day").alias("pickup_dow")).agg(F.count("*").alias("days"))
    hours = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp") - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
        ).alias("hour_start")
    )
    hours = hours.withColumns({"pickup_dow": F.dayofweek("hour_start"), "pickup_hour": F.hour("hour_start")})
    hours = hours.join(days, "pickup_dow", "left").join(slots, ["pickup_dow", "pickup_hour"], "left")
    # Every zone has every hour: the result itself is this product.
    each = zones.crossJoin(F.broadcast(total)).withColumn("hours", F.lit(1)).join(
        F.broadcast(hours.withColumn("hours", F.lit(1))), "hours"
    )
    n = F.coalesce("n", F.lit(0))
    general = F.col("zone_trips") * F.coalesce("slot_trips", F.lit(0)) / F.col("all_trips")
    weight = n / (n + F.lit(PATTERN_WEIGHT))
    expected = (weight * n + (1 - weight) * general) / F.coalesce("days", F.lit(1))
    return each.join(cells, ["pickup_location_id", "pickup_dow", "pickup_hour"], "left").select(
        "pickup_location_id", "hour_start", expected.alias("forecast_trips")
    )


def against_actual(expected: DataFrame, trips: DataFrame) -> DataFrame:
    """Forecasts with the number of trips that came."""
    came = trips.groupBy("pickup_location_id", F.date_trunc("hour", "tpep_pickup_datetime").alias("hour_start")).agg(
        F.count("*").alias("came")
    )
    return expected.join(came, ["pickup_location_id", "hour_start"], "left").select(
        *expected.columns, F.coalesce("came", F.lit(0)).alias("actual_trips")
    )
