"""Ordered validity rules, the rejection audit and duplicate-trip removal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rounding import half_up_div
from strata.functions.trips import LOAD_PERIOD, SILVER_TYPES, TRIP_COLUMNS, TRIP_KEY

REASON = "reason"

# Rule names in the order they are applied; a rejected row is charged to the first it fails.
RULE_NAMES: tuple[str, ...] = (
    "negative_fares",
    "negative_distance",
    "invalid_pickup_time",
    "dropoff_before_pickup",
    "invalid_passengers",
)

MIN_PASSENGERS = 1
MAX_PASSENGERS = 8


def as_of_literal(as_of: str | dt.datetime | None) -> Column:
    """The clock value rules compare pickups with; None means the query's start time."""
    if as_of is None:
        return F.current_timestamp()
    text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(as_of, dt.datetime) else str(as_of)
    return F.lit(text).cast("timestamp")


def rules(as_of: str | dt.datetime | None = None) -> list[tuple[str, Column]]:
    """(name, predicate that a valid row satisfies), in order, over standardised columns."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return [
        ("negative_fares", F.col("fare_amount") > 0),
        ("negative_distance", F.col("trip_distance") >= 0),
        ("invalid_pickup_time", pickup.isNotNull() & (pickup <= as_of_literal(as_of))),
        ("dropoff_before_pickup", dropoff > pickup),
        ("invalid_passengers", F.col("passenger_count").between(MIN_PASSENGERS, MAX_PASSENGERS)),
    ]


def may_be_valid() -> Column:
    """Whether a raw row passes the rules at some date; its pickup month may then hold it one day."""
    fare, distance, passengers = (
        F.col(c).try_cast(SILVER_TYPES[c]) for c in ("fare_amount", "trip_distance", "passenger_count")
    )
    pickup, dropoff = (F.col(c).try_cast("timestamp") for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    passes = (fare > 0) & (distance >= 0) & (dropoff > pickup) & passengers.between(MIN_PASSENGERS, MAX_PASSENGERS)
    return F.coalesce(passes, F.lit(False))


def rejection_reason(as_of: str | dt.datetime | None = None) -> Column:
    """Name of the first rule a row fails, NULL for a valid row.

    A rule whose predicate is NULL (a NULL fare, say) counts as failed.
    """
    expr = None
    for name, predicate in rules(as_of):
        failed = ~F.coalesce(predicate, F.lit(False))
        expr = F.when(failed, name) if expr is None else expr.when(failed, name)
    return expr


def classify(df: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Add ``reason``: the first failed rule, or NULL when the row is valid."""
    return df.withColumn(REASON, rejection_reason(as_of))


def survivor_order(df: DataFrame) -> list[Column]:
    """Total order that picks one row among valid rows sharing a trip key.

    The lowest row by the other trip columns in order (NULLs last) wins, then
    the earliest load period, then lineage and any extra columns, so the
    survivor never depends on input order or partitioning.
    """
    rest = [c for c in TRIP_COLUMNS if c not in TRIP_KEY]
    tail = [c for c in df.columns if c not in TRIP_COLUMNS and c not in LOAD_PERIOD and c != REASON]
    return [F.asc_nulls_last(c) for c in rest + list(LOAD_PERIOD) + tail]


def drop_duplicate_trips(valid: DataFrame) -> DataFrame:
    """Keep one row per (vendor_id, tpep_pickup_datetime); NULL vendors are equal.

    One shuffle on the key.  The rank-1 filter lets Spark keep only the best
    row per key on the map side before the shuffle, so a key repeated
    millions of times still reaches the reducer as one row per map task.
    """
    w = Window.partitionBy(*TRIP_KEY).orderBy(*survivor_order(valid))
    return valid.withColumn("_key_rank", F.row_number().over(w)).where("_key_rank = 1").drop("_key_rank")


def cleaning_audit(classified: DataFrame) -> DataFrame:
    """One row of cleaning counts from rows carrying ``reason``.

    Duplicates are valid rows minus distinct valid keys.  Rejected rows are
    grouped without their key, so the one shuffle carries at most one row
    per valid key and five rejection groups per map task.
    """
    valid = F.col(REASON).isNull()
    per_key = classified.groupBy(
        *[F.when(valid, F.col(k)).alias(k) for k in TRIP_KEY], valid.alias("_valid"), F.col(REASON)
    ).agg(F.count(F.lit(1)).alias("_rows"))
    by_rule = {
        name: F.coalesce(F.sum(F.when(F.col(REASON) == name, F.col("_rows"))), F.lit(0)).alias(name)
        for name in RULE_NAMES
    }
    summary = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("bronze_rows"),
        F.count_if(F.col("_valid")).alias("silver_rows"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_rows"))), F.lit(0)).alias("_valid_rows"),
        *by_rule.values(),
    )
    return audit_summary(summary)


def audit_summary(counts: DataFrame) -> DataFrame:
    """Finish an audit from bronze_rows, silver_rows, _valid_rows and the rule counts."""
    rows_removed = F.col("bronze_rows") - F.col("silver_rows")
    return counts.select(
        F.col("bronze_rows").cast("bigint").alias("bronze_rows"),
        F.col("silver_rows").cast("bigint").alias("silver_rows"),
        rows_removed.cast("bigint").alias("rows_removed"),
        half_up_div(rows_removed * F.lit(100), F.col("bronze_rows"), 2).alias("removal_rate_pct"),
        (F.col("_valid_rows") - F.col("silver_rows")).cast("bigint").alias("duplicates_removed"),
        *[F.col(name).cast("bigint").alias(name) for name in RULE_NAMES],
        sum((F.col(name) for name in RULE_NAMES[1:]), F.col(RULE_NAMES[0])).cast("bigint").alias("total_removed"),
    )
