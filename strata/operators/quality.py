"""Data-quality checks: definitions, evaluation, suites and summaries.

A check is a named metric with a threshold and a comparison.  Metrics are
aggregate Column expressions, so every check on one table is evaluated by a
single aggregate - one scan - and the single result row is unfolded into one
row per check.  Results are DataFrames with the columns of ``RESULT_SCHEMA``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rounding import exact_mean, half_up_div

RESULT_SCHEMA = (
    "check_name string, layer string, status string, metric double, threshold double, "
    "message string, checked_at timestamp"
)
RESULT_COLUMNS = ("check_name", "layer", "status", "metric", "threshold", "message", "checked_at")

# Comparison names and what they test, metric against threshold.
COMPARISONS = {
    "lt": lambda m, t: m < t,
    "lte": lambda m, t: m <= t,
    "gt": lambda m, t: m > t,
    "gte": lambda m, t: m >= t,
    "eq": lambda m, t: m == t,
}

LAYERS = ("bronze", "silver", "gold")

# Default thresholds.
MIN_BRONZE_ROWS = 100_000
MAX_NULL_RATE = 0.01
MAX_BAD_FARES = 0
MAX_NONPOSITIVE_DURATION_RATE = 0.001
MIN_AVG_FARE = 2.0
MAX_AVG_FARE = 200.0


@dataclass(frozen=True)
class Check:
    """A named metric compared with a threshold.

    ``metric`` is an aggregate expression over the checked table, or a
    literal for checks on the schema.
    """

    name: str
    layer: str
    metric: Column
    threshold: float
    comparison: str
    message: str

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise ValueError(f"a check cannot compare by {self.comparison!r}; choose from {sorted(COMPARISONS)}")


def evaluate(df: DataFrame, checks: list[Check], by: tuple[str, ...] = ()) -> DataFrame:
    """Evaluate ``checks`` over ``df`` in one aggregate; one result row per check (and group, with ``by``)."""
    metrics = df.groupBy(*by).agg(*[c.metric.cast("double").alias(f"m{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.lit(c.layer).alias("layer"),
                F.when(
                    F.coalesce(COMPARISONS[c.comparison](F.col(f"m{i}"), F.lit(float(c.threshold))), F.lit(False)),
                    "PASS",
                )
                .otherwise("FAIL")
                .alias("status"),
                F.col(f"m{i}").alias("metric"),
                F.lit(float(c.threshold)).alias("threshold"),
                F.lit(f"{c.message} ({c.comparison} {c.threshold})").alias("message"),
                F.current_timestamp().alias("checked_at"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return metrics.select(*by, F.inline(rows))


def empty_results(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RESULT_SCHEMA)


def rate(numerator: Column, rows: Column, scale: int, empty: float) -> Column:
    """numerator / rows rounded half up to ``scale`` decimals; ``empty`` when there are no rows."""
    return F.when(rows == 0, F.lit(empty)).otherwise(half_up_div(numerator, rows, scale))


def column_present(df: DataFrame | None, column: str) -> Column:
    return F.lit(1.0 if df is not None and column in df.columns else 0.0)


def bronze_counts() -> dict[str, Column]:
    """What the Bronze checks count; the counts of parts add up to those of the whole."""
    return {
        "rows": F.count(F.lit(1)),
        "fare_nulls": F.count_if(F.col("fare_amount").isNull()),
        "pickup_nulls": F.count_if(F.col("tpep_pickup_datetime").isNull()),
    }


def silver_counts(silver: DataFrame) -> dict[str, Column]:
    """What the Silver checks count.

    The counts of pickup periods add up to those of the whole, distinct trip
    keys too: a key holds the pickup time, so it lies in one period only.
    """
    duration = F.col("trip_duration_minutes") if "trip_duration_minutes" in silver.columns else F.lit(None)
    return {
        "rows": F.count(F.lit(1)),
        "bad_fares": F.count_if(F.col("fare_amount") <= 0),
        "pickup_nulls": F.count_if(F.col("tpep_pickup_datetime").isNull()),
        "bad_durations": F.count_if(F.coalesce(duration <= 0, F.lit(True))),
        "keys": F.count_distinct(F.struct("vendor_id", "tpep_pickup_datetime")),
        "bad_passengers": F.count_if(~F.col("passenger_count").between(1, 8)),
    }


def added_up(counts: dict[str, Column]) -> dict[str, Column]:
    """The same counts from stored ones of parts, under their names."""
    return {name: F.coalesce(F.sum(name), F.lit(0)) for name in counts}


def bronze_checks(
    bronze: DataFrame,
    min_rows: int = MIN_BRONZE_ROWS,
    max_null_rate: float = MAX_NULL_RATE,
    counts: dict[str, Column] | None = None,
) -> list[Check]:
    """The checks of Bronze, over its rows or over the ``counts`` of its parts."""
    n = counts or bronze_counts()
    both_audit = F.lit(1.0 if {"ingested_at", "source_file"} <= set(bronze.columns) else 0.0)
    return [
        Check("minimum_row_count", "bronze", n["rows"], min_rows, "gte", "Bronze holds enough rows"),
        Check(
            "fare_amount_null_rate", "bronze", rate(n["fare_nulls"], n["rows"], 4, 1.0),
            max_null_rate, "lt", "Share of NULL fare_amount",
        ),
        Check(
            "pickup_datetime_null_rate", "bronze", rate(n["pickup_nulls"], n["rows"], 4, 1.0),
            max_null_rate, "lt", "Share of NULL tpep_pickup_datetime",
        ),
        Check("audit_columns_present", "bronze", both_audit, 1, "eq", "ingested_at and source_file exist"),
    ]


def silver_checks(
    silver: DataFrame,
    max_duration_rate: float = MAX_NONPOSITIVE_DURATION_RATE,
    counts: dict[str, Column] | None = None,
) -> list[Check]:
    """The checks of Silver, over its rows or over the ``counts`` of its parts."""
    n = counts or silver_counts(silver)
    return [
        Check("no_negative_fares", "silver", n["bad_fares"], MAX_BAD_FARES, "eq", "Rows with fare_amount <= 0"),
        Check("no_null_pickup_datetimes", "silver", n["pickup_nulls"], 0, "eq", "Rows without a pickup time"),
        Check(
            "trip_duration_positive_rate", "silver", rate(n["bad_durations"], n["rows"], 4, 1.0),
            max_duration_rate, "lt", "Share of trips with a NULL or non-positive duration",
        ),
        Check(
            "fare_per_mile_column_exists", "silver", column_present(silver, "fare_per_mile"),
            1, "eq", "fare_per_mile exists",
        ),
        Check(
            "duplicate_rate", "silver", rate(n["rows"] - n["keys"], n["rows"], 6, 0.0),
            0, "eq", "Share of rows repeating a (vendor_id, tpep_pickup_datetime) key",
        ),
        Check(
            "passenger_count_in_range", "silver", n["bad_passengers"], 0, "eq", "Rows with passenger_count outside 1 to 8",
        ),
    ]


def gold_results(
    spark: SparkSession,
    daily: DataFrame | None,
    payments: DataFrame | None,
    min_avg_fare: float = MIN_AVG_FARE,
    max_avg_fare: float = MAX_AVG_FARE,
) -> DataFrame:
    """Checks on the published daily revenue and payment tables.

    A missing table (None) makes its checks fail with metric 0.
    """
    def on(table: DataFrame | None, checks: list[Check]) -> DataFrame:
        if table is None:
            # Every check of a missing table fails, whatever its comparison would say.
            failing = [Check(c.name, c.layer, F.lit(0.0), c.threshold, c.comparison, c.message + "; table missing")
                       for c in checks]
            return evaluate(spark.range(1), failing).withColumn("status", F.lit("FAIL"))
        return evaluate(table, checks)

    mean_fare = F.coalesce(exact_mean("avg_fare"), F.lit(0.0))
    daily_checks = [
        Check("daily_revenue_has_rows", "gold", F.count(F.lit(1)), 1, "gte", "daily_revenue has rows"),
        Check(
            "total_revenue_positive", "gold",
            F.coalesce(F.sum(F.col("total_revenue").try_cast("decimal(28,6)")), F.lit(0)),
            0, "gt", "Sum of daily total_revenue",
        ),
        Check("avg_fare_reasonable_low", "gold", mean_fare, min_avg_fare, "gt", "Mean daily avg_fare"),
        Check("avg_fare_reasonable_high", "gold", mean_fare, max_avg_fare, "lt", "Mean daily avg_fare"),
    ]
    payment_checks = [
        Check("payment_analysis_has_types", "gold", F.count(F.lit(1)), 1, "gte", "payment_analysis has rows"),
    ]
    return on(daily, daily_checks).unionByName(on(payments, payment_checks))


def column_checks(layer: str, df: DataFrame | None, columns: tuple[str, ...]) -> list[Check]:
    """One presence check per column: metric 1 if the column exists, else 0."""
    return [
        Check(f"column_exists_{c}", layer, column_present(df, c), 1, "eq", f"{layer} has column {c}")
        for c in columns
    ]


def summarize(results: DataFrame) -> DataFrame:
    """One row: totals, the sorted names of failing checks and the overall verdict.

    No checks at all counts as passing.
    """
    failed = F.col("status") == "FAIL"
    return results.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(failed).alias("failed"),
        F.sort_array(F.collect_list(F.when(failed, F.col("check_name")))).alias("failed_checks"),
    ).withColumn("all_passed", F.col("failed") == 0)
