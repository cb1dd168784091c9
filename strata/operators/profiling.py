"""Profiles and counts that describe a layer: shapes, NULLs, ranges, distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rounding import half_up_div

RAW_PROFILE_COLUMNS = ("fare_amount", "trip_distance", "passenger_count", "total_amount", "tip_amount")
NULL_COUNT_COLUMNS = {
    "fare_amount_nulls": "fare_amount",
    "pickup_nulls": "tpep_pickup_datetime",
    "trip_distance_nulls": "trip_distance",
    "passenger_count_nulls": "passenger_count",
}


def profile(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column.

    One aggregate computes every statistic in a single scan; ``inline`` then
    turns the one wide row into one row per column.  NULLs are ignored and
    columns are profiled as doubles.
    """
    stats = []
    for i, name in enumerate(columns):
        x = F.col(name).cast("double")
        stats += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"c{i}").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, name in enumerate(columns)
        ]
    )
    return df.agg(*stats).select(F.inline(rows))


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: the table's name, row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("source_file"), "row_count", F.lit(len(df.columns)).alias("column_count")
    )


def null_counts(df: DataFrame, by: tuple[str, ...] = ("pipeline_year", "pipeline_month")) -> DataFrame:
    """NULLs (not NaN) in the critical raw columns, per group."""
    return (
        df.groupBy(*by)
        .agg(*[F.count_if(F.col(c).isNull()).alias(alias) for alias, c in NULL_COUNT_COLUMNS.items()])
        .orderBy(*by)
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value (NULL is a value), most frequent first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), F.asc_nulls_last(column))


def pickup_range(df: DataFrame, by: tuple[str, ...] = ("pipeline_year", "pipeline_month")) -> DataFrame:
    """Earliest and latest non-NULL pickup time per group."""
    pickup = F.col("tpep_pickup_datetime")
    return df.groupBy(*by).agg(F.min(pickup).alias("earliest_pickup"), F.max(pickup).alias("latest_pickup")).orderBy(*by)


def row_counts(df: DataFrame, by: tuple[str, ...], name: str = "count") -> DataFrame:
    """Rows per group; groups without rows are absent."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name)).orderBy(*by)


def period_number(year: Column, month: Column) -> Column:
    """Months since year 0, so periods compare as numbers."""
    return year * F.lit(12) + month


def late_arrivals(silver: DataFrame) -> DataFrame:
    """Trips per (load period, pickup period); is_late when the pickup period is earlier."""
    return (
        silver.groupBy("pipeline_year", "pipeline_month", "pickup_year", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .withColumn(
            "is_late",
            period_number(F.col("pickup_year"), F.col("pickup_month"))
            < period_number(F.col("pipeline_year"), F.col("pipeline_month")),
        )
        .orderBy("pipeline_year", "pipeline_month", "pickup_year", "pickup_month")
    )


def silver_partition_counts(silver: DataFrame) -> DataFrame:
    """Trips and fare outliers per pickup period."""
    return (
        silver.groupBy("pickup_year", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.count_if(F.col("is_outlier")).alias("outlier_count"))
        .orderBy("pickup_year", "pickup_month")
    )


def rejections_by_rule(rejected: DataFrame) -> DataFrame:
    """Rejected rows per load period and first failed rule, to watch rule drift month by month."""
    return row_counts(rejected, ("pipeline_year", "pipeline_month", "reason"), "rejected_rows")


def outlier_rate(silver: DataFrame) -> DataFrame:
    """Silver rows, fare outliers and their percentage to 4 decimals (NULL when empty)."""
    counts = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"), F.count_if(F.col("is_outlier")).alias("outlier_count")
    )
    return counts.withColumn(
        "outlier_pct", half_up_div(F.col("outlier_count") * F.lit(100), F.col("silver_rows"), 4)
    )


def preview(df: DataFrame, order: list[str], n: int = 5, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, NULLs last), of chosen columns.

    A top-k: each task keeps its first ``n`` rows, so no full sort runs.
    """
    chosen = df.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)
    return chosen.select(*columns) if columns else chosen


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that occur more often in one delivery of a file than in the other, with both counts.

    Columns are matched by name and compared exactly, in the first delivery's
    order; integers of different width compare by number, and NULL equals NULL.
    """
    wide = {f.name for f in (*old.schema, *new.schema) if f.dataType.typeName() == "long"}
    rows = [df.select(*[F.col(c).cast("bigint") if c in wide else F.col(c) for c in old.columns]) for df in (old, new)]
    count = lambda n: F.count_if(F.col("_new") == F.lit(n)).alias("new_count" if n else "old_count")
    both = rows[0].withColumn("_new", F.lit(0)).unionByName(rows[1].withColumn("_new", F.lit(1)))
    return both.groupBy(*old.columns).agg(count(0), count(1)).where("old_count <> new_count")
