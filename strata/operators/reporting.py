"""Reporting (Gold) aggregates, rankings, rolling averages and headline figures.

Every builder takes the Gold input - valid, deduplicated, non-outlier trips -
and returns a lazy DataFrame.  Grouped aggregates run as partial plus final
hash aggregates, so only one row per group and map task crosses the shuffle.
Windows and top-k run only on already aggregated rows, whose size is bounded
by the number of groups (days, hour slots, zone pairs), not by the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rounding import exact_mean, exact_total, half_up_div, micros, unrounded_mean
from strata.functions.trips import day_of_week_label, distance_band

TOP_ROUTES = 50
BUSIEST_SLOTS = 5
TOP_DESTINATIONS = 5
ROLLING_ROWS = 7
SHORT_TRIP_BAND = "< 1 mile"

# Row order of each published table: dates, then weekday and hour, most trips
# first, and band labels as text.
ORDERS = {
    "daily_revenue": [("pickup_date", "asc")],
    "hourly_patterns": [("pickup_dow", "asc"), ("pickup_hour", "asc")],
    "payment_analysis": [("trip_count", "desc"), ("payment_type_label", "asc")],
    "top_routes": [("trip_count", "desc"), ("pickup_location_id", "asc"), ("dropoff_location_id", "asc")],
    "distance_bands": [("distance_band", "asc")],
}


def order_columns(name: str) -> list:
    """Sort expressions of a published table; ascending keys put NULLs last."""
    return [F.desc(c) if d == "desc" else F.asc_nulls_last(c) for c, d in ORDERS[name]]


def _sorted(df: DataFrame, order: list, sort: bool) -> DataFrame:
    return df.orderBy(*order) if sort else df


# Measures whose exact sums and non-NULL counts the reporting tables are built from.
MEASURES = ("fare_amount", "total_amount", "tip_amount", "trip_distance", "trip_duration_minutes", "passenger_count")

# Group keys of each published table.
TABLE_KEYS = {
    "daily_revenue": ("pickup_date",),
    "hourly_patterns": ("pickup_hour", "pickup_dow"),
    "payment_analysis": ("payment_type_label",),
    "top_routes": ("pickup_location_id", "dropoff_location_id"),
    "distance_bands": ("distance_band",),
}


# Measures each table reports on; a table built on its own reads only these.
TABLE_MEASURES = {
    "daily_revenue": MEASURES,
    "hourly_patterns": ("fare_amount", "trip_distance", "trip_duration_minutes"),
    "payment_analysis": ("fare_amount", "total_amount", "tip_amount"),
    "top_routes": ("fare_amount", "trip_distance", "tip_amount"),
    "distance_bands": ("fare_amount", "tip_amount", "trip_duration_minutes"),
}


def _sums(m: str) -> str:
    return f"sum_{m}"


def _counts(m: str) -> str:
    return f"count_{m}"


def partial_sums(trips: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Rows, exact sums (micros) and non-NULL counts of ``measures`` per group of ``keys``.

    Sums and counts add up exactly, so partial sums of parts of the data
    (map tasks, pickup periods) combine into the sums of the whole.
    """
    aggs = [F.count(F.lit(1)).alias("trips")]
    for m in measures:
        aggs += [F.sum(micros(m)).alias(_sums(m)), F.count(micros(m)).alias(_counts(m))]
    return _with_band(trips, keys).groupBy(*keys).agg(*aggs)


def combine(sums: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Add up partial sums over everything but ``keys``."""
    aggs = [F.sum("trips").alias("trips")]
    for m in measures:
        aggs += [F.sum(_sums(m)).alias(_sums(m)), F.sum(_counts(m)).alias(_counts(m))]
    return sums.groupBy(*keys).agg(*aggs)


def _with_band(trips: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    if "distance_band" in keys and "distance_band" not in trips.columns:
        return trips.withColumn("distance_band", distance_band(F.col("trip_distance")))
    return trips


def _total(m: str) -> Column:
    return half_up_div(F.col(_sums(m)), F.lit(10**6), 2)


def _mean(m: str) -> Column:
    return half_up_div(F.col(_sums(m)), F.col(_counts(m)).cast("decimal(38,0)") * F.lit(10**6), 2)


def _count(name: str) -> Column:
    return F.col("trips").cast("bigint").alias(name)


def finish_daily_revenue(sums: DataFrame) -> DataFrame:
    return sums.select(
        "pickup_date",
        _count("total_trips"),
        _total("fare_amount").alias("total_fare_revenue"),
        _total("total_amount").alias("total_revenue"),
        _total("tip_amount").alias("total_tips"),
        _mean("fare_amount").alias("avg_fare"),
        _mean("trip_distance").alias("avg_distance_miles"),
        _mean("trip_duration_minutes").alias("avg_duration_minutes"),
        _mean("passenger_count").alias("avg_passengers"),
    )


def finish_hourly_patterns(sums: DataFrame) -> DataFrame:
    return sums.select(
        "pickup_hour",
        "pickup_dow",
        _count("total_trips"),
        _mean("fare_amount").alias("avg_fare"),
        _mean("trip_distance").alias("avg_distance"),
        _mean("trip_duration_minutes").alias("avg_duration"),
        day_of_week_label(F.col("pickup_dow")).alias("day_of_week_label"),
    )


def finish_payment_analysis(sums: DataFrame) -> DataFrame:
    """Payment rows; the share divides by all trips through a window over the few grouped rows."""
    all_trips = F.sum("trips").over(Window.partitionBy())
    return sums.select(
        "payment_type_label",
        _count("trip_count"),
        _total("total_amount").alias("total_revenue"),
        _mean("total_amount").alias("avg_fare"),
        _mean("tip_amount").alias("avg_tip"),
        half_up_div(F.col(_sums("tip_amount")) * F.lit(100), F.col(_sums("fare_amount")), 2).alias("tip_rate_pct"),
        half_up_div(F.col("trips") * F.lit(100), all_trips, 2).alias("share_of_trips_pct"),
    )


def finish_routes(sums: DataFrame) -> DataFrame:
    return sums.select(
        "pickup_location_id",
        "dropoff_location_id",
        _count("trip_count"),
        _mean("fare_amount").alias("avg_fare"),
        _mean("trip_distance").alias("avg_distance"),
        _mean("tip_amount").alias("avg_tip"),
    )


def finish_top_routes(sums: DataFrame, top_n: int = TOP_ROUTES) -> DataFrame:
    """The ``top_n`` busiest zone pairs; ties go to the lower pickup, then dropoff zone.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its best
    ``top_n`` routes, so no full sort of the routes happens.
    """
    return finish_routes(sums).orderBy(*order_columns("top_routes")).limit(top_n)


def finish_distance_bands(sums: DataFrame) -> DataFrame:
    return sums.select(
        "distance_band",
        _count("trip_count"),
        _mean("fare_amount").alias("avg_fare"),
        _mean("tip_amount").alias("avg_tip"),
        _mean("trip_duration_minutes").alias("avg_duration_min"),
    )


FINISHERS = {
    "daily_revenue": finish_daily_revenue,
    "hourly_patterns": finish_hourly_patterns,
    "payment_analysis": finish_payment_analysis,
    "top_routes": finish_top_routes,
    "distance_bands": finish_distance_bands,
}


def _table(name: str, trips: DataFrame, sort: bool) -> DataFrame:
    finished = FINISHERS[name](partial_sums(trips, TABLE_KEYS[name], TABLE_MEASURES[name]))
    return _sorted(finished, order_columns(name), sort and name != "top_routes")


def daily_revenue(trips: DataFrame, sort: bool = True) -> DataFrame:
    """Trips, revenue, tips and average trip measures per pickup date."""
    return _table("daily_revenue", trips, sort)


def hourly_patterns(trips: DataFrame, sort: bool = True) -> DataFrame:
    """Demand and average measures per (pickup hour, day of week); empty slots are absent."""
    return _table("hourly_patterns", trips, sort)


def payment_analysis(trips: DataFrame, sort: bool = True) -> DataFrame:
    """Trips, revenue, tips and share of trips per payment label (NULL is one group).

    ``avg_fare`` averages ``total_amount``, as the published table defines it.
    """
    return _table("payment_analysis", trips, sort)


def top_routes(trips: DataFrame, top_n: int = TOP_ROUTES, sort: bool = True) -> DataFrame:
    """The ``top_n`` busiest zone pairs, always in rank order (``sort`` is accepted like the others')."""
    return finish_top_routes(partial_sums(trips, TABLE_KEYS["top_routes"], TABLE_MEASURES["top_routes"]), top_n)


def distance_bands(trips: DataFrame, sort: bool = True) -> DataFrame:
    """Trips and average fare, tip and duration per distance band, ordered by label."""
    return _table("distance_bands", trips, sort)


def trip_measures(trips: DataFrame) -> DataFrame:
    """Partial sums of every reporting table per pickup period, from one scan.

    One aggregate over GROUPING SETS of (pickup period + each table's keys):
    Spark expands each trip once per table inside the scan stage and
    combines on the map side, so only one shuffle of partial sums runs for
    all five tables.  ``gold_table`` names the table a row belongs to; keys of
    other tables are NULL.  The result is bounded by periods x (days + hour
    slots + labels + zone pairs + bands), not by trips.
    """
    period = ("pickup_year", "pickup_month")
    keys = [k for name in TABLE_KEYS for k in TABLE_KEYS[name]]
    sets = [list(period + TABLE_KEYS[name]) for name in TABLE_KEYS]
    aggs = [F.count(F.lit(1)).alias("trips")]
    for m in MEASURES:
        aggs += [F.sum(m).alias(_sums(m)), F.count(m).alias(_counts(m))]
    table = None
    for name, table_keys in TABLE_KEYS.items():
        hit = F.grouping(table_keys[0]) == 0
        table = F.when(hit, name) if table is None else table.when(hit, name)
    aggs.append(table.alias("gold_table"))
    # Converted before the trips are expanded, so once and not for every table.
    exact = trips.select(
        *period, *[k for k in keys if k != "distance_band"], distance_band(F.col("trip_distance")).alias("distance_band"),
        *[micros(m).alias(m) for m in MEASURES],
    )
    return exact.groupingSets(sets, *period, *keys).agg(*aggs)


# The columns of ``trip_measures``, so that its stored rows can be read when there are none.
MEASURES_SCHEMA = (
    "pickup_year int, pickup_month int, pickup_date date, pickup_hour int, pickup_dow int, payment_type_label string, "
    "pickup_location_id int, dropoff_location_id int, distance_band string, trips bigint, "
    + "".join(f"{_sums(m)} decimal(38,0), {_counts(m)} bigint, " for m in MEASURES)
    + "gold_table string"
)


def tables_from_measures(measures: DataFrame) -> dict[str, DataFrame]:
    """The five reporting tables from stored partial sums of any set of pickup periods."""
    return {
        name: FINISHERS[name](
            combine(measures.where(F.col("gold_table") == name), TABLE_KEYS[name], TABLE_MEASURES[name])
        )
        for name in TABLE_KEYS
    }


def with_share(bands: DataFrame, count_col: str = "trip_count", name: str = "share_pct") -> DataFrame:
    """Add each row's percentage of the column total, rounded half up to 2 decimals."""
    total = F.sum(count_col).over(Window.partitionBy())
    return bands.withColumn(name, half_up_div(F.col(count_col) * F.lit(100), total, 2))


def distance_band_share(trips: DataFrame) -> DataFrame:
    """Distance bands plus each band's share of all trips."""
    return with_share(distance_bands(trips)).orderBy("distance_band")


def pickup_zone_share(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone and the zone's share of all trips, busiest first.

    Shows how concentrated demand is; partial aggregation keeps a hot zone
    to one row per map task before the shuffle.
    """
    zones = trips.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trip_count"))
    return with_share(zones).orderBy(F.desc("trip_count"), F.asc_nulls_last("pickup_location_id"))


def revenue_rolling_avg(daily: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Daily revenue plus the mean rounded total_revenue over this row and the ``rows - 1`` before it.

    The frame counts rows, not days.  The window has no partition key, so it
    runs in one task: it is meant for the daily table, one row per date.
    """
    w = Window.orderBy("pickup_date").rowsBetween(-(rows - 1), 0)
    m = micros("total_revenue")
    avg = half_up_div(F.sum(m).over(w), F.count(m).over(w).cast("decimal(38,0)") * F.lit(10**6), 2)
    return daily.withColumn("revenue_7day_avg", avg).orderBy("pickup_date")


def route_rank(routes: DataFrame) -> DataFrame:
    """Rank routes within their pickup zone by trip count; ties share a rank and leave gaps."""
    w = Window.partitionBy("pickup_location_id").orderBy(F.desc("trip_count"))
    return routes.withColumn("rank_within_pickup_zone", F.rank().over(w))


def top_destinations(ranked_routes: DataFrame, n: int = TOP_DESTINATIONS) -> DataFrame:
    """Rank-1 routes per pickup zone (ties kept), the ``n`` with most trips."""
    return (
        ranked_routes.where(F.col("rank_within_pickup_zone") == 1)
        .orderBy(
            F.desc("trip_count"),
            F.asc_nulls_last("pickup_location_id"),
            F.asc_nulls_last("dropoff_location_id"),
        )
        .limit(n)
    )


def busiest_slots(hourly: DataFrame, n: int = BUSIEST_SLOTS) -> DataFrame:
    """The ``n`` hour-and-weekday slots with most trips; ties by weekday, then hour."""
    return hourly.orderBy(F.desc("total_trips"), F.asc("pickup_dow"), F.asc("pickup_hour")).limit(n)


def trips_by_hour(silver: DataFrame) -> DataFrame:
    """Trips per pickup hour."""
    return silver.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("count")).orderBy("pickup_hour")


def tips_by_payment(silver: DataFrame) -> DataFrame:
    """Trips and mean tip per payment label, most trips first."""
    return (
        silver.groupBy("payment_type_label")
        .agg(F.count(F.lit(1)).alias("trips"), exact_mean("tip_amount").alias("avg_tip"))
        .orderBy(F.desc("trips"), F.asc_nulls_last("payment_type_label"))
    )


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days whose trips or revenue differ between two states of the daily revenue table."""
    side = lambda df, name: df.select(
        "pickup_date", F.col("total_trips").alias(f"trips_{name}"), F.col("total_revenue").alias(f"revenue_{name}")
    )
    days = side(before, "before").join(side(after, "after"), "pickup_date", "full")
    cents = lambda c: F.coalesce(F.round(F.col(c) * 100).cast("bigint"), F.lit(0))
    trips = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("trips_before", "trips_after")]
    return days.where(
        ~F.col("trips_before").eqNullSafe(F.col("trips_after"))
        | ~F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
    ).select(
        "pickup_date",
        *trips,
        "revenue_before",
        "revenue_after",
        ((cents("revenue_after") - cents("revenue_before")) / 100).alias("revenue_change"),
    )


def kpi_summary(daily: DataFrame, payments: DataFrame, hourly: DataFrame, bands: DataFrame) -> DataFrame:
    """One row of headline figures from the daily, payment, hourly and band tables.

    The four small tables are tagged and stacked, then reduced by one global
    aggregate; the "top" rows are picked with min_by on an ordering struct.
    """
    tagged = (
        daily.select(F.lit("day").alias("_part"), "total_trips", "total_revenue", "avg_fare", "avg_distance_miles")
        .unionByName(
            payments.select(
                F.lit("payment").alias("_part"), "payment_type_label", "trip_count", "share_of_trips_pct"
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            hourly.select(
                F.lit("slot").alias("_part"),
                F.col("total_trips").alias("slot_trips"),
                "pickup_dow",
                "pickup_hour",
                "day_of_week_label",
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            bands.select(F.lit("band").alias("_part"), "distance_band", "share_pct"), allowMissingColumns=True
        )
    )
    is_day = F.col("_part") == "day"
    top_payment = F.struct(
        -F.col("trip_count"), F.col("payment_type_label").isNull(), F.col("payment_type_label")
    )
    peak_slot = F.struct(-F.col("slot_trips"), F.col("pickup_dow"), F.col("pickup_hour"))
    on_payment = F.col("_part") == "payment"
    on_slot = F.col("_part") == "slot"
    return tagged.agg(
        F.sum(F.when(is_day, F.col("total_trips"))).cast("bigint").alias("total_trips"),
        exact_total(F.when(is_day, F.col("total_revenue"))).alias("total_revenue"),
        unrounded_mean(F.when(is_day, F.col("total_revenue"))).alias("avg_daily_revenue"),
        unrounded_mean(F.when(is_day, F.col("avg_fare"))).alias("avg_fare"),
        unrounded_mean(F.when(is_day, F.col("avg_distance_miles"))).alias("avg_distance"),
        F.min_by(F.col("payment_type_label"), F.when(on_payment, top_payment)).alias("top_payment_label"),
        F.min_by(F.col("share_of_trips_pct"), F.when(on_payment, top_payment)).alias("top_payment_share_pct"),
        F.min_by(F.col("pickup_hour"), F.when(on_slot, peak_slot)).cast("int").alias("peak_hour"),
        F.min_by(F.col("day_of_week_label"), F.when(on_slot, peak_slot)).alias("peak_day"),
        F.coalesce(
            F.max(F.when((F.col("_part") == "band") & (F.col("distance_band") == SHORT_TRIP_BAND), F.col("share_pct"))),
            F.lit(0.0),
        ).alias("short_trip_share_pct"),
    )


# The published reporting tables; each builder takes the Gold input and ``sort``.
GOLD_TABLES = {
    "daily_revenue": daily_revenue,
    "hourly_patterns": hourly_patterns,
    "payment_analysis": payment_analysis,
    "top_routes": top_routes,
    "distance_bands": distance_bands,
}
