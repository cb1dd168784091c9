"""The results of the runnable queries, stated as DuckDB SQL over the monthly files.

Each constant is one SQL text over views named like the files
(``tripdata_2024_01`` ...).  They restate the cleaning rules, duplicate
survivor, derived columns and aggregates independently of the Spark code, so
tests can compare the two.  DuckDB differs from Spark in a few defaults that
the texts account for: its double-to-integer cast rounds (Spark truncates),
its ``dayofweek`` starts at 0, and its decimal division returns doubles, so
half-up rounding is done on whole numbers of millionths here as in Spark.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"
LOADED_FILES = (("tripdata_2024_01", 2024, 1), ("tripdata_2024_02", 2024, 2), ("tripdata_2024_03", 2024, 3))
RELOADED_FILES = (
    ("tripdata_2024_01", 2024, 1),
    ("tripdata_2024_02_resent", 2024, 2),
    ("tripdata_2024_03", 2024, 3),
)


def _micros(x: str) -> str:
    return f"CAST(TRY_CAST({x} AS DECIMAL(28,6)) * 1000000 AS HUGEINT)"


def _half_up(n: str, d: str, scale: int) -> str:
    """round(n / d, scale) half away from zero, on whole numbers; NULL when d is 0."""
    n, d = f"CAST({n} AS HUGEINT)", f"CAST({d} AS HUGEINT)"
    magnitude = f"((2 * abs({n}) * {10**scale} + abs({d})) // (2 * abs({d})))"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) AND {n} <> 0 THEN -1 ELSE 1 END)"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST({sign} * {magnitude} AS DOUBLE) / {float(10**scale)} END)"


def _sum2(x: str) -> str:
    return _half_up(f"sum({_micros(x)})", "1000000", 2)


def _mean2(x: str) -> str:
    return _half_up(f"sum({_micros(x)})", f"count({_micros(x)}) * 1000000", 2)


def _whole(x: str, sql_type: str) -> str:
    """Spark's try_cast of a number to a whole type: truncation toward zero."""
    return f"TRY_CAST(trunc(CAST({x} AS DOUBLE)) AS {sql_type})"


def _standardized(table: str, year: int, month: int) -> str:
    return f"""
  SELECT {_whole('VendorID', 'INTEGER')} AS vendor_id,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
         {_whole('passenger_count', 'INTEGER')} AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         {_whole('RatecodeID', 'INTEGER')} AS rate_code_id,
         CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
         {_whole('PULocationID', 'INTEGER')} AS pickup_location_id,
         {_whole('DOLocationID', 'INTEGER')} AS dropoff_location_id,
         {_whole('payment_type', 'INTEGER')} AS payment_type,
         CAST(fare_amount AS DOUBLE) AS fare_amount,
         CAST(extra AS DOUBLE) AS extra,
         CAST(mta_tax AS DOUBLE) AS mta_tax,
         CAST(tip_amount AS DOUBLE) AS tip_amount,
         CAST(tolls_amount AS DOUBLE) AS tolls_amount,
         CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
         CAST(total_amount AS DOUBLE) AS total_amount,
         CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
         CAST({year} AS INTEGER) AS pipeline_year,
         CAST({month} AS INTEGER) AS pipeline_month
  FROM {table}"""


_SURVIVOR_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in (
        "tpep_dropoff_datetime", "passenger_count", "trip_distance", "rate_code_id", "store_and_fwd_flag",
        "pickup_location_id", "dropoff_location_id", "payment_type", "fare_amount", "extra", "mta_tax",
        "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
        "pipeline_year", "pipeline_month",
    )
)

_TRIP_COLUMNS = (
    "vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, rate_code_id, "
    "store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra, mta_tax, "
    "tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"
)


def _layers(files: tuple[tuple[str, int, int], ...]) -> str:
    """CTEs std, classified and silver (valid, deduplicated, derived) over ``files``."""
    union = "\n  UNION ALL".join(_standardized(*f) for f in files)
    return f"""WITH std AS ({union}
), classified AS (
  SELECT *,
    CASE WHEN NOT coalesce(fare_amount > 0, false) THEN 'negative_fares'
         WHEN NOT coalesce(trip_distance >= 0, false) THEN 'negative_distance'
         WHEN NOT coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_pickup_datetime <= {AS_OF}, false)
           THEN 'invalid_pickup_time'
         WHEN NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) THEN 'dropoff_before_pickup'
         WHEN NOT coalesce(passenger_count BETWEEN 1 AND 8, false) THEN 'invalid_passengers'
    END AS reason
  FROM std
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, tpep_pickup_datetime ORDER BY {_SURVIVOR_ORDER}) AS rn
  FROM classified WHERE reason IS NULL
), silver AS (
  SELECT {_TRIP_COLUMNS}, pipeline_year, pipeline_month,
    {_half_up("epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000", "60", 2)}
      AS trip_duration_minutes,
    CASE WHEN trip_distance > 0 THEN {_half_up(_micros('fare_amount'), _micros('trip_distance'), 2)} END
      AS fare_per_mile,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dow,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
    CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
    CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
      WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_label,
    fare_amount > 500 AS is_outlier
  FROM ranked WHERE rn = 1
), gi AS (
  SELECT * FROM silver WHERE is_outlier = false
)"""


SILVER_LAYERS = _layers(LOADED_FILES)

_DAILY = f"""daily AS (
  SELECT pickup_date, count(*) AS total_trips,
    {_sum2('fare_amount')} AS total_fare_revenue,
    {_sum2('total_amount')} AS total_revenue,
    {_sum2('tip_amount')} AS total_tips,
    {_mean2('fare_amount')} AS avg_fare,
    {_mean2('trip_distance')} AS avg_distance_miles,
    {_mean2('trip_duration_minutes')} AS avg_duration_minutes,
    {_mean2('passenger_count')} AS avg_passengers
  FROM gi GROUP BY pickup_date
)"""

_HOURLY = f"""hourly AS (
  SELECT pickup_hour, pickup_dow, count(*) AS total_trips,
    {_mean2('fare_amount')} AS avg_fare,
    {_mean2('trip_distance')} AS avg_distance,
    {_mean2('trip_duration_minutes')} AS avg_duration,
    CASE pickup_dow WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday' WHEN 4 THEN 'Wednesday'
      WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' END AS day_of_week_label
  FROM gi GROUP BY pickup_hour, pickup_dow
)"""

_PAYMENTS = f"""payments AS (
  SELECT payment_type_label, count(*) AS trip_count,
    {_sum2('total_amount')} AS total_revenue,
    {_mean2('total_amount')} AS avg_fare,
    {_mean2('tip_amount')} AS avg_tip,
    {_half_up(f"100 * sum({_micros('tip_amount')})", f"sum({_micros('fare_amount')})", 2)} AS tip_rate_pct,
    {_half_up("100 * count(*)", "(SELECT count(*) FROM gi)", 2)} AS share_of_trips_pct
  FROM gi GROUP BY payment_type_label
)"""

_ROUTES = f"""routes AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count,
    {_mean2('fare_amount')} AS avg_fare,
    {_mean2('trip_distance')} AS avg_distance,
    {_mean2('tip_amount')} AS avg_tip
  FROM gi GROUP BY pickup_location_id, dropoff_location_id
  ORDER BY trip_count DESC, pickup_location_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST
  LIMIT 50
)"""

_BANDS = f"""bands AS (
  SELECT distance_band, count(*) AS trip_count,
    {_mean2('fare_amount')} AS avg_fare,
    {_mean2('tip_amount')} AS avg_tip,
    {_mean2('trip_duration_minutes')} AS avg_duration_min
  FROM (SELECT *, CASE WHEN trip_distance < 1 THEN '< 1 mile' WHEN trip_distance < 3 THEN '1–3 miles'
                       WHEN trip_distance < 7 THEN '3–7 miles' WHEN trip_distance < 15 THEN '7–15 miles'
                       ELSE '15+ miles' END AS distance_band FROM gi)
  GROUP BY distance_band
), band_share AS (
  SELECT *, {_half_up("100 * trip_count", "sum(trip_count) OVER ()", 2)} AS share_pct FROM bands
)"""

_RANKED_ROUTES = """ranked_routes AS (
  SELECT *, CAST(rank() OVER (PARTITION BY pickup_location_id ORDER BY trip_count DESC) AS INTEGER)
    AS rank_within_pickup_zone
  FROM routes
)"""

DAILY_REVENUE = f"{SILVER_LAYERS}, {_DAILY}\nSELECT * FROM daily ORDER BY pickup_date"

HOURLY_PATTERNS = f"{SILVER_LAYERS}, {_HOURLY}\nSELECT * FROM hourly ORDER BY pickup_dow, pickup_hour"

PAYMENT_ANALYSIS = f"{SILVER_LAYERS}, {_PAYMENTS}\nSELECT * FROM payments ORDER BY trip_count DESC"

TOP_ROUTES = f"{SILVER_LAYERS}, {_ROUTES}\nSELECT * FROM routes"

DISTANCE_BANDS = f"{SILVER_LAYERS}, {_BANDS}\nSELECT * FROM bands ORDER BY distance_band"

DISTANCE_BAND_SHARE = f"{SILVER_LAYERS}, {_BANDS}\nSELECT * FROM band_share ORDER BY distance_band"

REVENUE_ROLLING_AVG = f"""{SILVER_LAYERS}, {_DAILY}
SELECT *,
  {_half_up(f"sum({_micros('total_revenue')}) OVER w", f"count({_micros('total_revenue')}) OVER w * 1000000", 2)}
    AS revenue_7day_avg
FROM daily
WINDOW w AS (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY pickup_date"""

ROUTE_RANK = f"{SILVER_LAYERS}, {_ROUTES}, {_RANKED_ROUTES}\nSELECT * FROM ranked_routes"

TOP_DESTINATIONS = f"""{SILVER_LAYERS}, {_ROUTES}, {_RANKED_ROUTES}
SELECT * FROM ranked_routes WHERE rank_within_pickup_zone = 1
ORDER BY trip_count DESC, pickup_location_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST
LIMIT 5"""

BUSIEST_SLOTS = f"""{SILVER_LAYERS}, {_HOURLY}
SELECT * FROM hourly ORDER BY total_trips DESC, pickup_dow, pickup_hour LIMIT 5"""

TRIPS_BY_HOUR = f"""{SILVER_LAYERS}
SELECT pickup_hour, count(*) AS "count" FROM silver GROUP BY pickup_hour ORDER BY pickup_hour"""

TIPS_BY_PAYMENT = f"""{SILVER_LAYERS}
SELECT payment_type_label, count(*) AS trips, {_mean2('tip_amount')} AS avg_tip
FROM silver GROUP BY payment_type_label ORDER BY trips DESC"""

KPI_SUMMARY = f"""{SILVER_LAYERS}, {_DAILY}, {_PAYMENTS}, {_HOURLY}, {_BANDS},
top_payment AS (
  SELECT payment_type_label, share_of_trips_pct FROM payments
  ORDER BY trip_count DESC, payment_type_label ASC NULLS LAST LIMIT 1
), peak AS (
  SELECT pickup_hour, day_of_week_label FROM hourly ORDER BY total_trips DESC, pickup_dow, pickup_hour LIMIT 1
)
SELECT CAST(sum(total_trips) AS BIGINT) AS total_trips,
  CAST(sum({_micros('total_revenue')}) AS DOUBLE) / 1000000.0 AS total_revenue,
  CAST(sum({_micros('total_revenue')}) AS DOUBLE) / (count({_micros('total_revenue')}) * 1000000.0)
    AS avg_daily_revenue,
  CAST(sum({_micros('avg_fare')}) AS DOUBLE) / (count({_micros('avg_fare')}) * 1000000.0) AS avg_fare,
  CAST(sum({_micros('avg_distance_miles')}) AS DOUBLE) / (count({_micros('avg_distance_miles')}) * 1000000.0)
    AS avg_distance,
  (SELECT payment_type_label FROM top_payment) AS top_payment_label,
  (SELECT share_of_trips_pct FROM top_payment) AS top_payment_share_pct,
  (SELECT pickup_hour FROM peak) AS peak_hour,
  (SELECT day_of_week_label FROM peak) AS peak_day,
  coalesce((SELECT share_pct FROM band_share WHERE distance_band = '< 1 mile'), 0.0) AS short_trip_share_pct
FROM daily"""

_RULES = ("negative_fares", "negative_distance", "invalid_pickup_time", "dropoff_before_pickup", "invalid_passengers")

CLEANING_SUMMARY = f"""{SILVER_LAYERS}, counts AS (
  SELECT count(*) AS bronze_rows, (SELECT count(*) FROM silver) AS silver_rows,
    count(*) FILTER (WHERE reason IS NULL) AS valid_rows,
    {", ".join(f"count(*) FILTER (WHERE reason = '{r}') AS {r}" for r in _RULES)}
  FROM classified
)
SELECT bronze_rows, silver_rows, bronze_rows - silver_rows AS rows_removed,
  {_half_up("100 * (bronze_rows - silver_rows)", "bronze_rows", 2)} AS removal_rate_pct,
  valid_rows - silver_rows AS duplicates_removed,
  {", ".join(_RULES)},
  {" + ".join(_RULES)} AS total_removed
FROM counts"""

REJECTED_TRIPS = f"""{SILVER_LAYERS}
SELECT {_TRIP_COLUMNS}, pipeline_year, pipeline_month, reason FROM classified WHERE reason IS NOT NULL"""

LATE_ARRIVALS_BY_PERIOD = f"""{SILVER_LAYERS}
SELECT pipeline_year, pipeline_month, pickup_year, pickup_month, count(*) AS trip_count,
  pickup_year * 12 + pickup_month < pipeline_year * 12 + pipeline_month AS is_late
FROM silver GROUP BY ALL ORDER BY ALL"""

SILVER_PARTITION_COUNTS = f"""{SILVER_LAYERS}
SELECT pickup_year, pickup_month, count(*) AS trip_count, count(*) FILTER (WHERE is_outlier) AS outlier_count
FROM silver GROUP BY ALL ORDER BY ALL"""

OUTLIER_RATE = f"""{SILVER_LAYERS}
SELECT count(*) AS silver_rows, count(*) FILTER (WHERE is_outlier) AS outlier_count,
  {_half_up("100 * count(*) FILTER (WHERE is_outlier)", "count(*)", 4)} AS outlier_pct
FROM silver"""


def _profile(source: str, columns: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min, "
        f"max(CAST({c} AS DOUBLE)) AS max FROM {source}"
        for c in columns
    )


PROFILE_DURATION = f"{SILVER_LAYERS}\n{_profile('silver', ('trip_duration_minutes',))}"

PROFILE_FARE_PER_MILE = f"{SILVER_LAYERS}\n{_profile('gi', ('fare_per_mile',))}"


def _bronze(files: tuple[tuple[str, int, int], ...]) -> str:
    """CTE bronze: the required columns in Bronze read-back types, with the load period."""
    parts = []
    for table, year, month in files:
        parts.append(
            f"""
  SELECT {_whole('VendorID', 'INTEGER')} AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         {_whole('passenger_count', 'BIGINT')} AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
         {_whole('RatecodeID', 'BIGINT')} AS RatecodeID, store_and_fwd_flag,
         {_whole('PULocationID', 'INTEGER')} AS PULocationID, {_whole('DOLocationID', 'INTEGER')} AS DOLocationID,
         {_whole('payment_type', 'BIGINT')} AS payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         '{table}' AS source_file, CAST({year} AS INTEGER) AS pipeline_year, CAST({month} AS INTEGER) AS pipeline_month
  FROM {table}"""
        )
    return "WITH bronze AS (" + "\n  UNION ALL".join(parts) + "\n)"


BRONZE = _bronze(LOADED_FILES)

PROFILE_RAW = f"""{BRONZE}
{_profile('bronze', ('fare_amount', 'trip_distance', 'passenger_count', 'total_amount', 'tip_amount'))}"""

NULL_COUNTS = f"""{BRONZE}
SELECT pipeline_year, pipeline_month,
  count(*) FILTER (WHERE fare_amount IS NULL) AS fare_amount_nulls,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS pickup_nulls,
  count(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance_nulls,
  count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count_nulls
FROM bronze GROUP BY ALL ORDER BY ALL"""

PAYMENT_CODE_COUNTS = f"""{BRONZE}
SELECT payment_type, count(*) AS "count" FROM bronze GROUP BY payment_type ORDER BY 2 DESC"""

PICKUP_RANGE = f"""{BRONZE}
SELECT pipeline_year, pipeline_month, min(tpep_pickup_datetime) AS earliest_pickup,
  max(tpep_pickup_datetime) AS latest_pickup
FROM bronze GROUP BY ALL ORDER BY ALL"""

PARTITION_COUNTS = f"""{BRONZE}
SELECT pipeline_year, pipeline_month, count(*) AS "count" FROM bronze GROUP BY ALL ORDER BY ALL"""

TABLE_SHAPE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_file, count(*) AS row_count, CAST(19 AS INTEGER) AS column_count FROM {t}"
    for t in ("tripdata_2024_01", "tripdata_2024_02", "tripdata_2024_02_resent", "tripdata_2024_03", "tripdata_2024_04")
)

BRONZE_APPEND = """SELECT CAST(2024 AS INTEGER) AS pipeline_year, CAST(1 AS INTEGER) AS pipeline_month,
  2 * (SELECT count(*) FROM tripdata_2024_01) AS row_count
UNION ALL
SELECT 2024, 2, (SELECT count(*) FROM tripdata_2024_02)"""

LOAD_RECONCILIATION = "\nUNION ALL\n".join(
    f"SELECT CAST(2024 AS INTEGER) AS pipeline_year, CAST({m} AS INTEGER) AS pipeline_month, "
    f"count(*) AS source_rows, count(*) AS bronze_rows, true AS matched FROM {t}"
    for t, _, m in LOADED_FILES
)

INGEST_MONTHS = "\nUNION ALL\n".join(
    [
        f"SELECT CAST(2024 AS INTEGER) AS year, CAST({m} AS INTEGER) AS month, '{t}' AS source_file, "
        f"count(*) AS rows_ingested FROM {t}"
        for t, _, m in LOADED_FILES
    ]
    + [
        "SELECT NULL, NULL, NULL, "
        + " + ".join(f"(SELECT count(*) FROM {t})" for t, _, _ in LOADED_FILES)
    ]
)

BUILD_GOLD = f"""{SILVER_LAYERS}, {_DAILY}, {_HOURLY}, {_PAYMENTS}, {_ROUTES}, {_BANDS}
SELECT 'daily_revenue' AS table_name, (SELECT count(*) FROM daily) AS row_count
UNION ALL SELECT 'hourly_patterns', (SELECT count(*) FROM hourly)
UNION ALL SELECT 'payment_analysis', (SELECT count(*) FROM payments)
UNION ALL SELECT 'top_routes', (SELECT count(*) FROM routes)
UNION ALL SELECT 'distance_bands', (SELECT count(*) FROM bands)"""

RELOAD_MONTH = f"""{_layers(RELOADED_FILES)}
SELECT pickup_year, pickup_month, count(*) AS trip_count FROM silver GROUP BY ALL ORDER BY ALL"""

MONTHLY_SCAN = "SELECT * FROM tripdata_2024_01"

STANDARDIZE_TRIPS = f"""{SILVER_LAYERS}
SELECT * FROM std"""

DEDUP_TRIPS = f"""{SILVER_LAYERS}
SELECT {_TRIP_COLUMNS}, pipeline_year, pipeline_month FROM ranked WHERE rn = 1"""

REJECTED_BY_RULE = f"""{SILVER_LAYERS}
SELECT pipeline_year, pipeline_month, reason, count(*) AS rejected_rows
FROM classified WHERE reason IS NOT NULL GROUP BY ALL ORDER BY ALL"""

PICKUP_ZONE_SHARE = f"""{SILVER_LAYERS}, zones AS (
  SELECT pickup_location_id, count(*) AS trip_count FROM gi GROUP BY pickup_location_id
)
SELECT *, {_half_up("100 * trip_count", "sum(trip_count) OVER ()", 2)} AS share_pct FROM zones
ORDER BY trip_count DESC, pickup_location_id"""

_DRIFT_COLUMNS = [c.strip() for c in _TRIP_COLUMNS.split(",") if not c.strip().endswith("_datetime")]


def _drift(column: str) -> str:
    """Shares at or below every value of either month, for each pair of successive months."""
    share = lambda p: (
        f"(SELECT count(*) FROM std s WHERE s.pipeline_month = {p} AND s.{column} <= v.{column})"
        f" / nullif((SELECT count({column}) FROM std s WHERE s.pipeline_month = {p}), 0)"
    )
    missing = lambda p: (
        f"(SELECT count(*) FILTER ({column} IS NULL) / count(*) FROM std s WHERE s.pipeline_month = {p})"
    )
    return f"""SELECT 2024, p.m, '{column}', {missing('p.m - 1')}, {missing('p.m')},
  (SELECT max(abs({share('p.m')} - {share('p.m - 1')}))
   FROM (SELECT DISTINCT {column} FROM std WHERE {column} IS NOT NULL) v)
FROM (VALUES (2), (3)) p(m)"""


MONTHLY_DRIFT = _layers(LOADED_FILES) + "\nUNION ALL\n".join(_drift(c) for c in _DRIFT_COLUMNS)

REMOVED_DUPLICATES = _layers(LOADED_FILES) + f"""SELECT {_TRIP_COLUMNS}, pipeline_year, pipeline_month,
  CASE WHEN row_number() OVER (
    PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pickup_location_id,
      dropoff_location_id ORDER BY rn) = 1 THEN 'lost trip' ELSE 'repeat' END AS kind
FROM ranked QUALIFY rn > 1"""

TRIPS_UNDER_WAY = _layers(LOADED_FILES) + """, steps AS (
  SELECT date_trunc('minute', tpep_pickup_datetime + INTERVAL 59999999 MICROSECONDS) AS m, 1 AS step FROM silver
  UNION ALL
  SELECT date_trunc('minute', tpep_dropoff_datetime + INTERVAL 59999999 MICROSECONDS), -1 FROM silver
), changes AS (
  SELECT m, sum(step) AS step FROM steps GROUP BY m HAVING sum(step) <> 0
), counted AS (
  SELECT m, lead(m) OVER (ORDER BY m) AS following, sum(step) OVER (ORDER BY m) AS n FROM changes
)
SELECT m, following - INTERVAL 1 MINUTE, CAST(n AS BIGINT) FROM counted WHERE n > 0"""

ROUTE_OUTLIERS = _layers(LOADED_FILES) + f"""SELECT vendor_id, tpep_pickup_datetime, s.pickup_location_id, s.dropoff_location_id,
  fare_amount, (4 * q1 - 3 * q3) / 1e6, (4 * q3 - 3 * q1) / 1e6, is_outlier
FROM silver s JOIN (
  SELECT pickup_location_id, dropoff_location_id,
    quantile_disc({_micros('fare_amount')}, 0.25) AS q1, quantile_disc({_micros('fare_amount')}, 0.75) AS q3
  FROM silver GROUP BY ALL HAVING count(*) >= 10
) r ON s.pickup_location_id IS NOT DISTINCT FROM r.pickup_location_id
  AND s.dropoff_location_id IS NOT DISTINCT FROM r.dropoff_location_id
WHERE {_micros('fare_amount')} < 4 * q1 - 3 * q3 OR {_micros('fare_amount')} > 4 * q3 - 3 * q1"""

_RULES = {
    "negative_fares": "fare_amount > 0",
    "negative_distance": "trip_distance >= 0",
    "invalid_pickup_time": f"tpep_pickup_datetime <= {AS_OF}",
    "dropoff_before_pickup": "tpep_dropoff_datetime > tpep_pickup_datetime",
    "invalid_passengers": "passenger_count BETWEEN 1 AND 8",
}


def _reported(left_out: str | None) -> str:
    """Trips and exact revenue of the reports when one rule is left out."""
    valid = " AND ".join(f"coalesce({test}, false)" for name, test in _RULES.items() if name != left_out)
    return f"""(SELECT count(*) AS n, coalesce(sum({_micros('total_amount')}), 0) AS revenue FROM (
    SELECT * FROM std WHERE {valid}
    QUALIFY row_number() OVER (PARTITION BY vendor_id, tpep_pickup_datetime ORDER BY {_SURVIVOR_ORDER}) = 1
  ) WHERE fare_amount <= 500)"""


RULE_IMPACT = _layers(LOADED_FILES) + "\nUNION ALL\n".join(
    f"SELECT '{name}', w.n - b.n, CAST(w.revenue - b.revenue AS DOUBLE) / 1e6 FROM {_reported(name)} w, {_reported(None)} b"
    for name in _RULES
)


def _by_day(table: str, month: int, sign: int) -> str:
    columns = [c for c in (
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
        "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
        "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    )]
    return f"SELECT {month} AS m, {sign} AS side, {', '.join(columns)} FROM {table}"


CONTENT_RECONCILIATION = "WITH both_sides AS (" + " UNION ALL ".join(
    _by_day(offered if sign == 1 else held, month, sign)
    for month, held, offered in (
        (1, "tripdata_2024_01", "tripdata_2024_01"),
        (2, "tripdata_2024_02", "tripdata_2024_02_resent"),
        (3, "tripdata_2024_03", "tripdata_2024_03"),
    )
    for sign in (1, -1)
) + """), counted AS (
  SELECT * EXCLUDE (side), count(*) FILTER (side = 1) AS s, count(*) FILTER (side = -1) AS b FROM both_sides GROUP BY ALL
)
SELECT 2024, m, CAST(tpep_pickup_datetime AS DATE) AS d, CAST(sum(s) AS BIGINT), CAST(sum(b) AS BIGINT), bool_and(s = b)
FROM counted GROUP BY m, d"""

ROLLBACK_LOAD = _layers(LOADED_FILES) + f"""SELECT pickup_year, pickup_month, count(*), {_sum2('total_amount')}
FROM silver GROUP BY pickup_year, pickup_month"""

DAILY_LEVEL_SHIFTS = f"""{SILVER_LAYERS}, {_DAILY}, figures AS (
  UNPIVOT (SELECT pickup_date, * EXCLUDE (pickup_date) REPLACE (CAST(total_trips AS DOUBLE) AS total_trips) FROM daily)
  ON COLUMNS(* EXCLUDE (pickup_date)) INTO NAME measure VALUE x
), steps AS (
  SELECT a.measure, a.pickup_date, {_micros('a.x')} AS x, {_micros('a.x')} - {_micros('b.x')} AS step
  FROM figures a LEFT JOIN figures b ON a.measure = b.measure AND b.pickup_date = a.pickup_date - 14
), judged AS (
  SELECT t.measure, t.pickup_date,
    sum(s.x) FILTER (s.pickup_date < t.pickup_date) / 14e6 AS before,
    sum(s.x) FILTER (s.pickup_date >= t.pickup_date) / 14e6 AS after,
    sum(s.step) FILTER (s.pickup_date >= t.pickup_date) AS total,
    avg(s.step) FILTER (s.pickup_date >= t.pickup_date) AS mean,
    stddev_samp(s.step) FILTER (s.pickup_date >= t.pickup_date) AS deviation
  FROM steps t JOIN steps s ON s.measure = t.measure AND s.pickup_date BETWEEN t.pickup_date - 14 AND t.pickup_date + 13
  GROUP BY ALL HAVING count(*) = 28
), scored AS (
  SELECT *, CASE WHEN total = 0 THEN 0 ELSE mean / (deviation / sqrt(14)) END AS score FROM judged
)
SELECT measure, pickup_date, before, after, score,
  abs(score) >= 6
  AND NOT EXISTS (SELECT 1 FROM scored o WHERE o.measure = s.measure AND (
    o.pickup_date BETWEEN s.pickup_date - 13 AND s.pickup_date - 1 AND abs(o.score) >= abs(s.score)
    OR o.pickup_date BETWEEN s.pickup_date + 1 AND s.pickup_date + 13 AND abs(o.score) > abs(s.score)))
FROM scored s"""
