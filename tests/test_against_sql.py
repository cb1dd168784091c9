"""Every query that SQL can state, compared with DuckDB over the sf0.01 files."""

import pytest

from strata.plans import queries, queries_sql
from tests.sql_compare import assert_same_rows, duckdb_over

READ_QUERIES = [
    "daily_revenue", "hourly_patterns", "payment_analysis", "top_routes", "distance_bands",
    "distance_band_share", "revenue_rolling_avg", "route_rank", "top_destinations", "busiest_slots",
    "trips_by_hour", "tips_by_payment", "kpi_summary", "cleaning_summary", "rejected_trips",
    "late_arrivals_by_period", "silver_partition_counts", "outlier_rate", "profile_duration",
    "profile_fare_per_mile", "profile_raw", "null_counts", "payment_code_counts", "pickup_range",
    "partition_counts", "table_shape", "build_gold", "monthly_scan", "dedup_trips", "rejected_by_rule",
    "pickup_zone_share", "standardize_trips", "monthly_drift", "removed_duplicates", "trips_under_way",
    "route_outliers", "daily_level_shifts", "rule_impact", "content_reconciliation",
]
SAME_AS = {"daily_revenue_from_raw": "DAILY_REVENUE"}


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("name", READ_QUERIES + list(SAME_AS))
def test_query_matches_sql(spark, sf001, con, name):
    df = getattr(queries, name)(spark, sf001)
    want = con.execute(getattr(queries_sql, SAME_AS.get(name, name.upper()))).fetchall()
    assert_same_rows(df.collect(), want)


@pytest.mark.parametrize("name", ["ingest_months", "bronze_append", "load_reconciliation", "reload_month", "rollback_load"])
def test_job_matches_sql(spark, sf0001, name):
    df = getattr(queries, name)(spark, sf0001)
    want = duckdb_over(sf0001).execute(getattr(queries_sql, name.upper())).fetchall()
    assert_same_rows(df.collect(), want)


def test_columns_match_sql(spark, sf001, con):
    for name in ("daily_revenue", "payment_analysis", "kpi_summary", "cleaning_summary", "rejected_trips"):
        df = getattr(queries, name)(spark, sf001)
        cols = [d[0] for d in con.execute(getattr(queries_sql, name.upper()) + " LIMIT 0").description]
        assert df.columns == cols, name


ODD_QUERIES = ["cleaning_summary", "dedup_trips", "rejected_by_rule", "kpi_summary", "daily_revenue", "top_routes"]
ODD_QUERIES += ["monthly_drift", "removed_duplicates", "route_outliers", "rule_impact", "content_reconciliation"]


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    df = getattr(queries, name)(spark, odd)
    want = duckdb_over(odd).execute(getattr(queries_sql, name.upper())).fetchall()
    assert_same_rows(df.collect(), want)


def test_reload_matches_sql_on_odd_rows(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    df = queries.reload_month(spark, odd)
    assert_same_rows(df.collect(), duckdb_over(odd).execute(queries_sql.RELOAD_MONTH).fetchall())
