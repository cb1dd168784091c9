"""Queries on lineage, history and columns that plain SQL over the files cannot state."""

from strata.plans import queries
from tests.sql_compare import duckdb_over


def test_load_history_lists_every_write(spark, sf0001):
    rows = queries.load_history(spark, sf0001).orderBy("version").collect()
    assert [(r.version, r.pipeline_year, r.pipeline_month) for r in rows] == [
        (0, 2024, 1), (1, 2024, 2), (2, 2024, 3), (3, 2024, 2)
    ]
    con = duckdb_over(sf0001)
    files = ("tripdata_2024_01", "tripdata_2024_02", "tripdata_2024_03", "tripdata_2024_02_resent")
    assert [r.rows_written for r in rows] == [con.execute(f"SELECT count(*) FROM {f}").fetchone()[0] for f in files]
    assert [r.written_at for r in rows] == sorted(r.written_at for r in rows)


def test_lineage_leaves_the_delivered_rows_alone(spark, sf0001):
    source = queries.monthly_scan(spark, sf0001)
    stamped = queries.bronze_lineage(spark, sf0001)
    assert stamped.select(source.columns).exceptAll(source).isEmpty() and stamped.count() == source.count()
    marks = stamped.select("source_file", "pipeline_year", "pipeline_month").distinct().collect()
    assert [tuple(r) for r in marks] == [("tripdata_2024_01", 2024, 1)]


def test_preview_shows_the_first_trips(spark, sf0001):
    shown = queries.silver_preview(spark, sf0001).collect()
    every = queries.warehouse(spark, sf0001, "silver").silver().select("tpep_pickup_datetime", "vendor_id").collect()
    first = sorted(every, key=lambda r: (r[0], r[1] is None, r[1] or 0))[:5]
    assert [(r.tpep_pickup_datetime, r.vendor_id) for r in shown] == [tuple(r) for r in first]


def test_promised_columns_are_there(spark, sf0001):
    found = {(r.layer, r.check_name): r.status for r in queries.dq_columns(spark, sf0001).collect()}
    assert len(found) == 4 and set(found.values()) == {"PASS"}
