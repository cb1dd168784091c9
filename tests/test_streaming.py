"""Streams over a landing folder and over Bronze loads: exactly once across restarts."""

import os
import shutil

from strata.plans import jobs
from strata.plans.queries import AS_OF, fresh_lake
from strata.sources.monthly import monthly_path
from strata.streaming import arrivals, revenue
from strata.streaming import silver as silver_stream
from strata.operators import reporting
from tests.sql_compare import assert_same_rows


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def arrive(source_dir, landing, names):
    os.makedirs(local(landing), exist_ok=True)
    for name in names:
        shutil.copyfile(os.path.join(source_dir, name), os.path.join(local(landing), name))


def test_ingest_stream_loads_each_file_once_and_rejects_bad_ones(spark, sf0001):
    lake = fresh_lake(spark, "test-stream")
    landing, checkpoint = arrivals.landing_folder(lake), lake.path("_checkpoints", "ingest")
    arrive(sf0001, landing, ["tripdata_2024_02.parquet", "tripdata_2024_04.parquet"])
    arrivals.run_ingest_stream(lake, landing, checkpoint)
    arrivals.run_ingest_stream(lake, landing, checkpoint)
    arrive(sf0001, landing, ["tripdata_2024_01.parquet"])
    arrivals.run_ingest_stream(lake, landing, checkpoint)
    counts = [tuple(r) for r in arrivals.loaded_periods(lake).collect()]
    assert counts == [(2024, 1, 1004), (2024, 2, 1004)]
    assert [(r.pipeline_year, r.pipeline_month) for r in lake.history().collect()] == [(2024, 2), (2024, 1)]
    refused = arrivals.rejected_files(lake).collect()
    assert [(r.source_file, r.missing_columns) for r in refused] == [("tripdata_2024_04", ["congestion_surcharge"])]


def test_daily_revenue_stream_equals_batch(spark, sf0001):
    lake = fresh_lake(spark, "test-stream")
    landing, checkpoint = arrivals.landing_folder(lake), lake.path("_checkpoints", "revenue")
    arrive(sf0001, landing, ["tripdata_2024_03.parquet"])
    revenue.run_daily_revenue_stream(lake, landing, checkpoint, AS_OF)
    arrive(sf0001, landing, ["tripdata_2024_02.parquet", "tripdata_2024_01.parquet"])
    revenue.run_daily_revenue_stream(lake, landing, checkpoint, AS_OF)
    streamed = revenue.daily_revenue_table(lake).collect()

    batch = fresh_lake(spark, "test-batch")
    jobs.ingest_months(batch, sf0001, [(2024, 1), (2024, 2), (2024, 3)])
    jobs.clean_trips(batch, AS_OF)
    assert_same_rows(streamed, reporting.daily_revenue(batch.gold_input()).collect(), rel=0)


def test_silver_stream_equals_a_clean_rebuild(spark, sf0001):
    lake = fresh_lake(spark, "test-stream")
    checkpoint = lake.path("_checkpoints", "silver")
    resent = os.path.join(sf0001, "tripdata_2024_02_resent.parquet")
    for path, month in [
        (monthly_path(sf0001, 2024, 2), 2),
        (monthly_path(sf0001, 2024, 3), 3),
        (resent, 2),
        (monthly_path(sf0001, 2024, 1), 1),
    ]:
        jobs.ingest_file(lake, path, (2024, month))
        silver_stream.run_silver_stream(lake, checkpoint, AS_OF)

    batch = fresh_lake(spark, "test-batch")
    jobs.ingest_months(batch, sf0001, [(2024, 1), (2024, 3)])
    jobs.ingest_file(batch, resent, (2024, 2))
    jobs.clean_trips(batch, AS_OF)
    own = ["ingested_at", "source_file", "silver_processed_at"]
    streamed, clean = (t.drop(*own) for t in (silver_stream.streamed_silver(lake), batch.silver()))
    assert streamed.count() == clean.count()
    assert streamed.exceptAll(clean.select(streamed.columns)).isEmpty()


def test_late_and_damaged_files_do_not_block_the_stream(spark, sf0001):
    lake = fresh_lake(spark, "test-stream")
    landing, checkpoint = arrivals.landing_folder(lake), lake.path("_checkpoints", "ingest")
    arrive(sf0001, landing, ["tripdata_2024_03.parquet"])
    arrivals.run_ingest_stream(lake, landing, checkpoint)
    arrive(sf0001, landing, ["tripdata_2024_01.parquet"])
    damaged = os.path.join(local(landing), "tripdata_2024_02.parquet")
    with open(damaged, "wb") as file:  # made up for the test: not a Parquet file at all
        file.write(b"no trips in here" * 20)
    month_ago = os.path.getmtime(damaged) - 30 * 86400
    os.utime(os.path.join(local(landing), "tripdata_2024_01.parquet"), (month_ago, month_ago))
    os.utime(damaged, (month_ago - 60, month_ago - 60))
    arrivals.run_ingest_stream(lake, landing, checkpoint)
    assert [r.pipeline_month for r in arrivals.loaded_periods(lake).collect()] == [1, 3]
    assert [r.source_file for r in arrivals.rejected_files(lake).collect()] == ["tripdata_2024_02"]


def test_file_names_give_their_period():
    assert arrivals.period_of("/landing/tripdata_2024_02.parquet") == (2024, 2)
    assert arrivals.period_of("/landing/tripdata_2024_02_resent.parquet") == (2024, 2)
    assert arrivals.period_of("/landing/yellow_tripdata_2024-01.parquet") == (2024, 1)
    assert arrivals.period_of("/landing/notes.parquet") is None


def test_resent_file_replaces_its_period(spark, sf0001):
    lake = fresh_lake(spark, "test-stream")
    landing, checkpoint = arrivals.landing_folder(lake), lake.path("_checkpoints", "ingest")
    arrive(sf0001, landing, ["tripdata_2024_02.parquet"])
    arrivals.run_ingest_stream(lake, landing, checkpoint)
    arrive(sf0001, landing, ["tripdata_2024_02_resent.parquet"])
    arrivals.run_ingest_stream(lake, landing, checkpoint)
    assert [tuple(r) for r in arrivals.loaded_periods(lake).collect()] == [(2024, 2, 1013)]
    assert [r.source_file for r in lake.history().collect()] == ["tripdata_2024_02", "tripdata_2024_02_resent"]


def test_a_month_in_part_files_is_loaded_once_and_whole(spark, sf0001):
    lake = fresh_lake(spark, "test-stream")
    landing, checkpoint = arrivals.landing_folder(lake), lake.path("_checkpoints", "revenue")
    for month in (1, 2):
        trips = spark.read.parquet(monthly_path(sf0001, 2024, month))
        trips.repartition(3).write.parquet(monthly_path(landing, 2024, month))
    for names in ("tripdata_2024_02.parquet", "tripdata_2024_0[1-3].parquet"):
        revenue.run_daily_revenue_stream(lake, landing, checkpoint, AS_OF, names)
    assert [(r.source_file, r.rows_written) for r in lake.history().collect()] == [
        ("tripdata_2024_02", 1004), ("tripdata_2024_01", 1004)
    ]
    batch = fresh_lake(spark, "test-batch")
    jobs.ingest_months(batch, sf0001, [(2024, 1), (2024, 2)])
    jobs.clean_trips(batch, AS_OF)
    expected = reporting.daily_revenue(batch.gold_input()).collect()
    assert_same_rows(revenue.daily_revenue_table(lake).collect(), expected, rel=0)
