"""A reload that stops midway is finished by the next run; Silver keeps its columns and few files."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from strata.operators.reporting import GOLD_TABLES
from strata.plans import jobs
from strata.plans.queries import AS_OF, fresh_lake
from strata.sources.lakehouse import Lakehouse
from strata.sources.monthly import monthly_path

MONTHS = [(2024, 1), (2024, 2), (2024, 3)]


class Stopped(Exception):
    pass


def built(spark, folder, february=None):
    lake = fresh_lake(spark, "test-reload")
    jobs.ingest_months(lake, folder, MONTHS)
    if february:
        jobs.ingest_file(lake, february, (2024, 2))
    jobs.clean_trips(lake, AS_OF)
    jobs.build_gold(lake)
    return lake


@pytest.fixture(scope="module")
def resent(spark, sf0001, tmp_path_factory):
    """The resent file with a new column and another type of passenger_count."""
    path = str(tmp_path_factory.mktemp("sent") / "resent.parquet")
    df = spark.read.parquet(os.path.join(sf0001, "tripdata_2024_02_resent.parquet"))
    df.withColumn("tariff", F.lit("night")).withColumn("passenger_count", F.col("passenger_count").cast("double")).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def clean(spark, sf0001, resent):
    return built(spark, sf0001, resent)


@pytest.mark.parametrize("stop_at", ["record_write", "write_silver", "write_rejected", "write_measures"])
def test_reload_after_a_stop_equals_a_clean_build(spark, sf0001, resent, clean, monkeypatch, stop_at):
    lake = built(spark, sf0001)

    def stop(*args, **kwargs):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(Lakehouse, stop_at, stop)
        with pytest.raises(Stopped):
            jobs.reload_month(lake, resent, (2024, 2), AS_OF)
    again = Lakehouse(spark, lake.root)
    jobs.reload_month(again, resent, (2024, 2), AS_OF)

    own = ["ingested_at", "silver_processed_at"]
    expected = clean.silver().drop(*own)
    got = again.silver().drop(*own).select(expected.columns)
    assert got.count() == expected.count() and got.exceptAll(expected).isEmpty()
    for name in GOLD_TABLES:
        assert sorted(again.gold(name).collect(), key=repr) == sorted(clean.gold(name).collect(), key=repr)
    assert again.waiting() == (set(), set())
    tariffs = again.silver().groupBy("pipeline_month").agg(F.collect_set("tariff").alias("t")).collect()
    assert {r.pipeline_month: r.t for r in tariffs} == {1: [], 2: ["night"], 3: []}


def test_silver_has_few_files_per_month(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        silver = built(spark, sf0001).silver()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    named = silver.select("pickup_year", "pickup_month", F.input_file_name().alias("file"))
    files = named.groupBy("pickup_year", "pickup_month").agg(F.count_distinct("file").alias("n"))
    assert files.agg(F.max("n")).first()[0] <= 2


def test_one_month_is_added_behind_gates(spark, sf0001, tmp_path):
    shutil.copyfile(monthly_path(sf0001, 2024, 3), tmp_path / "yellow_tripdata_2024-03.parquet")
    lake = fresh_lake(spark, "test-month")
    jobs.ingest_months(lake, sf0001, MONTHS[:2])
    jobs.clean_trips(lake, AS_OF)
    jobs.build_gold(lake)
    held = lake.silver().count()
    report = jobs.refresh_month(lake, str(tmp_path), (2024, 3), as_of=AS_OF).collect()
    assert [(r.status, r.failed_checks) for r in report] == [("failed", 1), ("skipped", None), ("skipped", None)]
    assert lake.silver().count() == held
    report = jobs.refresh_month(lake, str(tmp_path), (2024, 3), as_of=AS_OF, min_rows=1000).collect()
    assert [r.status for r in report] == ["passed"] * 3
    assert report[1].layer_rows == built(spark, sf0001).silver().count()
