"""Silver is written without sorting whole tasks, shuffling derived columns or code that Java leaves uncompiled."""

import re

from pyspark.sql import functions as F

from strata.functions.trips import with_derived_columns
from strata.operators.standardize import standardize
from strata.sources import lakehouse
from strata.sources.lakehouse import OPEN_FILES, Lakehouse, gathered_by_month, open_months, short_reads
from tests.trip_rows import TRIPS, raw_frame


def test_months_are_written_side_by_side(spark):
    before = spark.conf.get(OPEN_FILES)
    with open_months(spark):
        assert int(spark.conf.get(OPEN_FILES)) > 1
    assert spark.conf.get(OPEN_FILES) == before


def test_derived_columns_are_not_shuffled(spark, capsys):
    with_derived_columns(gathered_by_month(standardize(raw_frame(spark, TRIPS)))).explain()
    above, below = capsys.readouterr().out.split("Exchange", 1)
    assert "AS _fares" in above and "AS _fares" not in below


def test_derived_columns_fit_a_method_that_java_compiles(spark, capsys):
    # Methods of 8,000 bytes or more stay interpreted.
    with_derived_columns(standardize(raw_frame(spark, TRIPS))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_a_delivery_in_one_file_is_cleaned_in_short_stretches(spark, tmp_path, monkeypatch):
    # A task sorts what it reads, so the size of a delivery's files must not decide how much that is.
    monkeypatch.setattr(lakehouse, "STRETCH_BYTES", 50_000)
    lake = Lakehouse(spark, str(tmp_path))
    trips = raw_frame(spark, TRIPS).crossJoin(spark.range(4000)).coalesce(1)
    lake.record_write("REPLACE PARTITION", (2024, 1), lake.write_bronze(trips, (2024, 1), "made_up"))
    with short_reads(spark):
        read = lake.bronze_for_cleaning().groupBy(F.spark_partition_id()).count().collect()
    assert len(read) > 3 and max(r["count"] for r in read) < sum(r["count"] for r in read) / 2
