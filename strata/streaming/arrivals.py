"""Structured Streaming over a landing folder: load monthly files as they arrive.

The stream source is the folder listing (``binaryFile`` without the content, so
file contents are never read by the listing).  A monthly file is a single Parquet
file or a folder of part files under the same name.  A micro-batch holds all that
is new, so a month's parts stay together; ``foreachBatch`` takes the months in the
order of their arrival, validates each and replaces its Bronze period.  That is
idempotent, so a batch replayed after a failure gives the same Bronze.  The
checkpoint records which files were seen: a restarted stream does not load a file
twice, and no arrived file is skipped.  Parts that arrive later load their month again.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.standardize import missing_columns
from strata.plans import jobs
from strata.sources.lakehouse import Lakehouse, Period
from strata.sources.monthly import read_source, source_name

# Monthly file names carry their period: tripdata_YYYY_MM.parquet, or with a
# suffix for a later delivery of the same month (tripdata_YYYY_MM_resent.parquet),
# or as published (yellow_tripdata_YYYY-MM.parquet).
PERIOD_IN_NAME = re.compile(r"_(\d{4})[-_](\d{2})(?:_[A-Za-z0-9]+)?\.parquet$")
REJECTED_FILES_SCHEMA = (
    "source_file string, source_path string, missing_columns array<string>, batch_id bigint, recorded_at timestamp"
)

# The schema of Spark's binaryFile source; ``content`` is never selected.
LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# What Spark reports for a damaged or foreign file; other errors stop the stream, to be tried again.
UNREADABLE = ("CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA", "is not a Parquet file")

Loader = Callable[[Lakehouse, str, Period], object]


def period_of(path: str) -> Period | None:
    """The load period named in a file's name, or None when it names none."""
    match = PERIOD_IN_NAME.search(path)
    return (int(match.group(1)), int(match.group(2))) if match else None


def arrivals(lake: Lakehouse, landing_dir: str, names: str = "*.parquet") -> DataFrame:
    """Streaming DataFrame of new files in ``landing_dir`` whose names match: path and time of change.

    For a folder of part files, its own name must match and ``path`` is the folder.
    A restarted stream may take a wider pattern; files it has seen stay seen.
    """
    return (
        lake.spark.readStream.format("binaryFile")
        .schema(LISTING_SCHEMA)
        # A file counts however old it is next to the newest one seen.
        .option("maxFileAge", "36500d")
        # In braces a plain name is a pattern too, which nothing needs to match yet.
        .load(f"{landing_dir.rstrip('/')}/{{{names}}}")
        .select(F.regexp_replace("path", r"(\.parquet)/[^/]*$", "$1").alias("path"), "modificationTime")
    )


def rejected_files(lake: Lakehouse) -> DataFrame:
    """Files the stream refused, with the required columns they lack."""
    path = lake.path("rejected_files")
    lake.spark.createDataFrame([], REJECTED_FILES_SCHEMA).write.mode("ignore").parquet(path)
    return lake.spark.read.parquet(path)


def _record_rejected(lake: Lakehouse, batch_id: int, rows: list[tuple]) -> None:
    # One folder per batch, replaced on replay, so a rejection is never recorded twice.
    lake.spark.createDataFrame(
        [r + (batch_id, dt.datetime.now(dt.timezone.utc)) for r in rows], REJECTED_FILES_SCHEMA
    ).coalesce(1).write.mode("overwrite").parquet(lake.path("rejected_files", f"batch={batch_id}"))


def load_batch(lake: Lakehouse, load: Loader = jobs.ingest_file) -> Callable[[DataFrame, int], None]:
    """The foreachBatch handler: validate each new file of a micro-batch and ``load`` it."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One row per monthly file, so they are collected.
        months = batch.groupBy("path").agg(F.max("modificationTime").alias("changed")).orderBy("changed", "path")
        refused = []
        for path, _ in months.collect():
            period = period_of(path)
            try:
                df = read_source(lake.spark, path)
            except (PySparkException, Py4JJavaError) as exc:
                if not any(name in str(exc) for name in UNREADABLE):
                    raise
                refused.append((source_name(path), path, ["<not a readable file>"]))
                continue
            missing = missing_columns(df.columns)
            if period is None or missing:
                refused.append((source_name(path), path, missing or ["<no period in file name>"]))
                continue
            load(lake, path, period)
        if refused:
            _record_rejected(lake, batch_id, refused)

    return handle


def run_ingest_stream(
    lake: Lakehouse,
    landing_dir: str,
    checkpoint_dir: str,
    load: Loader = jobs.ingest_file,
    names: str = "*.parquet",
) -> None:
    """Load every file now in ``landing_dir`` that earlier runs have not seen, then stop."""
    query = (
        arrivals(lake, landing_dir, names)
        .writeStream.foreachBatch(load_batch(lake, load))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def loaded_periods(lake: Lakehouse) -> DataFrame:
    """Rows per Bronze load period after the stream has run."""
    bronze = lake.bronze().select("pipeline_year", "pipeline_month")
    return bronze.groupBy("pipeline_year", "pipeline_month").agg(F.count(F.lit(1)).alias("row_count")).orderBy(
        "pipeline_year", "pipeline_month"
    )


def landing_folder(lake: Lakehouse) -> str:
    return posixpath.join(lake.root, "landing")
