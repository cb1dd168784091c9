"""Monthly trip files as the publisher ships them: one Parquet file per month."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How a monthly file is named inside its folder.
DEFAULT_PATTERN = "tripdata_{year:04d}_{month:02d}.parquet"
# The name under which the publisher offers the same file.
PUBLISHED_PATTERN = "yellow_tripdata_{year:04d}-{month:02d}.parquet"


def monthly_path(source_dir: str, year: int, month: int, pattern: str = DEFAULT_PATTERN) -> str:
    """Location of the file for one month under ``source_dir``."""
    return posixpath.join(source_dir.rstrip("/"), pattern.format(year=year, month=month))


def find_month(spark: SparkSession, source_dir: str, year: int, month: int) -> str:
    """The month's file under either name; the default name if neither is there."""
    for pattern in (DEFAULT_PATTERN, PUBLISHED_PATTERN):
        path = monthly_path(source_dir, year, month, pattern)
        try:
            read_source(spark, path)
            return path
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc.getCondition()):
                raise
    return monthly_path(source_dir, year, month)


def source_name(path: str) -> str:
    """The file's name without folder or ``.parquet`` suffix, used as its lineage label."""
    name = posixpath.basename(path.rstrip("/"))
    return name[: -len(".parquet")] if name.endswith(".parquet") else name


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Scan one source file with the schema in its own footer."""
    return spark.read.parquet(path)


def period(year: int | None = None, month: int | None = None) -> tuple[int, int] | None:
    """A (year, month) period, or None for all periods.

    Year and month go together: giving only one of them is an error rather
    than a silent read of everything.
    """
    if year is None and month is None:
        return None
    if year is None or month is None:
        raise ValueError("give both year and month, or neither")
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month {month} is not between 1 and 12")
    return int(year), int(month)


def read_months(spark: SparkSession, files: dict[tuple[int, int], str]) -> list[DataFrame]:
    """Scans of monthly files with their load period, one per distinct layout however many months there are."""
    layouts: dict[str, tuple] = {}
    for path in files.values():
        schema = read_source(spark, path).schema
        layouts.setdefault(schema.json(), (schema, []))[1].append(path)
    periods = spark.createDataFrame(
        [(source_name(path), *period) for period, path in files.items()],
        "file_label string, pipeline_year int, pipeline_month int",
    )
    # A table is a single file or a folder of part files under the same name.
    label = F.regexp_extract("_metadata.file_path", r"([^/]+)\.parquet(?:/[^/]*)?$", 1)
    return [
        spark.read.schema(schema).parquet(*paths).withColumn("file_label", label)
        .join(F.broadcast(periods), "file_label").drop("file_label")
        for schema, paths in layouts.values()
    ]
