"""Schema contract, renames and type conversion of raw trip rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.trips import BRONZE_TYPES, RENAMES, REQUIRED_COLUMNS, SILVER_TYPES


class SchemaContractError(ValueError):
    """A source lacks required columns."""

    def __init__(self, source: str, missing: list[str], actual: list[str]):
        self.source = source
        self.missing = missing
        super().__init__(
            f"{source} is missing required columns {missing}; it has columns {actual}"
        )


def missing_columns(columns: list[str], required: tuple[str, ...] = REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``columns``; names match exactly, case included."""
    present = set(columns)
    return [c for c in required if c not in present]


def validate_required_columns(df: DataFrame, source: str) -> None:
    """Raise SchemaContractError naming the source and every missing column.

    Only names are checked; types and extra columns are accepted.
    """
    missing = missing_columns(df.columns)
    if missing:
        raise SchemaContractError(source, missing, df.columns)


def schema_report(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """One row per (source, column) that is required or present.

    status is 'present', 'missing' or 'extra'; data_type is the source's Spark
    type name, NULL when missing.  Reads only file footers.
    """
    rows = []
    for source, df in sources.items():
        required = set(REQUIRED_COLUMNS)
        for field in df.schema.fields:
            status = "present" if field.name in required else "extra"
            rows.append((source, field.name, status, field.dataType.simpleString()))
        for name in missing_columns(df.columns):
            rows.append((source, name, "missing", None))
    return spark.createDataFrame(
        rows, "source_file string, column_name string, status string, data_type string"
    )


def to_bronze_types(df: DataFrame, lineage: tuple[str, ...] = ()) -> DataFrame:
    """The required raw columns converted to one type each, plus ``lineage`` columns.

    Lets Bronze periods loaded from files of different column types be read
    as one table; values that do not convert become NULL.
    """
    return df.select(
        *[F.col(c).try_cast(t).alias(c) for c, t in BRONZE_TYPES.items()],
        *[F.col(c) for c in lineage],
    )


def standardize(df: DataFrame) -> DataFrame:
    """Rename the four ID columns and convert the 18 trip columns to Silver types.

    Failed conversions become NULL.  Other columns (lineage, extra source
    columns) pass through unchanged after the trip columns.
    """
    converted = [
        F.col(raw).try_cast(SILVER_TYPES[RENAMES.get(raw, raw)]).alias(RENAMES.get(raw, raw))
        for raw in REQUIRED_COLUMNS
    ]
    others = [F.col(c) for c in df.columns if c not in REQUIRED_COLUMNS]
    return df.select(*converted, *others)
