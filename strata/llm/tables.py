"""Intermediate tables of the corpus jobs, in storage shared by all executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.sources.workspace import new_workspace


# Whether the files of a job's shuffles are removed as soon as the job has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Free the disk that jobs started here take for their shuffles once they have ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame under the shared checkpoint folder and read it back.

    This cuts the lineage: later stages survive lost executors without
    recomputing what came before, and the shuffles behind the table are not
    kept beside it.
    """
    path = new_workspace(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def where_texts(docs: DataFrame, keep: Callable[[list[str | None]], Sequence[bool]]) -> DataFrame:
    """Rows whose ``text`` passes ``keep``, which judges a batch of texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def with_texts(docs: DataFrame, change: Callable[[list[str | None]], list[str | None]]) -> DataFrame:
    """All rows with their ``text`` replaced by what ``change`` makes of a batch of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array(change(batch.column(at).to_pylist()), batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
