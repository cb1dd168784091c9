"""Maintain Silver continuously from Bronze loads read as a stream.

The stream source is the load history: every completed Bronze write appends
one row, so a micro-batch tells that something has arrived.  It rebuilds the
pickup periods that the loads reach, or reached before they were replaced, from
all of Bronze.  Silver therefore always equals a clean rebuild,
row for row: a later batch may replace the survivor of a repeated key, and what
a resent file withdraws disappears.

Rebuilding a period again changes nothing, so a replayed batch does no harm;
the checkpoint keeps the stream's place across restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from strata.functions.trips import SILVER_COLUMNS
from strata.plans import jobs
from strata.sources.lakehouse import HISTORY_SCHEMA, Lakehouse


def run_silver_stream(
    lake: Lakehouse, checkpoint_dir: str, as_of: str | dt.datetime | None = None
) -> None:
    """Clean every Bronze load recorded since the last run into Silver, then stop."""
    lake.history()  # the history table must exist before the stream lists it

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            lake.reopen()  # the loads come from other jobs
            jobs.refresh_silver(lake, as_of)

    query = (
        lake.spark.readStream.schema(HISTORY_SCHEMA)
        .parquet(lake.history_path)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_silver(lake: Lakehouse) -> DataFrame:
    return lake.silver().select(*SILVER_COLUMNS)
