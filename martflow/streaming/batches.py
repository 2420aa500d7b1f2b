"""Helpers for running batch jobs on the micro-batches of a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martflow.files import Folder
from martflow.sinks.warehouse import Warehouse


def read_inbox(
    folder: Folder, schema: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema."""
    reader = folder.spark.readStream.schema(schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder.create().path)


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the streaming query ``name``, storing its checkpoint in the warehouse.

    The query runs every ``trigger_interval``, such as ``"5 minutes"``. By default it processes all
    available data and stops. The last micro-batch is replayed after a failure, so
    ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(**trigger)
        .start()
    )
