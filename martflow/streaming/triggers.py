"""Run a job when a signal arrives."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.sinks.warehouse import Warehouse
from martflow.streaming.batches import for_each_batch


def on_signal(
    warehouse: Warehouse,
    subscriber: str,
    assets: Sequence[str],
    job: Callable[[], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``job`` when any of the assets has a new signal since ``subscriber``'s last checkpoint.

    Signals in the same micro-batch trigger a single run, and runs never overlap.
    """

    def process_batch(signals: DataFrame) -> None:
        if not signals.isEmpty():
            job()

    asset_signals = warehouse.signals.stream().where(F.col("asset").isin(*assets))
    return for_each_batch(
        warehouse,
        f"signals_for_{subscriber}",
        asset_signals,
        process_batch,
        trigger_interval,
    )
