"""Incrementally update landing tables and marts from streaming feeds.

The latest delivery for each key wins regardless of which micro-batch contains it, so the tables
are unaffected by batch boundaries, batch order, duplicate rows or restarts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.jobs.end_to_end import load_feeds
from martflow.jobs.ingest import apply_feed
from martflow.jobs.marts import CrossSourceMart, DailyMart
from martflow.jobs.transform import catch_up_and_check
from martflow.operators.reshape import union_with_label
from martflow.session import concurrently
from martflow.sinks.signals import Signal
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS
from martflow.sources.source import Source
from martflow.streaming.batches import for_each_batch


def stream_upsert(
    warehouse: Warehouse,
    source: Source,
    feed: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the source's landing table and send a signal for its asset."""

    def upsert_batch(batch: DataFrame) -> None:
        merged_count = apply_feed(warehouse, source, batch, any_order=True)
        warehouse.signals.send(Signal(source.asset, row_count=merged_count))

    return for_each_batch(warehouse, source.table, feed, upsert_batch, trigger_interval)


def stream_complaints_daily(
    warehouse: Warehouse, feed: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of complaints and recompute the days that gain or lose records."""

    def upsert_and_refresh(batch: DataFrame) -> None:
        apply_feed(warehouse, COMPLAINTS, batch, any_order=True)
        DailyMart(warehouse).catch_up()

    return for_each_batch(
        warehouse, DailyMart.name, feed, upsert_and_refresh, trigger_interval
    )


def stream_refresh_marts(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert new records from any of the feeds, then refresh and validate both marts."""

    def upsert_and_refresh(batch: DataFrame) -> None:
        batches_by_feed = {
            name: batch.where(F.col("feed_table") == name) for name in feeds
        }
        load_feeds(warehouse, batches_by_feed, any_order=True)
        marts = (DailyMart(warehouse), CrossSourceMart(warehouse))
        concurrently(
            warehouse.spark, [partial(catch_up_and_check, warehouse, m) for m in marts]
        )

    combined_feeds = union_with_label("feed_table", feeds)
    return for_each_batch(
        warehouse, "marts", combined_feeds, upsert_and_refresh, trigger_interval
    )
