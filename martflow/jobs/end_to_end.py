"""End-to-end jobs that ingest feeds, build marts and run data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.jobs import transform
from martflow.jobs.backfill import backfill
from martflow.jobs.ingest import (
    LoadReport,
    LoadOutcome,
    apply_feed,
    ingest,
    ingest_all,
    publish_loaded_tables,
)
from martflow.jobs.marts import CrossSourceMart, DailyMart
from martflow.models import activity, cross_source
from martflow.operators.diff import diff_counts, fingerprint, fingerprints
from martflow.operators.intervals import Interval
from martflow.operators.reshape import union_by_name
from martflow.session import checkpointed, concurrently
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS, CRASHES, NOISE
from martflow.sources.source import Source
from martflow.streaming.triggers import on_signal

log = logging.getLogger(__name__)


class LoadFailed(RuntimeError):
    """Raised when a source fails to load. A stale source does not count as a failure."""


@dataclass(frozen=True)
class JobReport:
    """A job's load reports and its data quality results, with one row per check."""

    loads: list[LoadReport]
    checks: DataFrame

    @property
    def failures(self) -> list[LoadReport]:
        return [load for load in self.loads if load.outcome.is_failure]

    def require_loads(self) -> None:
        if failed := {f"{load.source.name} ({load.outcome})" for load in self.failures}:
            raise LoadFailed(f"these sources did not load: {', '.join(sorted(failed))}")


def load_complaints_daily(
    warehouse: Warehouse, feed: DataFrame, interval: Interval
) -> DataFrame:
    """Ingest an interval of complaints, build the mart on its load signal, and validate it.

    Returns the data quality check results. The warehouse may be empty.
    """
    mart = DailyMart(warehouse)
    ingest(warehouse, COMPLAINTS, feed, interval)
    on_signal(
        warehouse, mart.name, [COMPLAINTS.asset], mart.catch_up
    ).awaitTermination()
    return transform.check_daily_mart(warehouse)


def load_cross_source_daily(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], first: date, last: date
) -> JobReport:
    """Load complaints, noise and crashes for a date range, then build and validate their mart.

    A stale or failed source does not block the others, but the mart is not signalled as ready
    after a failure. Crashes are loaded in daily intervals, so that days not yet published upstream
    are skipped.
    """

    def load_crashes() -> list[LoadReport]:
        try:
            return list(
                backfill(warehouse, CRASHES, feeds[CRASHES.feed], first, last).values()
            )
        except Exception:
            log.exception("%s: the load failed", CRASHES.name)
            return [LoadReport(CRASHES, LoadOutcome.FAILED)]

    interval = Interval.of_days(first, last)
    load_other_sources = partial(
        ingest_all, warehouse, [COMPLAINTS, NOISE], feeds, interval
    )
    loads = list(
        chain(*concurrently(warehouse.spark, [load_other_sources, load_crashes]))
    )
    mart = CrossSourceMart(warehouse)
    mart.catch_up()
    checks = mart.expectations().report(mart.read(), mart.name)
    if any(load.outcome.is_failure for load in loads):
        return JobReport(loads, transform.run_checks(checks))
    return JobReport(loads, transform.signal_if_passed(warehouse, mart, checks))


def load_and_stage(
    warehouse: Warehouse,
    sources: Sequence[Source],
    feeds: Mapping[str, DataFrame],
    interval: Interval,
) -> JobReport:
    """Ingest the sources, then publish a table and a validated staging view for each one loaded."""
    loads = ingest_all(warehouse, sources, feeds, interval)
    checks = {}
    for source, table_name in publish_loaded_tables(warehouse, loads).items():
        checks |= transform.publish_staging(source, warehouse.spark.table(table_name))
    return JobReport(
        loads, transform.run_checks(transform.check_tables(warehouse, checks))
    )


def refresh_marts(warehouse: Warehouse) -> DataFrame:
    """Refresh both marts from the landing tables and return their data quality check results."""
    marts = (DailyMart(warehouse), CrossSourceMart(warehouse))
    concurrently(warehouse.spark, [mart.catch_up for mart in marts])
    checks = (transform.check_daily_mart, transform.check_cross_source_mart)
    return union_by_name(check(warehouse) for check in checks)


def start_refresh_stream(
    warehouse: Warehouse,
    schema: str = transform.MART_SCHEMA,
    every: str | None = None,
    *,
    exact: bool = False,
) -> StreamingQuery:
    """Start a stream that refreshes, publishes and validates both marts on any load signal.

    Staging views are also published, and each mart that passes its checks is signalled as ready.
    By default the daily mart refreshes from its latest date and the cross-source mart from its
    watermark. With ``exact``, both are refreshed to match a full rebuild.
    """
    daily_mart = DailyMart(warehouse)
    cross_source_mart = CrossSourceMart(warehouse)

    def refresh_and_publish(
        mart: DailyMart | CrossSourceMart, refresh: Callable[[], None]
    ) -> None:
        (mart.catch_up if exact else refresh)()
        transform.publish_and_check(warehouse, mart, schema)

    def publish_views() -> None:
        for source in activity.SOURCES:
            transform.publish_staging(source, warehouse.landing(source).records())

    tasks = [
        publish_views,
        partial(refresh_and_publish, daily_mart, daily_mart.refresh_recent),
        partial(
            refresh_and_publish, cross_source_mart, cross_source_mart.refresh_loaded
        ),
    ]
    assets = [source.asset for source in activity.SOURCES]
    job = partial(concurrently, warehouse.spark, tasks)
    return on_signal(warehouse, "marts", assets, job, every)


def load_feeds(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], *, any_order: bool = False
) -> None:
    """Upsert the full feeds into the complaint, crash and noise landing tables concurrently."""
    load_tasks = [
        partial(apply_feed, warehouse, source, feeds[source.feed], any_order=any_order)
        for source in activity.SOURCES
        if source.feed in feeds
    ]
    concurrently(warehouse.spark, load_tasks)


def check_idempotency(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Load and refresh twice from the same feeds, and count the rows changed by the second run.

    Returns one row per landing table and mart. Load timestamps and watermarks are not compared.
    """
    spark = warehouse.spark
    daily_mart = DailyMart(warehouse)
    cross_source_mart = CrossSourceMart(warehouse)
    landing_tables = {
        source.table: warehouse.landing(source) for source in activity.SOURCES
    }

    def run_pipeline() -> dict[str, DataFrame]:
        load_feeds(warehouse, feeds)
        concurrently(
            spark, [daily_mart.refresh_recent, cross_source_mart.refresh_loaded]
        )
        ignored_columns = ("_loaded_at", *cross_source.METADATA_COLUMNS)
        landing_fingerprints = {
            name: table.select(fingerprint(table.record_columns, ignored_columns))
            for name, table in landing_tables.items()
        }
        marts = (daily_mart, cross_source_mart)
        return landing_fingerprints | {
            mart.name: fingerprints(mart.read(), ignored_columns) for mart in marts
        }

    snapshots = concurrently(
        spark, [partial(checkpointed, df) for df in run_pipeline().values()]
    )
    return union_by_name(
        diff_counts(before_df, after_df).select(F.lit(name).alias("table_name"), "*")
        for before_df, (name, after_df) in zip(
            snapshots, run_pipeline().items(), strict=True
        )
    )
