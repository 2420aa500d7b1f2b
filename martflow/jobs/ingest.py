"""Ingest one interval of a feed: check freshness, extract, upsert and signal completion."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import timestamp_literal
from martflow.functions.payloads import with_json_fields
from martflow.operators.freshness import is_fresh
from martflow.operators.intervals import Interval
from martflow.session import concurrently, staged
from martflow.sinks.signals import Signal
from martflow.sinks.warehouse import Warehouse
from martflow.sources.source import InvalidSourceError, Source

log = logging.getLogger(__name__)


class LoadOutcome(StrEnum):
    LOADED = "loaded"
    SKIPPED = "skipped"
    STALE = "stale"
    NO_KEYS = "no_keys"
    INVALID = "invalid"
    FAILED = "failed"
    GATE_FAILED = "gate_failed"
    EXTRACT_FAILED = "extract_failed"

    @property
    def needs_attention(self) -> bool:
        return self not in (LoadOutcome.LOADED, LoadOutcome.SKIPPED)

    @property
    def is_failure(self) -> bool:
        """Whether the load failed, as opposed to the source just being stale."""
        return self.needs_attention and self is not LoadOutcome.STALE


class NoUsableKeysError(ValueError):
    """Raised when no extracted row has a key, usually because the key field is misnamed."""


@dataclass(frozen=True)
class LoadReport:
    """The outcome and row counts of a load.

    Extracted and keyed counts include duplicates, while the merged count is of distinct keys.
    """

    source: Source
    outcome: LoadOutcome
    rows_extracted: int = 0
    rows_keyed: int = 0
    rows_merged: int = 0

    @classmethod
    def expected(
        cls, source: Source, fresh: bool, rows_extracted: int = 0, rows_keyed: int = 0
    ) -> LoadReport:
        """Build the expected report for a run from its freshness result and row counts."""
        if not fresh:
            return cls(
                source, LoadOutcome.SKIPPED if source.soft_fail else LoadOutcome.STALE
            )
        is_rejected = (
            source.rejects_keyless_batches and rows_extracted and not rows_keyed
        )
        return cls(
            source,
            LoadOutcome.NO_KEYS if is_rejected else LoadOutcome.LOADED,
            rows_extracted,
            rows_keyed,
        )

    @property
    def is_fresh(self) -> bool:
        return self.outcome not in (
            LoadOutcome.SKIPPED,
            LoadOutcome.STALE,
            LoadOutcome.INVALID,
        )


def ingest(
    warehouse: Warehouse,
    source: Source,
    feed: DataFrame,
    interval: Interval,
    seed: DataFrame | None = None,
) -> LoadReport:
    """Upsert the latest record per key among those with a freshness timestamp in ``interval``.

    A missing landing table is initialized from ``seed`` if given, otherwise created empty. A
    completed load is signalled even if it has no rows. A stale source is not loaded or signalled.

    Raises:
        NoUsableKeysError: If the batch is rejected because no row has a key. Nothing is written.
    """
    with cache_parsed_feed(feed, [source]) as parsed_df:
        (report,) = probe_sources(parsed_df, [source], interval)
        _require_keys(report)
        if seed is not None:
            warehouse.landing(source).create(seed)
        return _load_batch(
            warehouse, source.last_deliveries(parsed_df, interval), interval, report
        )


def ingest_all(
    warehouse: Warehouse,
    sources: Sequence[Source],
    feeds: Mapping[str, DataFrame],
    interval: Interval,
) -> list[LoadReport]:
    """Ingest one interval and return a report per source. One failure does not stop the others."""
    spark = warehouse.spark
    runnable_sources = [source for source in sources if _is_runnable(source, feeds)]

    def load_source(parsed_df: DataFrame, report: LoadReport) -> LoadReport:
        source = report.source
        try:
            return _load_batch(
                warehouse, source.last_deliveries(parsed_df, interval), interval, report
            )
        except Exception:
            log.exception("%s: the load failed", source.name)
            return replace(report, outcome=LoadOutcome.FAILED)

    def load_feed(feed_name: str) -> list[LoadReport]:
        feed_sources = [
            source for source in runnable_sources if source.feed == feed_name
        ]
        try:
            with cache_parsed_feed(feeds[feed_name], feed_sources) as parsed_df:
                expected_reports = probe_sources(parsed_df, feed_sources, interval)
                return concurrently(
                    spark,
                    [
                        partial(load_source, parsed_df, report)
                        for report in expected_reports
                    ],
                )
        except Exception:
            log.exception("%s: the feed could not be read", feed_name)
            return [LoadReport(source, LoadOutcome.FAILED) for source in feed_sources]

    feed_reports = concurrently(
        spark, [partial(load_feed, name) for name in {s.feed for s in runnable_sources}]
    )
    reports_by_source = {
        report.source: report for reports in feed_reports for report in reports
    }
    return [
        reports_by_source.get(source, LoadReport(source, LoadOutcome.INVALID))
        for source in sources
    ]


def publish_loaded_tables(
    warehouse: Warehouse, reports: Sequence[LoadReport]
) -> dict[Source, str]:
    """Register each loaded source's landing table in the catalog and return the table names."""
    table_names = warehouse.table_names([report.source for report in reports])
    loaded_sources = [
        report.source for report in reports if report.outcome is LoadOutcome.LOADED
    ]
    return {
        source: warehouse.publish_landing(source, table_names[source])
        for source in loaded_sources
    }


def cache_parsed_feed(
    feed: DataFrame, sources: Sequence[Source]
) -> AbstractContextManager[DataFrame]:
    """Cache a feed with the fields of all its sources parsed, so later steps do not reparse it.

    Payloads that no source would load are set to null before caching.
    """
    parsed_df = with_json_fields(
        feed, "payload", [name for s in sources for name in s.landing_fields]
    )
    is_selected = F.greatest(
        F.lit(False), *[source.selects() & source.has_key() for source in sources]
    )
    return staged(
        parsed_df.withColumn("payload", F.when(is_selected, F.col("payload"))),
        feed.sparkSession,
    )


def probe_sources(
    parsed_df: DataFrame, sources: Sequence[Source], interval: Interval
) -> list[LoadReport]:
    """Compute the expected load report for each source of a parsed feed in a single scan."""
    start = timestamp_literal(interval.start)

    def aggregate_metrics(source: Source) -> Column:
        freshness_ts = source.freshness()
        is_extracted = interval.contains(freshness_ts) & source.selects()
        has_min_rows = F.count_if(freshness_ts >= start) >= source.min_new_rows
        return F.struct(
            is_fresh(F.max(freshness_ts), start, has_min_rows).alias("fresh"),
            F.count_if(is_extracted).alias("extracted"),
            F.count_if(is_extracted & source.has_key()).alias("keyed"),
        )

    metrics = parsed_df.agg(*map(aggregate_metrics, sources)).first()
    return [
        LoadReport.expected(s, *values)
        for s, values in zip(sources, metrics, strict=True)
    ]


def apply_feed(
    warehouse: Warehouse, source: Source, feed: DataFrame, *, any_order: bool = False
) -> int:
    """Upsert a full feed with no freshness check or interval filter; return the rows merged."""
    return warehouse.landing(source).upsert(
        source.last_deliveries(feed), any_order=any_order
    )


def _load_batch(
    warehouse: Warehouse, batch_df: DataFrame, interval: Interval, report: LoadReport
) -> LoadReport:
    source = report.source
    if report.outcome is not LoadOutcome.LOADED:
        log.warning("%s: nothing loaded (%s)", source.name, report.outcome)
        return report
    landing = warehouse.landing(source)
    rows_merged = landing.upsert(batch_df) if report.rows_keyed else 0
    landing.create()
    warehouse.signals.send(
        Signal(source.asset, interval.start, interval.end, rows_merged)
    )
    log.info(
        "%s: %d rows merged from %d extracted",
        source.name,
        rows_merged,
        report.rows_extracted,
    )
    return replace(report, rows_merged=rows_merged)


def _require_keys(report: LoadReport) -> None:
    if report.outcome is LoadOutcome.NO_KEYS:
        name, key = report.source.name, report.source.key
        raise NoUsableKeysError(
            f"{name}: the field {key!r} is null in all {report.rows_extracted} rows"
        )


def _is_runnable(source: Source, feeds: Mapping[str, DataFrame]) -> bool:
    try:
        source.filter_tests()
    except InvalidSourceError as error:
        log.warning("%s", error)
        return False
    if source.feed not in feeds:
        log.warning("%s: there is no feed called %r", source.name, source.feed)
    return source.feed in feeds
