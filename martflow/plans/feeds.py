"""Plans that profile and validate the feeds before ingestion."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martflow.jobs.routing import validate_feed
from martflow.models import feed_audits
from martflow.operators.freshness import evaluate_freshness_gate
from martflow.operators.intervals import Interval
from martflow.operators.reshape import union_with_label, union_by_name
from martflow.plans.inputs import FIRST_DAY, PlanInputs
from martflow.session import concurrently
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS, PRIMARY_FEED_SOURCES
from martflow.sources.source_list import sources_from_table

# Extends past the loaded period so that reports include intervals failing the freshness gate.
GATE_PERIOD = Interval.of_days(FIRST_DAY, date(2026, 7, 20))


def source_freshness(
    spark: SparkSession, data_dir: str, span: Interval = GATE_PERIOD
) -> DataFrame:
    """Evaluate the freshness gate for each configured source and scheduled interval."""
    inputs = PlanInputs(spark, data_dir)
    sources = sources_from_table(inputs.table("source_configs"))
    return feed_audits.source_freshness(spark, sources, inputs.feeds(), span)


def freshness_with_volume(
    spark: SparkSession,
    data_dir: str,
    span: Interval = GATE_PERIOD,
    min_rows: Sequence[int] = (1, 1000),
) -> DataFrame:
    """Evaluate the complaint freshness gate per day and ``min_rows`` threshold, to help tune it."""
    deliveries = COMPLAINTS.deliveries(PlanInputs(spark, data_dir).feed(COMPLAINTS))
    gate_results = evaluate_freshness_gate(
        deliveries, "updated_at", span, COMPLAINTS.step, min_rows
    )
    return gate_results.withColumnRenamed("newest", "max_updated_at")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, malformed and keyed rows per feed pull, and flag pulls with no keyed rows."""
    inputs = PlanInputs(spark, data_dir)
    audits = {
        s.feed: feed_audits.audit_pulls(s, inputs.feed(s)) for s in PRIMARY_FEED_SOURCES
    }
    return union_with_label("feed_table", audits)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each feed, distinguishing exact copies, redeliveries and revisions."""
    inputs = PlanInputs(spark, data_dir)
    duplicates = {
        s.feed: feed_audits.find_duplicate_feed_keys(s, inputs.feed(s))
        for s in PRIMARY_FEED_SOURCES
    }
    return union_with_label("feed_table", duplicates)


def validate_feeds(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split each feed into accepted and rejected deliveries, and return the quarantined rows."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with()
    results = concurrently(
        spark,
        [
            partial(validate_feed, warehouse, s, inputs.feed(s))
            for s in PRIMARY_FEED_SOURCES
        ],
    )
    rejected_by_feed = {
        s.feed: rejected
        for s, (_, rejected) in zip(PRIMARY_FEED_SOURCES, results, strict=True)
    }
    return union_with_label("feed_table", rejected_by_feed)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's arrival lag in days and the share a fixed lookback window would miss."""
    inputs = PlanInputs(spark, data_dir)
    lags = union_by_name(
        feed_audits.arrival_lag(s, inputs.feed(s)) for s in PRIMARY_FEED_SOURCES
    )
    return feed_audits.with_missed_share(lags)


def approx_feed_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct key counts for each feed."""
    inputs = PlanInputs(spark, data_dir)
    sketches = union_by_name(
        feed_audits.build_key_sketches(s, inputs.feed(s)) for s in PRIMARY_FEED_SOURCES
    )
    return feed_audits.estimate_distinct_keys(sketches)
