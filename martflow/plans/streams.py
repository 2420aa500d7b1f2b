"""Plans that replay the stored feeds and logs through the streaming jobs, with restarts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.jobs.end_to_end import start_refresh_stream
from martflow.jobs.ingest import apply_feed
from martflow.jobs.marts import CrossSourceMart, DailyMart, MaterializedMart
from martflow.jobs.transform import MART_SCHEMA
from martflow.models import activity, cross_source
from martflow.operators.reshape import union_with_label
from martflow.plans.inputs import PlanInputs
from martflow.session import checkpointed, concurrently
from martflow.sinks.signals import Signal
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import (
    COMPLAINTS,
    CRASHES,
    PRIMARY_FEED_SOURCES,
    NOISE,
    TRIPS,
)
from martflow.streaming import landing
from martflow.streaming.monitors import AlertDigest, ArrivalMonitor
from martflow.streaming.replay import StartJobs, replay


def stream_complaint_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the streamed feed into the typed complaint table and return its records."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with(COMPLAINTS)
    _replay_feeds(
        warehouse,
        inputs.feeds([COMPLAINTS]),
        lambda feeds: [
            landing.stream_upsert(warehouse, COMPLAINTS, feeds[COMPLAINTS.feed])
        ],
    )
    return warehouse.landing(COMPLAINTS).records()


def stream_envelope_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the noise, crash and trip feeds in separate streams and union the resulting tables."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    sources = (NOISE, CRASHES, TRIPS)
    warehouse = inputs.warehouse_with(*sources)
    _replay_feeds(
        warehouse,
        inputs.feeds(sources),
        lambda feeds: [
            landing.stream_upsert(warehouse, s, feeds[s.feed]) for s in sources
        ],
    )
    tables = {
        source.name: warehouse.landing(source)
        .records()
        .withColumnRenamed(source.key, "record_key")
        for source in sources
    }
    return union_with_label("source_name", tables)


def stream_complaints_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the daily mart from scratch from a stream of new and updated complaints."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with()
    _replay_feeds(
        warehouse,
        inputs.feeds([COMPLAINTS]),
        lambda feeds: [
            landing.stream_complaints_daily(warehouse, feeds[COMPLAINTS.feed])
        ],
    )
    return DailyMart(warehouse).read()


def stream_refresh_marts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh both marts whenever a streamed source lands and return the cross-source mart."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with(*activity.SOURCES)
    mart = CrossSourceMart(warehouse)
    concurrently(spark, [DailyMart(warehouse).build, mart.build])
    _replay_feeds(
        warehouse,
        inputs.feeds(activity.SOURCES),
        lambda feeds: [landing.stream_refresh_marts(warehouse, feeds)],
    )
    return cross_source.drop_metadata_columns(mart.read())


def signal_driven_refresh(
    spark: SparkSession,
    data_dir: str,
    schema: str = MART_SCHEMA,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Snapshot both marts and their check results after each of three signal-triggered refreshes."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with(*activity.SOURCES)
    marts = (DailyMart(warehouse), CrossSourceMart(warehouse))
    concurrently(spark, [mart.build for mart in marts])

    def read_with_checks(mart: MaterializedMart, is_ready: bool) -> DataFrame:
        check_columns = {
            "row_passed": mart.expectations().row_passes(),
            "mart_ready": F.lit(is_ready),
        }
        mart_df = cross_source.drop_metadata_columns(mart.read()).withColumns(
            check_columns
        )
        return mart_df.withColumnRenamed(mart.table.day_column, "mart_date")

    snapshots, signal_counts = {}, Counter()
    for source in (CRASHES, NOISE, COMPLAINTS):
        merged_count = apply_feed(warehouse, source, inputs.feed(source))
        warehouse.signals.send(Signal(source.asset, row_count=merged_count))
        previous_counts = signal_counts or warehouse.signals.counts()
        start_refresh_stream(warehouse, schema).awaitTermination()
        signal_counts = warehouse.signals.counts()
        mart_dfs = {
            mart.name: read_with_checks(
                mart, signal_counts[mart.name] > previous_counts[mart.name]
            )
            for mart in marts
        }
        snapshots[source.name] = checkpointed(union_with_label("mart", mart_dfs))
    result_df = union_with_label("signal_source", snapshots)
    check_columns = ["row_passed", "mart_ready"]
    return result_df.select(*result_df.drop(*check_columns).columns, *check_columns)


def stream_dedup_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate alerts from a stream of task attempts, keeping one per DAG and time window."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    table_name = "task_attempts"
    warehouse = inputs.warehouse_with()
    digest = AlertDigest(warehouse)
    replay(
        warehouse.folder / "inbox",
        {table_name: inputs.table(table_name)},
        "started_at",
        lambda streams: [digest.follow(streams[table_name])],
    )
    return digest.read()


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the three feeds and return arrival times per feed and event date."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with()
    monitor = ArrivalMonitor(warehouse)
    _replay_feeds(
        warehouse,
        inputs.feeds(),
        lambda feeds: [
            monitor.follow(
                {source: feeds[source.feed] for source in PRIMARY_FEED_SOURCES}
            )
        ],
    )
    return monitor.read()


def _replay_feeds(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], start_jobs: StartJobs
) -> None:
    replay(warehouse.folder / "inbox", feeds, "fetched_at", start_jobs)
