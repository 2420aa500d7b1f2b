"""Plans for the cross-source mart, which joins complaints, crashes and noise."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.jobs.end_to_end import load_feeds, load_cross_source_daily
from martflow.jobs.marts import CrossSourceMart
from martflow.jobs.transform import check_cross_source_mart
from martflow.models import activity, cross_source, readouts
from martflow.models.staging import stage_crashes, stage_trips
from martflow.operators.ranking import get_latest_rows
from martflow.plans.inputs import FIRST_DAY, LAST_DAY, PlanInputs
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import CRASHES, TRIPS, UNKNOWN_BOROUGH


def cross_source_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart per day and borough, distinguishing zero, unpublished and unreported values."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with()
    mart = CrossSourceMart(warehouse)
    mart.table.overwrite(cross_source.cross_source_daily(inputs.rollup()))
    check_cross_source_mart(warehouse)
    return mart.read()


def cross_source_daily_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the feeds and incrementally refresh the mart using each source's load watermark."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with(*activity.SOURCES)
    mart = CrossSourceMart(warehouse)
    mart.refresh_loaded()
    load_feeds(warehouse, inputs.feeds(activity.SOURCES))
    mart.refresh_loaded()
    return mart.read()


def repair_moved_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the mart, also recomputing the previous keys of records that a revision moved."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    mart = CrossSourceMart(inputs.warehouse_with(*activity.SOURCES))
    mart.build()
    moved_counts = mart.apply_and_repair(
        {source: inputs.feed(source) for source in activity.SOURCES}
    )
    repaired = cross_source.drop_metadata_columns(mart.read())
    return repaired.join(moved_counts, list(activity.MART_KEYS), "left").fillna(
        0, ["moved_out"]
    )


def feeds_to_cross_source_daily(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Gate and ingest all three sources for a date range, then build and validate the mart.

    Raises:
        LoadFailed: If a source fails to load. Raised after the other sources have loaded.
    """
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with(*activity.SOURCES)
    load_cross_source_daily(
        warehouse, inputs.feeds(activity.SOURCES), first, last
    ).require_loads()
    return cross_source.drop_metadata_columns(CrossSourceMart(warehouse).read())


def refresh_key_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that a refresh will recompute after the feeds are loaded, with reasons."""
    rollup_before, rollup_after = PlanInputs(spark, data_dir).rollups_around_load()
    stored_mart = cross_source.cross_source_daily(rollup_before)
    return cross_source.build_refresh_plan(
        stored_mart, rollup_after, cross_source.frontiers_from_rollup(rollup_after)
    )


def moved_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed records whose day or borough the feeds change, with their old and new keys."""
    inputs = PlanInputs(spark, data_dir)
    return activity.find_moved_records(inputs.activity(), inputs.delivered_activity())


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart with coverage from the load manifest, so skipped days do not show as zero."""
    inputs = PlanInputs(spark, data_dir)
    mart = cross_source.build_mart_from_manifest(
        inputs.rollup(), inputs.table("load_manifest")
    )
    return cross_source.drop_metadata_columns(mart)


def source_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and last load time per source, day and borough, ignoring coverage."""
    return activity.daily_rollup(
        PlanInputs(spark, data_dir).activity().drop(*activity.CASUALTY_COLUMNS)
    )


def publication_frontiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's latest published date, lag and load watermark."""
    return cross_source.get_publication_frontiers(
        PlanInputs(spark, data_dir).activity()
    )


def crash_severity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily casualty totals with counts of zero and unreported values."""
    return activity.crash_severity(
        stage_crashes(PlanInputs(spark, data_dir).landed(CRASHES))
    )


def latest_cross_source_daily(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the latest mart rows, excluding the unknown borough."""
    known_borough_rows = (
        PlanInputs(spark, data_dir)
        .cross_source_mart()
        .where(F.col("borough") != UNKNOWN_BOROUGH)
    )
    return get_latest_rows(known_borough_rows, "activity_date", ["borough"], count)


def borough_series(
    spark: SparkSession,
    data_dir: str,
    borough: str = "BROOKLYN",
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Return the daily time series of complaints, crashes and noise for one borough."""
    mart = PlanInputs(spark, data_dir).cross_source_mart()
    return readouts.borough_series(mart, borough, first, last)


def injury_ratio_null_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason, if any, that ``complaints_per_person_injured`` is null in each mart row."""
    return readouts.injury_ratio_null_reason(
        PlanInputs(spark, data_dir).cross_source_mart()
    )


def coverage_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous date ranges covered by complaints, crashes, both or neither."""
    return readouts.coverage_regions(PlanInputs(spark, data_dir).cross_source_mart())


def complaint_crash_correlation(
    spark: SparkSession, data_dir: str, since: date = FIRST_DAY
) -> DataFrame:
    """Correlate complaint and crash counts per borough over the days both sources cover."""
    return readouts.complaint_crash_correlation(
        PlanInputs(spark, data_dir).cross_source_mart(), since
    )


def complaints_per_trip_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute citywide complaints per taxi trip for the days both sources cover."""
    inputs = PlanInputs(spark, data_dir)
    return readouts.complaints_per_trip(
        inputs.complaints(), stage_trips(inputs.landed(TRIPS))
    )
