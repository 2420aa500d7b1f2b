"""Plans that run data quality checks on the landing tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.jobs import end_to_end
from martflow.jobs.marts import CrossSourceMart, DailyMart
from martflow.jobs.transform import MART_SCHEMA, build_warehouse
from martflow.models import activity, cross_source, daily, landed_audits, mart_checks
from martflow.operators.checks import find_orphans
from martflow.operators.diff import snapshot_diff
from martflow.operators.reshape import union_with_label, union_by_name
from martflow.plans.inputs import PlanInputs
from martflow.session import concurrently
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS, CRASHES, NOISE, SOURCES, TRIPS


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    schema: str = MART_SCHEMA,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the staging views and daily mart to the catalog and report every declared check."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    landed_dfs = {
        source: inputs.landed(source) for source in (COMPLAINTS, NOISE, TRIPS)
    }
    return build_warehouse(inputs.warehouse_with(), landed_dfs, schema)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged records with a null in a required column."""
    inputs = PlanInputs(spark, data_dir)
    return union_by_name(
        landed_audits.find_missing_required(s, inputs.landed(s))
        for s in SOURCES.values()
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose borough, before normalization, is not one of the six accepted values."""
    inputs = PlanInputs(spark, data_dir)
    return union_by_name(
        landed_audits.find_invalid_boroughs(s, inputs.landed(s))
        for s in activity.SOURCES
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned noise records that have no matching landed complaint."""
    inputs = PlanInputs(spark, data_dir)
    return find_orphans(
        inputs.landed(NOISE).drop("raw"), inputs.landed(COMPLAINTS), "unique_key"
    )


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mart keys that would collide if boroughs were normalized in place."""
    counts = daily.daily_counts(PlanInputs(spark, data_dir).complaints())
    return mart_checks.find_relabelling_collisions(counts)


def borough_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's raw borough values with their normalized labels and record counts."""
    inputs = PlanInputs(spark, data_dir)
    return union_by_name(
        landed_audits.count_borough_spellings(s, inputs.landed(s))
        for s in activity.SOURCES
    )


def noise_copy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record-level mismatches between the noise table and its source complaints."""
    inputs = PlanInputs(spark, data_dir)
    return landed_audits.noise_copy_drift(
        inputs.landed(COMPLAINTS), inputs.landed(NOISE)
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's payload fields by frequency and load time to detect schema drift."""
    inputs = PlanInputs(spark, data_dir)
    profiles = {
        s.table: landed_audits.profile_payload_fields(inputs.landed(s))
        for s in SOURCES.values()
    }
    return union_with_label("table_name", profiles)


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that lenient casts silently convert to null, per table and field."""
    inputs = PlanInputs(spark, data_dir)
    cast_losses = {
        source.table: landed_audits.count_cast_losses(inputs.landed(source), parsers)
        for source, parsers in landed_audits.TYPED_FIELDS.items()
    }
    return union_with_label("table_name", cast_losses)


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counts in the watermark-refreshed mart against the source counts."""
    before_df, after_df = PlanInputs(spark, data_dir).rollups_around_load()
    mart = cross_source.refreshed(cross_source.cross_source_daily(before_df), after_df)
    return mart_checks.reconcile(mart, after_df)


def reconciliation_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 10
) -> DataFrame:
    """Return a deterministic sample of the cross-source mart spanning every coverage case."""
    return mart_checks.reconciliation_sample(
        PlanInputs(spark, data_dir).cross_source_mart(), sample_size
    )


def rows_past_frontier(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the first mart rows after the latest crash date to verify crashes show as uncovered."""
    rollup = PlanInputs(spark, data_dir).rollup()
    frontiers = cross_source.frontiers_from_rollup(rollup)
    mart = cross_source.cross_source_daily(rollup, frontiers)
    return mart_checks.rows_past_frontier(mart, frontiers[CRASHES.name], limit)


def mart_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-source mart rows removed, changed or added by loading the feeds."""
    rollups = PlanInputs(spark, data_dir).rollups_around_load()
    before_df, after_df = map(cross_source.cross_source_daily, rollups)
    return snapshot_diff(before_df, after_df, ignore=cross_source.METADATA_COLUMNS)


def rerun_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check idempotency: load and refresh twice, then count the rows the second run changed."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with(*activity.SOURCES)
    concurrently(spark, [DailyMart(warehouse).build, CrossSourceMart(warehouse).build])
    return end_to_end.check_idempotency(warehouse, inputs.feeds(activity.SOURCES))
