"""Plans for the daily complaint mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.jobs.end_to_end import load_complaints_daily
from martflow.jobs.ingest import apply_feed
from martflow.jobs.marts import DailyMart
from martflow.models import daily, revisions
from martflow.operators.days import is_in_days
from martflow.operators.intervals import Interval
from martflow.operators.merge import join_on_keys
from martflow.operators.ranking import filter_latest_days, get_latest_rows
from martflow.operators.reshape import union_by_name
from martflow.plans.inputs import FIRST_DAY, LAST_DAY, PERIOD, PlanInputs
from martflow.session import checkpointed
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS


def complaints_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate complaint counts, resolution times and overdue rate by day, borough and type."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    mart = DailyMart(inputs.warehouse_with())
    mart.table.overwrite(daily.complaints_daily(inputs.complaints()))
    return mart.read()


def complaints_daily_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the feed and incrementally refresh the mart from its latest stored date onward."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with(COMPLAINTS)
    mart = DailyMart(warehouse)
    mart.refresh_recent()
    apply_feed(warehouse, COMPLAINTS, inputs.feed(COMPLAINTS))
    mart.refresh_recent()
    return mart.read()


def complaints_daily_change_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the feed and recompute every affected mart key, regardless of its date."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    mart = DailyMart(inputs.warehouse_with(COMPLAINTS))
    mart.build()
    affected_keys = mart.apply_and_refresh(inputs.feed(COMPLAINTS)).withColumn(
        "refreshed", F.lit(True)
    )
    return join_on_keys(mart.read(), affected_keys, daily.KEYS, "left").fillna(
        False, ["refreshed"]
    )


def overwrite_date_partitions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the mart's affected date partitions and report the change type for each date."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with(COMPLAINTS)
    mart = DailyMart(warehouse, grain="day")
    mart.build()
    existing_dates = checkpointed(mart.read().select("complaint_date").distinct())
    apply_feed(warehouse, COMPLAINTS, inputs.feed(COMPLAINTS))
    affected_dates = mart.catch_up()

    mart_rows = F.count("complaint_count")
    change_kind = (
        F.when(~is_in_days("complaint_date", affected_dates), "kept")
        .when(F.count("existed") == 0, "added")
        .when(mart_rows == 0, "dropped")
        .otherwise("replaced")
    )
    totals = [
        F.coalesce(F.sum(c), F.lit(0)).alias(c)
        for c in ("complaint_count", "closed_count")
    ]
    return (
        union_by_name([mart.read(), existing_dates.withColumn("existed", F.lit(True))])
        .groupBy("complaint_date")
        .agg(change_kind.alias("change_kind"), mart_rows.alias("mart_rows"), *totals)
    )


def feed_to_complaints_daily(
    spark: SparkSession,
    data_dir: str,
    interval: Interval = PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the JSON feed into an empty warehouse, then build and validate the mart."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with()
    load_complaints_daily(warehouse, inputs.feed(COMPLAINTS), interval)
    return DailyMart(warehouse).read()


def complaints_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart that results from replaying each day's load and date-bounded refresh."""
    inputs = PlanInputs(spark, data_dir)
    return revisions.replay_daily_refreshes(
        inputs.landed(COMPLAINTS), inputs.feed(COMPLAINTS)
    )


def frozen_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart keys that a date-bounded refresh leaves missing, orphaned or stale."""
    inputs = PlanInputs(spark, data_dir)
    return revisions.frozen_history_drift(
        inputs.landed(COMPLAINTS), inputs.feed(COMPLAINTS)
    )


def complaint_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store SCD Type 2 history of each complaint's mart key and close time, which upserts lose."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    history = revisions.complaint_history(
        inputs.landed(COMPLAINTS), inputs.feed(COMPLAINTS)
    )
    warehouse = inputs.warehouse_with()
    table = warehouse.table(
        "complaint_history", history.schema.toDDL(), "complaint_date"
    )
    table.overwrite(history)
    return table.read()


def latest_complaints_daily(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the latest mart rows for a spot check after a run."""
    date_col, *tiebreakers = daily.KEYS
    recent = filter_latest_days(
        PlanInputs(spark, data_dir).complaints(), date_col, count
    )
    return get_latest_rows(daily.complaints_daily(recent), date_col, tiebreakers, count)


def approx_complaints_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart with approximate percentiles and exact counts."""
    return daily.approx_complaints_daily(PlanInputs(spark, data_dir).complaints())


def complaints_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the mart's measures by month, borough and type, with subtotals and exact percentiles."""
    return daily.monthly_totals(PlanInputs(spark, data_dir).complaints())


def complaint_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's resolution minutes and overdue flag for drill-down from the mart."""
    return daily.complaint_resolution(PlanInputs(spark, data_dir).complaints())


def open_backlog_daily(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Count open and past-due complaints per borough at the end of each day."""
    return daily.open_backlog(PlanInputs(spark, data_dir).complaints(), first, last)
