"""Plans that load feeds into landing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.jobs.backfill import Backfill, backfill
from martflow.jobs.end_to_end import load_and_stage
from martflow.jobs.ingest import (
    LoadOutcome,
    ingest,
    ingest_all,
    cache_parsed_feed,
    publish_loaded_tables,
)
from martflow.jobs.ledger import AuditedLoad
from martflow.jobs.routing import write_partitioned_by_field
from martflow.models.staging import get_staging_view
from martflow.operators.checks import Expectations
from martflow.operators.days import is_in_days
from martflow.operators.intervals import Interval, find_gaps
from martflow.operators.reshape import union_by_name
from martflow.plans.inputs import FIRST_DAY, LAST_DAY, PERIOD, PlanInputs
from martflow.session import checkpointed, create_workspace, create_small_df
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS, CRASHES, NOISE, TRIPS
from martflow.sources.source import DELIVERY_ID, EVENT_DAY, Source
from martflow.sources.source_list import sources_from_table


def _staging_config(
    event_time: str, category: str, quantity: str, amount: str | None = None
) -> dict:
    columns = {
        "event_at": {"field": event_time, "type": "time"},
        "event_date": {"field": event_time, "type": "date", "required": True},
        "category": {"field": category, "type": "text", "required": True},
        "quantity": {"field": quantity, "type": "integer"},
    }
    if amount:
        columns["amount"] = {"field": amount, "type": "number"}
    return {"columns": columns}


# Staging settings for the configured sources, keyed by feed table.
STAGING_SETTINGS = {
    "complaint_feed": _staging_config("created_date", "agency", "triage_level"),
    "crash_feed": _staging_config("crash_date", "cause", "number_of_persons_injured"),
    "trip_feed": _staging_config(
        "tpep_pickup_datetime", "pickup_zone", "passenger_count", amount="total_amount"
    ),
}


def complaint_ingest(
    spark: SparkSession,
    data_dir: str,
    interval: Interval = PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run a freshness-gated ingest by update time and return the typed complaint table."""
    return _table_after_ingest(
        PlanInputs(spark, data_dir, warehouse), COMPLAINTS, interval
    )


def noise_extract(
    spark: SparkSession, data_dir: str, interval: Interval = PERIOD
) -> DataFrame:
    """Return the raw noise records an ingest of ``interval`` would load, without writing them."""
    latest_df = NOISE.last_deliveries(PlanInputs(spark, data_dir).feed(NOISE), interval)
    return latest_df.drop(DELIVERY_ID, EVENT_DAY)


def noise_ingest(
    spark: SparkSession,
    data_dir: str,
    interval: Interval = PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run a freshness-gated ingest of the feed's noise complaints and return the noise table."""
    return _table_after_ingest(PlanInputs(spark, data_dir, warehouse), NOISE, interval)


def trip_ingest(
    spark: SparkSession,
    data_dir: str,
    interval: Interval = PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run a freshness-gated ingest by pickup time and return the trip table."""
    return _table_after_ingest(PlanInputs(spark, data_dir, warehouse), TRIPS, interval)


def crash_ingest(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Ingest crashes day by day, skipping unpublished days, and return the crash table."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with()
    backfill(
        warehouse,
        CRASHES,
        inputs.feed(CRASHES),
        start_date,
        end_date,
        seed=inputs.landed(CRASHES),
    )
    return warehouse.landing(CRASHES).records()


def configured_ingest(
    spark: SparkSession,
    data_dir: str,
    interval: Interval = PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Ingest each configured source into its own catalog table and report each run's outcome."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with()
    sources = sources_from_table(inputs.table("source_configs"))
    reports = ingest_all(warehouse, sources, inputs.feeds(), interval)
    publish_loaded_tables(warehouse, reports)
    rows = [
        (
            report.source.name,
            report.source.target_table,
            report.outcome.value,
            report.rows_extracted,
            report.rows_keyed,
            report.rows_merged,
        )
        for report in reports
    ]
    schema = """
        source_name string, target_table string, outcome string, rows_extracted bigint,
        rows_keyed bigint, rows_stored bigint
    """
    return create_small_df(spark, rows, schema)


def configured_staging(
    spark: SparkSession,
    data_dir: str,
    interval: Interval = PERIOD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build a typed, validated staging view for each configured source and return their union."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    sources = sources_from_table(inputs.table("source_configs"), STAGING_SETTINGS)
    result = load_and_stage(inputs.warehouse_with(), sources, inputs.feeds(), interval)
    schema = """
        source_name string, record_key string, freshness_at timestamp_ntz, event_at timestamp_ntz,
        event_date date, category string, quantity int, amount double, passed boolean
    """
    staged_dfs = [create_small_df(spark, [], schema)]
    for source in (
        load.source for load in result.loads if load.outcome is LoadOutcome.LOADED
    ):
        view = get_staging_view(source)
        passed = Expectations(not_null=view.required).row_passes()
        df = spark.table(view.name).withColumnRenamed(source.key_column, "record_key")
        staged_dfs.append(
            df.withColumns({"source_name": F.lit(source.name), "passed": passed})
        )
    # Materialize now, because a later run may redefine views with the same names.
    return checkpointed(union_by_name(staged_dfs))


def complaint_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill the complaint table by day and report the keys inserted and replaced per day."""
    report = _backfill_report(
        PlanInputs(spark, data_dir, warehouse), COMPLAINTS, start_date, end_date
    )
    interval_date = F.col("interval_start").cast("date").alias("interval_date")
    return report.select(interval_date, "*").drop("interval_start", "outcome")


def trip_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill the trip table by hour and report each hour's outcome and load counts."""
    return _backfill_report(
        PlanInputs(spark, data_dir, warehouse), TRIPS, start_date, end_date
    )


def resume_stopped_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Simulate an interrupted load of the crash feed, resume it, and return the ledger.

    The first attempt writes half of the batches to the table and stops before committing any of
    them to the ledger. The second attempt recovers from persisted state alone.
    """
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with(CRASHES)
    feed = inputs.feed(CRASHES)

    interrupted_load = AuditedLoad(warehouse, CRASHES, feed)
    interrupted_load.draft(
        through=feed.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    )
    interrupted_load.write_table()

    resumed_load = AuditedLoad(warehouse, CRASHES, feed)
    resumed_load.run()
    return resumed_load.ledger()


def landing_compaction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the complaint feed, compact the table, and report counts and rewrites per day."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    landing = inputs.warehouse_with(COMPLAINTS).landing(COMPLAINTS)
    landing.upsert(COMPLAINTS.last_deliveries(inputs.feed(COMPLAINTS)))
    rewritten = is_in_days(EVENT_DAY, landing.compact()).alias("rewritten")
    counts = (
        F.count("*").alias("row_count"),
        F.count(DELIVERY_ID).alias("rows_delivered"),
    )
    return landing.compacted.read().groupBy(EVENT_DAY).agg(*counts, rewritten)


def backfill_gaps(
    spark: SparkSession, data_dir: str, interval: Interval = PERIOD
) -> DataFrame:
    """Return the time ranges within ``interval`` that each source has not yet loaded."""
    manifest = PlanInputs(spark, data_dir).table("load_manifest")
    return find_gaps(
        manifest, ["source_name"], "interval_start", "interval_end", interval
    )


def split_by_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complaint feed partitioned by type, then read back and summarize each partition."""
    feed = PlanInputs(spark, data_dir).feed(COMPLAINTS)
    partitioned_df = write_partitioned_by_field(
        create_workspace(spark), COMPLAINTS, feed, "complaint_type"
    )
    return partitioned_df.groupBy("complaint_type").agg(
        F.count("*").alias("record_count"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    )


def _table_after_ingest(
    inputs: PlanInputs, source: Source, interval: Interval
) -> DataFrame:
    warehouse = inputs.warehouse_with()
    ingest(warehouse, source, inputs.feed(source), interval, seed=inputs.landed(source))
    return warehouse.landing(source).records()


def _backfill_report(
    inputs: PlanInputs, source: Source, start_date: date, end_date: date
) -> DataFrame:
    warehouse = inputs.warehouse_with(source)
    with cache_parsed_feed(inputs.feed(source), [source]) as parsed_df:
        backfill_plan = Backfill.plan(source, parsed_df, start_date, end_date)
        report = backfill_plan.report(warehouse.landing(source).read())
        backfill_plan.load(warehouse)
    return report
