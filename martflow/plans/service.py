"""Plans that read from the remote API. Recorded responses are replayed by default."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.payloads import field, with_json_fields
from martflow.jobs.remote import COUNT_COLUMNS, load_from_service
from martflow.operators.intervals import Interval
from martflow.plans.inputs import FIRST_DAY, LAST_DAY, PlanInputs
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS
from martflow.sources.saved import ReplayService
from martflow.sources.service import ApiService, extract_feed
from martflow.sources.source import Source
from martflow.sources.source_list import sources_from_table

LONG_WEEKEND = Interval.of_days(date(2026, 6, 20), date(2026, 6, 22))
JUNE_WEEK = Interval.of_days(date(2026, 6, 8), date(2026, 6, 14))


def live_api_extract(
    spark: SparkSession,
    data_dir: str,
    interval: Interval = LONG_WEEKEND,
    service: ApiService | None = None,
    url: str | None = None,
) -> DataFrame:
    """Extract the complaints updated in an interval from the paginated API.

    Extraction is all-or-nothing per site. If a page exhausts its retries, its site returns a
    single row with the error in ``problem``. Raises ``ServiceError`` if every site fails.
    """
    source = replace(COMPLAINTS, url=url)
    service = _resolve_service(spark, data_dir, service, url)
    feed_df = extract_feed(spark, service, source, interval, every_site=False)
    return with_json_fields(
        feed_df, "payload", [*source.gate_fields, "complaint_type"]
    ).select(
        "site_id",
        "page_no",
        "record_no",
        field("unique_key").alias("unique_key"),
        field("complaint_type").alias("complaint_type"),
        source.freshness().alias("updated_at"),
        "payload",
        "problem",
    )


def service_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    min_new_rows: int = 1,
    service: ApiService | None = None,
    url: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill the complaint table from the API and return the outcome per site and day."""
    report_df = load_from_service(
        PlanInputs(spark, data_dir, warehouse).warehouse_with(),
        [replace(COMPLAINTS, url=url, min_new_rows=min_new_rows)],
        _resolve_service(spark, data_dir, service, url),
        Interval.of_days(first, last),
        tallies={"closed_stored": F.col("closed_date").isNotNull()},
    )
    interval_date = F.col("interval_start").cast("date").alias("interval_date")
    return report_df.select(
        "site_id", interval_date, "outcome", *COUNT_COLUMNS, "closed_stored"
    )


def service_source_list(
    spark: SparkSession,
    data_dir: str,
    span: Interval = JUNE_WEEK,
    sources: Sequence[Source] | None = None,
    service: ApiService | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load each configured source from the API on its schedule and return each run's outcome."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    if sources is None:
        sources = sources_from_table(inputs.table("source_configs"))
    service = _resolve_service(spark, data_dir, service, None)
    report_df = load_from_service(inputs.warehouse_with(), sources, service, span)
    return report_df.select(
        "source_name", "site_id", "interval_start", "outcome", *COUNT_COLUMNS
    )


def _resolve_service(
    spark: SparkSession, data_dir: str, service: ApiService | None, url: str | None
) -> ApiService:
    if service or url:
        return service or ApiService()
    responses_df = PlanInputs(spark, data_dir).table("service_answers")
    return ReplayService(
        saved=responses_df, connections=spark.sparkContext.defaultParallelism
    )
