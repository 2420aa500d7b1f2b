"""Plans that process saved responses from the paginated complaint API."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.payloads import field, with_json_fields
from martflow.jobs.routing import load_page_files
from martflow.plans.inputs import PlanInputs
from martflow.session import create_workspace
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS
from martflow.sources.pages import PagedExtracts, save_page_files

log = logging.getLogger(__name__)


def paged_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of completed extracts and write failed extracts to a report.

    An extract is complete once it reaches a page with fewer records than the page limit.
    """
    extracts = PagedExtracts(PlanInputs(spark, data_dir).table("api_pages"))
    if failure_count := extracts.failures().count():
        report_dir = create_workspace(spark) / "failed_extracts"
        extracts.failures().write.json(report_dir.path)
        log.warning(
            "%d failed extracts are left out and listed in %s",
            failure_count,
            report_dir.path,
        )

    field_names = [*COMPLAINTS.gate_fields, "complaint_type"]
    return with_json_fields(extracts.records(), "payload", field_names).select(
        "extract_id",
        "page_no",
        "record_no",
        field("unique_key").alias("unique_key"),
        field("complaint_type").alias("complaint_type"),
        COMPLAINTS.freshness().alias("updated_at"),
        "payload",
    )


def page_files_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Archive the successful pages as files and rebuild the typed complaint table from them."""
    inputs = PlanInputs(spark, data_dir, warehouse)
    warehouse = inputs.warehouse_with()
    archive_dir = warehouse.folder / "pages"
    save_page_files(inputs.table("api_pages"), archive_dir)
    load_page_files(warehouse, COMPLAINTS, archive_dir)
    return warehouse.landing(COMPLAINTS).records()


def paging_audit(spark: SparkSession, data_dir: str, max_pages: int = 50) -> DataFrame:
    """Report each extract's outcome, record and key counts, and whether it exceeds ``max_pages``."""
    return PagedExtracts(PlanInputs(spark, data_dir).table("api_pages")).audit(
        COMPLAINTS, max_pages
    )
