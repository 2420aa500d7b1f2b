"""Jobs that route incoming data to folders by validation result, parseability or field value."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.files import Folder, safe_name
from martflow.functions.text import folder_label
from martflow.models.feed_audits import with_rejection_reason
from martflow.session import concurrently
from martflow.sinks.partitions import rebalance_partitions, overwrite_partitions
from martflow.sinks.signals import Signal
from martflow.sinks.warehouse import Warehouse
from martflow.sources.pages import (
    records_to_feed,
    explode_page_records,
    read_page_files,
    find_malformed_pages,
)
from martflow.sources.source import ARRIVAL_ORDER, Source

log = logging.getLogger(__name__)

_UNREADABLE_PAGE_SCHEMA = """
    response_id bigint, received_at timestamp_ntz, response_body string, received_on date
"""


def validate_feed(
    warehouse: Warehouse, source: Source, feed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write a feed's accepted and quarantined deliveries in one pass, and return both.

    The ``validated_<feed>`` readiness signal is sent only if nothing was quarantined.
    """
    folder = warehouse.folder / "validated" / safe_name(source.feed)
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    validated = with_rejection_reason(source, feed).withColumn("verdict", verdict)
    overwrite_partitions(validated, folder, "verdict")

    stored = warehouse.spark.read.schema(validated.schema).parquet(folder.path)
    accepted = stored.where(F.col("verdict") == "accepted").drop("verdict", "reason")
    quarantined = stored.where(F.col("verdict") == "quarantined").drop("verdict")
    if quarantined.isEmpty():
        warehouse.signals.send(Signal(f"validated_{source.feed}"))
    else:
        log.warning(
            "%s: deliveries were quarantined, so it is not signalled as ready",
            source.feed,
        )
    return accepted, quarantined


def load_page_files(warehouse: Warehouse, source: Source, folder: Folder) -> DataFrame:
    """Upsert the records from a folder of saved pages, and return the quarantined malformed pages.

    Records are deduplicated by key, keeping the most recently received version.
    """
    responses = read_page_files(folder)
    deliveries = source.extract(
        records_to_feed(explode_page_records(responses)), keep=["record_no"]
    )
    landing = warehouse.landing(source)
    quarantine = warehouse.table(
        safe_name(f"unreadable_pages_{source.name}"),
        _UNREADABLE_PAGE_SCHEMA,
        "received_on",
        "year",
    )
    received_on = F.col("received_at").cast("date")
    malformed = (
        find_malformed_pages(responses)
        .distinct()
        .withColumn("received_on", received_on)
    )
    concurrently(
        warehouse.spark,
        [
            lambda: landing.upsert(
                source.latest(deliveries, [*ARRIVAL_ORDER, "record_no"])
            ),
            lambda: quarantine.replace_keys(malformed, ["received_on", "response_id"]),
        ],
    )
    return quarantine.read().drop("received_on")


def write_partitioned_by_field(
    folder: Folder, source: Source, feed: DataFrame, column: str
) -> DataFrame:
    """Write the latest delivery for each key, partitioned by a promoted column.

    Partition values are discovered from the data. Folder names are only labels; each row keeps the
    exact value, so nulls, empty strings and values that differ only in case remain distinct.
    """
    columns = [source.key_column, column, source.freshness_column, "raw"]
    latest = source.latest(source.extract(feed).select(*columns, *ARRIVAL_ORDER))
    records = latest.select(*columns).withColumnRenamed("raw", "payload")
    routed = records.withColumn("folder", folder_label(F.col(column)))
    overwrite_partitions(rebalance_partitions(routed, "folder"), folder, "folder")
    return folder.spark.read.schema(routed.schema).parquet(folder.path).drop("folder")
