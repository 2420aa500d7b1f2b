"""Load sources from the paginated API, for one interval or each scheduled interval in a range."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import timestamp_literal
from martflow.jobs.ingest import LoadOutcome
from martflow.operators.intervals import Interval
from martflow.operators.reshape import union_by_name
from martflow.session import checkpointed, concurrently, create_small_df, staged
from martflow.sinks.warehouse import Warehouse
from martflow.sources.service import RUN_KEYS, Extraction, ApiService, build_runs
from martflow.sources.source import DELIVERY_ID, HAS_KEY, Source

log = logging.getLogger(__name__)

COUNT_COLUMNS = ["rows_extracted", "rows_keyed", "rows_stored"]

# Deduplication keeps the last record per key in this sort order.
_ORDER_COLUMNS = ["interval_start", "site_id", "page_no", "record_no"]
_POSITION_COLUMN = "_place"


def load_from_service(
    warehouse: Warehouse,
    sources: Sequence[Source],
    service: ApiService,
    time_range: Interval,
    *,
    scheduled: bool = True,
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Load each source from each site over ``time_range``.

    If ``scheduled``, each scheduled interval is a separate run; otherwise one run covers the range.

    Returns one row per run with its ``outcome``, its ``problem`` if it failed, and the
    ``COUNT_COLUMNS``: records extracted, records with a key, and records in the final table. Each
    entry in ``tallies`` adds a count of the stored records that match its condition.

    A failed or skipped run writes nothing and does not block other runs. All runs of a source share
    one upsert, after which its table is published and a signal is sent for each loaded run,
    including empty ones.
    """
    spark, tallies = warehouse.spark, tallies or {}
    count_columns = [*COUNT_COLUMNS, *tallies]
    if not sources:
        interval_ddl = "interval_start timestamp_ntz, interval_end timestamp_ntz"
        base_ddl = f"source_name string, site_id bigint, {interval_ddl}, outcome string, problem string"
        return create_small_df(
            spark,
            [],
            ", ".join([base_ddl, *(f"{name} bigint" for name in count_columns)]),
        )

    runs = build_runs(service.site_ids(spark), sources, time_range, scheduled)
    extraction = Extraction.of(service, sources, runs)
    extracted = (
        extraction.runs.where("fresh AND problem IS NULL")
        .select("source_name")
        .distinct()
    )
    extracted_names = {row.source_name for row in extracted.collect()}
    table_names = warehouse.table_names(sources)
    load_tasks = [
        partial(
            _upsert_and_publish,
            warehouse,
            source,
            table_names[source],
            extraction,
            tallies,
        )
        for source in sources
        if source.name in extracted_names
    ]

    def source_has_flag(flag: str) -> Column:
        return F.col("source_name").isin([s.name for s in sources if getattr(s, flag)])

    keyless = source_has_flag("rejects_keyless_batches") & F.expr(
        "rows_extracted > 0 AND rows_keyed = 0"
    )
    outcome = (
        F.when(F.col("fresh").isNull(), LoadOutcome.GATE_FAILED.value)
        .when(~F.col("fresh") & source_has_flag("soft_fail"), LoadOutcome.SKIPPED.value)
        .when(~F.col("fresh"), LoadOutcome.STALE.value)
        .when(F.col("problem").isNotNull(), LoadOutcome.EXTRACT_FAILED.value)
        .when(keyless, LoadOutcome.NO_KEYS.value)
        .otherwise(LoadOutcome.LOADED.value)
    )
    all_runs = extraction.runs.withColumns(dict.fromkeys(count_columns, F.lit(0)))
    totals = [F.sum(name).alias(name) for name in count_columns]
    report = checkpointed(
        union_by_name([all_runs, *concurrently(spark, load_tasks)])
        .groupBy(*RUN_KEYS)
        .agg(F.max("fresh").alias("fresh"), F.max("problem").alias("problem"), *totals)
        .select(*RUN_KEYS, outcome.alias("outcome"), "problem", *count_columns)
    )

    asset_by_source = F.create_map(
        *[F.lit(value) for s in sources for value in (s.name, s.asset)]
    )
    loaded_runs = report.where(F.col("outcome") == LoadOutcome.LOADED.value)
    signal_columns = {
        "asset": asset_by_source[F.col("source_name")],
        "row_count": F.col("rows_stored"),
    }
    warehouse.signals.send_rows(loaded_runs.withColumns(signal_columns))
    return report


def _upsert_and_publish(
    warehouse: Warehouse,
    source: Source,
    table_name: str,
    extraction: Extraction,
    tallies: Mapping[str, Column],
) -> DataFrame:
    """Upsert and publish one source's records, and return partial counts for its runs."""
    now = datetime.now(UTC).replace(tzinfo=None)
    landing = warehouse.landing(source)
    feed = extraction.feed(source, now).withColumn(
        _POSITION_COLUMN, F.struct(*_ORDER_COLUMNS, "interval_end")
    )
    # The API has already applied the interval and the filter, which may use API-specific syntax.
    deliveries = replace(source, where_filter=None).deliveries(
        feed, keep=[_POSITION_COLUMN]
    )
    run_columns = [
        F.lit(source.name).alias(RUN_KEYS[0]),
        *(F.col(_POSITION_COLUMN)[name].alias(name) for name in RUN_KEYS[1:]),
    ]
    with staged(deliveries, warehouse.spark) as records:
        page_counts = checkpointed(
            records.groupBy(*run_columns, DELIVERY_ID).agg(
                F.count("*").alias("rows_extracted"),
                F.count_if(HAS_KEY).alias("rows_keyed"),
            )
        )
        keyed_count, runs_with_rows = page_counts.agg(
            F.sum("rows_keyed"), F.count_distinct(*RUN_KEYS)
        ).first()
        if keyed_count:
            landing.upsert(source.latest(records.where(HAS_KEY), [_POSITION_COLUMN]))
    if not keyed_count and source.rejects_keyless_batches:
        source_runs = extraction.runs.where(F.col("source_name") == source.name)
        if runs_with_rows == source_runs.where("fresh AND problem IS NULL").count():
            log.warning(
                "%s: the field %r is null in all records", source.name, source.key
            )
            return page_counts.drop(DELIVERY_ID)
    warehouse.publish_landing(source, table_name)

    conditions = {"rows_stored": F.lit(True), **tallies}
    stored_counts = (
        landing.read()
        .where(F.col("_loaded_at") == timestamp_literal(now))
        .groupBy(DELIVERY_ID)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return page_counts.join(stored_counts, DELIVERY_ID, "left").drop(DELIVERY_ID)
