"""Conform complaint, crash and noise records to one schema with a date and normalized borough.

An activity DataFrame has the columns ``source_name``, ``record_key``, ``activity_date``,
``borough`` and ``_loaded_at``, plus the casualty counts for crashes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.models import staging
from martflow.operators.coverage import all_or_null_sum
from martflow.operators.merge import latest_per_key, replace_by_key
from martflow.operators.reshape import aggregate_to_rows, union_by_name
from martflow.session import checkpointed
from martflow.sources.city import COMPLAINTS, CRASHES, NOISE
from martflow.sources.source import ARRIVAL_ORDER, DELIVERY_ID, Source

SOURCES = (COMPLAINTS, CRASHES, NOISE)
MART_KEYS = ("activity_date", "borough")
RECORD_ID_COLUMNS = ("source_name", "record_key")
CASUALTY_COLUMNS = tuple(staging.CASUALTY_FIELDS)


def build_activity(landing_tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Conform the landing tables to the activity schema and union them."""
    return union_by_name(
        _conform_source(source, df) for source, df in landing_tables.items()
    )


def delivered_activity(feeds: Mapping[Source, DataFrame]) -> DataFrame:
    """Return the latest version of each record in the feeds, checkpointed to avoid recomputing."""
    extracts = {source: source.extract(feed) for source, feed in feeds.items()}
    latest_df = latest_per_key(
        build_activity(extracts), RECORD_ID_COLUMNS, ARRIVAL_ORDER
    )
    return checkpointed(latest_df.drop(DELIVERY_ID))


def build_updated_activity(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the existing activity records with the updates upserted."""
    return replace_by_key(existing_df, updates_df, RECORD_ID_COLUMNS)


def daily_rollup(activity_df: DataFrame) -> DataFrame:
    """Aggregate activity by source, date and borough. Undated records group under a null date."""
    casualty_cols = [name for name in CASUALTY_COLUMNS if name in activity_df.columns]
    return activity_df.groupBy("source_name", *MART_KEYS).agg(
        F.count("*").alias("record_count"),
        F.max("_loaded_at").alias("last_loaded_at"),
        *[all_or_null_sum(F.col(name)).alias(name) for name in casualty_cols],
    )


def find_moved_records(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the records whose date or borough differs between ``old_df`` and ``new_df``."""
    moved_df = (
        _with_mart_key(old_df, "old")
        .join(_with_mart_key(new_df, "new"), list(RECORD_ID_COLUMNS))
        .where("old != new")
    )
    output_cols = ("old_date", "old_borough", "new_date", "new_borough")
    return moved_df.select(*RECORD_ID_COLUMNS, "old.*", "new.*").toDF(
        *RECORD_ID_COLUMNS, *output_cols
    )


def find_affected_keys(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the old and new mart keys of ``new_df`` records, and how many moved out of each."""
    key_changed = F.coalesce(F.col("old") != F.col("new"), F.lit(False))
    old_and_new_keys = F.array(
        F.struct(F.col("old").alias("key"), key_changed.alias("left")),
        F.struct(F.col("new").alias("key"), F.lit(False).alias("left")),
    )
    return (
        _with_mart_key(new_df, "new")
        .join(_with_mart_key(old_df, "old"), list(RECORD_ID_COLUMNS), "left")
        .select(F.inline(old_and_new_keys))
        .where(F.col("key").isNotNull())
        .groupBy(*[F.col("key")[name].alias(name) for name in MART_KEYS])
        .agg(F.count_if("left").alias("moved_out"))
    )


def crash_severity(crashes_df: DataFrame) -> DataFrame:
    """Aggregate staged crashes into totals and coverage counts by date, borough and measure."""
    measure_aggs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count("*").alias("crash_count"),
            F.count_if(F.col(name).isNull()).alias("unreported_count"),
            F.count_if(F.col(name) == 0).alias("zero_count"),
            all_or_null_sum(F.col(name)).alias("persons"),
        )
        for name in CASUALTY_COLUMNS
    ]
    severity_df = aggregate_to_rows(crashes_df, ["crash_date", "borough"], measure_aggs)
    return severity_df.dropna(subset="crash_date")


def _with_mart_key(activity_df: DataFrame, alias: str) -> DataFrame:
    """Select each record's id and its mart key as a struct, making date comparisons null-safe."""
    return activity_df.select(*RECORD_ID_COLUMNS, F.struct(*MART_KEYS).alias(alias))


def _conform_source(source: Source, landing_df: DataFrame) -> DataFrame:
    arrival_cols = [name for name in ARRIVAL_ORDER if name in landing_df.columns]
    staged_df = staging.VIEWS[source].build(landing_df, keep=arrival_cols)
    if source == CRASHES:
        value_cols = [
            F.col("crash_date").alias("activity_date"),
            "borough",
            *CASUALTY_COLUMNS,
        ]
    else:
        borough = staging.normalize_borough(F.col("borough")).alias("borough")
        value_cols = [F.col("complaint_date").alias("activity_date"), borough]
    id_cols = [
        F.lit(source.name).alias("source_name"),
        F.col(source.key).alias("record_key"),
    ]
    return staged_df.select(*id_cols, *value_cols, *arrival_cols)
