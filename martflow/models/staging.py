"""Typed views over the landing tables. Each has exactly one row per landed row."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.files import safe_name
from martflow.functions.lenient import PARSERS, read_integer, read_number, read_time
from martflow.functions.payloads import field, with_json_fields
from martflow.functions.text import normalize_category, trimmed_or_null
from martflow.sources.city import (
    BOROUGHS,
    COMPLAINTS,
    CRASHES,
    NOISE,
    TRIPS,
    UNKNOWN_BOROUGH,
)
from martflow.sources.source import Source

COMPLAINT_TIMESTAMP_FIELDS = ("created_date", "closed_date", "due_date")
COMPLAINT_STRING_FIELDS = (
    "complaint_type",
    "descriptor",
    "borough",
    "status",
    "resolution_description",
)
TRIP_AMOUNT_FIELDS = ("trip_distance", "fare_amount", "total_amount")

# Maps each casualty column to its source field in the payload.
CASUALTY_FIELDS = {
    "persons_injured": "number_of_persons_injured",
    "persons_killed": "number_of_persons_killed",
}


def normalize_borough(borough: Column) -> Column:
    """Normalize a borough name to one of the six labels shared by all sources."""
    return normalize_category(borough, BOROUGHS, UNKNOWN_BOROUGH)


def stage_complaints(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage complaints with a derived date and trimmed borough, appending the ``keep`` columns."""
    return landed.select(
        "unique_key",
        F.col("created_date").alias("created_at"),
        F.col("closed_date").alias("closed_at"),
        F.col("due_date").alias("due_at"),
        "updated_at",
        "complaint_type",
        "descriptor",
        trimmed_or_null(F.col("borough")).alias("borough"),
        "status",
        "resolution_description",
        F.col("created_date").cast("date").alias("complaint_date"),
        *keep,
    )


def stage_noise(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse noise complaint payloads into the ``stage_complaints`` schema."""
    parsed = with_json_fields(
        landed, "raw", COMPLAINT_TIMESTAMP_FIELDS + COMPLAINT_STRING_FIELDS
    ).select(
        "unique_key",
        *[read_time(field(name)).alias(name) for name in COMPLAINT_TIMESTAMP_FIELDS],
        *[field(name).alias(name) for name in COMPLAINT_STRING_FIELDS],
        F.col("freshness_at").alias("updated_at"),
        *keep,
    )
    return stage_complaints(parsed, keep)


def stage_trips(landed: DataFrame) -> DataFrame:
    """Stage taxi trips.

    Unparseable values become null. Implausible values, such as negative fares, are kept.
    """
    field_names = ["tpep_dropoff_datetime", "passenger_count", *TRIP_AMOUNT_FIELDS]
    return with_json_fields(landed, "raw", field_names, prunable=True).select(
        "trip_id",
        F.col("freshness_at").alias("pickup_at"),
        read_time(field("tpep_dropoff_datetime")).alias("dropoff_at"),
        read_integer(field("passenger_count")).alias("passenger_count"),
        *[read_number(field(name)).alias(name) for name in TRIP_AMOUNT_FIELDS],
        F.col("freshness_at").cast("date").alias("trip_date"),
    )


def stage_crashes(
    landed: DataFrame, keep: Sequence[str] = ("_loaded_at",)
) -> DataFrame:
    """Stage crashes with normalized boroughs. Missing casualty counts stay null (unreported)."""
    crash_at = read_time(field("crash_date"))
    return with_json_fields(
        landed, "raw", ["crash_date", "borough", *CASUALTY_FIELDS.values()]
    ).select(
        "collision_id",
        crash_at.alias("crash_at"),
        normalize_borough(field("borough")).alias("borough"),
        *[
            read_integer(field(name)).alias(column)
            for column, name in CASUALTY_FIELDS.items()
        ],
        crash_at.cast("date").alias("crash_date"),
        *keep,
    )


def stage_configured(source: Source, landed: DataFrame) -> DataFrame:
    """Stage any source by selecting its key, freshness timestamp and configured ``columns``."""
    if columns := source.columns:
        landed = with_json_fields(landed, "raw", [column.field for column in columns])
    typed_cols = [
        PARSERS[column.type](field(column.field)).alias(column.name)
        for column in columns
    ]
    return landed.select(source.key_column, source.freshness_column, *typed_cols)


@dataclass(frozen=True)
class StagingView:
    """A staging view's name, builder function and required non-key columns."""

    name: str
    build: Callable[..., DataFrame]
    required: tuple[str, ...]


VIEWS = {
    COMPLAINTS: StagingView(
        "stage_complaints", stage_complaints, ("complaint_date", "complaint_type")
    ),
    NOISE: StagingView("stage_noise", stage_noise, ("complaint_date",)),
    CRASHES: StagingView("stage_crashes", stage_crashes, ("crash_date",)),
    TRIPS: StagingView("stage_trips", stage_trips, ("pickup_at",)),
}


def get_staging_view(source: Source) -> StagingView:
    """Return the source's built-in staging view, or build one from its configuration."""
    name = safe_name(f"stage_{source.name}").replace("-", "_")
    required = tuple(column.name for column in source.columns if column.required)
    return VIEWS.get(source) or StagingView(
        name, partial(stage_configured, source), required
    )
