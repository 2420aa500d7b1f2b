"""Audits of landed data: missing values, nonstandard spellings, copy drift and schema drift."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.lenient import read_integer, read_number, read_time
from martflow.functions.payloads import field, with_json_fields, with_json_entries
from martflow.functions.text import trimmed_or_null
from martflow.models import staging
from martflow.operators.checks import find_missing_values, find_unaccepted_values
from martflow.operators.reshape import aggregate_to_rows
from martflow.sources.city import (
    BOROUGH_LABELS,
    COMPLAINTS,
    CRASHES,
    NOISE,
    NOISE_TYPE,
    TRIPS,
)
from martflow.sources.source import Source

FieldParsers = Mapping[str, Callable[[Column], Column]]

# The payload fields that staging parses leniently, mapped to their parsers.
TYPED_FIELDS: Mapping[Source, FieldParsers] = {
    COMPLAINTS: dict.fromkeys(staging.COMPLAINT_TIMESTAMP_FIELDS, read_time),
    NOISE: dict.fromkeys(staging.COMPLAINT_TIMESTAMP_FIELDS, read_time),
    CRASHES: {
        "crash_date": read_time,
        **dict.fromkeys(staging.CASUALTY_FIELDS.values(), read_integer),
    },
    TRIPS: {
        "tpep_pickup_datetime": read_time,
        "tpep_dropoff_datetime": read_time,
        "passenger_count": read_integer,
        **dict.fromkeys(staging.TRIP_AMOUNT_FIELDS, read_number),
    },
}


def find_missing_required(source: Source, landed: DataFrame) -> DataFrame:
    """Return one row per record and required column that is null in the source's staging view."""
    view = staging.VIEWS[source]
    missing = find_missing_values(view.build(landed), [source.key], view.required)
    return missing.select(
        F.lit(view.name).alias("model"),
        "column_name",
        F.col(source.key).alias("record_key"),
    )


def count_borough_spellings(source: Source, landed: DataFrame) -> DataFrame:
    """Return each raw borough spelling with its normalized label and record count."""
    counts = _raw_boroughs(source, landed).groupBy("source_name", "raw_borough").count()
    return counts.select(
        "source_name",
        "raw_borough",
        staging.normalize_borough(F.col("raw_borough")).alias("borough"),
        F.col("count").alias("record_count"),
    )


def find_invalid_boroughs(source: Source, landed: DataFrame) -> DataFrame:
    """Return records whose trimmed borough is neither null nor exactly one of the six labels."""
    trimmed = _raw_boroughs(source, landed).select(
        "source_name",
        "record_key",
        trimmed_or_null(F.col("raw_borough")).alias("borough"),
    )
    return find_unaccepted_values(trimmed, "borough", BOROUGH_LABELS)


def noise_copy_drift(complaints: DataFrame, noise: DataFrame) -> DataFrame:
    """Return the keys where the separately landed noise copy differs from the landed complaints."""
    originals = complaints.select(
        "unique_key",
        F.col("complaint_type").eqNullSafe(NOISE_TYPE).alias("is_noise"),
        F.col("closed_date").alias("complaint_closed_at"),
    )
    copies = staging.stage_noise(noise).select(
        "unique_key",
        F.lit(True).alias("copied"),
        F.col("closed_at").alias("copy_closed_at"),
    )
    is_noise = F.col("is_noise")
    drift = (
        F.when(is_noise.isNull(), "no_complaint")
        .when(F.col("copied").isNull(), F.when(is_noise, "no_copy"))
        .when(~is_noise, "retyped")
        .when(
            ~F.col("complaint_closed_at").eqNullSafe(F.col("copy_closed_at")),
            "closing_differs",
        )
    )
    return (
        originals.join(copies, "unique_key", "full")
        .select(
            "unique_key", drift.alias("drift"), "complaint_closed_at", "copy_closed_at"
        )
        .where(F.col("drift").isNotNull())
    )


def profile_payload_fields(landed: DataFrame) -> DataFrame:
    """Profile each top-level payload field: its frequency and its first and last load times."""
    entries = with_json_entries(landed, "raw", "members").select(
        "_loaded_at", F.inline_outer("members")
    )
    row_count = landed.agg(F.count("*")).scalar()
    return (
        entries.where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("field_name"))
        .agg(
            F.count("*").alias("present_count"),
            F.count_if(F.col("value") != "").alias("filled_count"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
        )
        .select(
            "field_name",
            "present_count",
            "filled_count",
            (F.col("present_count") / row_count).alias("present_share"),
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def count_cast_losses(landed: DataFrame, parsers: FieldParsers) -> DataFrame:
    """Count the values per field that are absent, parseable, or nulled by a failed lenient cast."""
    names = list(parsers)
    parse_results = with_json_fields(landed, "raw", names).select(
        *[field(name).alias(f"text_{i}") for i, name in enumerate(names)],
        *[
            parsers[name](field(name)).isNull().alias(f"null_{i}")
            for i, name in enumerate(names)
        ],
    )
    field_stats = []
    for i, name in enumerate(names):
        raw_value = F.col(f"text_{i}")
        parsed_is_null = F.col(f"null_{i}")
        field_stats.append(
            F.struct(
                F.lit(name).alias("field_name"),
                F.count_if(raw_value.isNull()).alias("absent_count"),
                F.count_if(~parsed_is_null).alias("readable_count"),
                F.count(F.when(parsed_is_null, raw_value)).alias("lost_count"),
                F.min(F.when(parsed_is_null, raw_value)).alias("lost_example"),
            )
        )
    return aggregate_to_rows(parse_results, [], field_stats)


def _raw_boroughs(source: Source, landed: DataFrame) -> DataFrame:
    if "borough" not in landed.columns:
        landed = with_json_fields(landed, "raw", ["borough"]).withColumn(
            "borough", field("borough")
        )
    return landed.select(
        F.lit(source.name).alias("source_name"),
        F.col(source.key).alias("record_key"),
        F.col("borough").alias("raw_borough"),
    )
