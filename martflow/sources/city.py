"""Definitions of the city's open-data sources used by the bundled models."""

from martflow.sources.source import Source, TypedSource

# The five boroughs, plus a fallback label for any other value.
BOROUGHS = ("BROOKLYN", "QUEENS", "BRONX", "MANHATTAN", "STATEN ISLAND")
UNKNOWN_BOROUGH = "Unknown"
BOROUGH_LABELS = (*BOROUGHS, UNKNOWN_BOROUGH)

NOISE_TYPE = "Noise"

COMPLAINTS = TypedSource(
    name="complaints",
    feed="complaint_feed",
    key="unique_key",
    freshness_field=":updated_at",
    asset="raw_complaints",
    day_field="created_date",
    required_fields=(("complaint_type", "no_type"),),
    promoted=(
        ("created_date", "timestamp_ntz"),
        ("closed_date", "timestamp_ntz"),
        ("complaint_type", "string"),
        ("descriptor", "string"),
        ("borough", "string"),
        ("status", "string"),
        ("due_date", "timestamp_ntz"),
        ("resolution_description", "string"),
    ),
)

NOISE = Source(
    name="noise",
    feed="complaint_feed",
    key="unique_key",
    freshness_field=":updated_at",
    asset="raw_noise",
    where_filter=f"complaint_type='{NOISE_TYPE}'",
    day_field="created_date",
)

# Crash data is published about a month late, so a day with no data is expected, not a failure.
CRASHES = Source(
    name="crashes",
    feed="crash_feed",
    key="collision_id",
    freshness_field="crash_date",
    asset="raw_crashes",
    soft_fail=True,
    day_field="crash_date",
)

TRIPS = Source(
    name="trips",
    feed="trip_feed",
    key="trip_id",
    freshness_field="tpep_pickup_datetime",
    asset="raw_trips",
    schedule="@hourly",
)

SOURCES = {source.name: source for source in (COMPLAINTS, NOISE, CRASHES, TRIPS)}

# The source that ingests each feed in full, without a filter.
PRIMARY_FEED_SOURCES = (COMPLAINTS, CRASHES, TRIPS)
