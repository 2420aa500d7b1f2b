"""Shared SQL fragments for the DuckDB reference queries that the plans are tested against.

They use the most straightforward implementation and share no code with the Spark version.
"""

from __future__ import annotations

PERIOD_START = "TIMESTAMP '2026-05-01'"
END = "TIMESTAMP '2026-07-11'"
MIN_TIMESTAMP = "TIMESTAMP '1900-01-01'"
BOROUGHS = "'BROOKLYN', 'QUEENS', 'BRONX', 'MANHATTAN', 'STATEN ISLAND'"
LATEST_DELIVERY_ORDER = "_loaded_at DESC, delivery_id DESC"
WATERMARK_COLUMNS = "_c311_loaded_at_hwm, _crashes_loaded_at_hwm, _noise_loaded_at_hwm"

# (feed table, key field, event-time field)
FEEDS = (
    ("complaint_feed", "unique_key", "created_date"),
    ("crash_feed", "collision_id", "crash_date"),
    ("trip_feed", "trip_id", "tpep_pickup_datetime"),
)


def whole(text: str, json_type: str = "OBJECT") -> str:
    """Return SQL that yields ``text`` if it is valid JSON of type ``json_type``, else NULL."""
    type_check = f"CASE WHEN json_type({text}) = '{json_type}' THEN {text} END"
    return f"CASE WHEN json_valid({text}) THEN {type_check} END"


def field(name: str, text: str = "raw") -> str:
    return f"json_extract_string({whole(text)}, '/{name}')"


def time(text: str) -> str:
    date_regex = r"\d{4}-\d\d-\d\d"
    time_regex = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    is_valid = rf"regexp_full_match({text}, ' *{date_regex}({time_regex}(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')"
    extracted = rf"regexp_extract({text}, '{date_regex}({time_regex}(\.\d{{1,6}})?)?')"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({extracted} AS TIMESTAMP) END"


def number(text: str) -> str:
    is_numeric = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def integer(text: str) -> str:
    return f"TRY_CAST(round({number(text)}) AS INTEGER)"


def day(name: str, text: str = "raw") -> str:
    return f"CAST({time(field(name, text))} AS DATE)"


def coalesce_timestamp(preferred: str, fallback: str) -> str:
    preferred_expr = field(preferred, "payload")
    fallback_expr = field(fallback, "payload")
    return time(f"coalesce(nullif({preferred_expr}, ''), {fallback_expr})")


def trim_to_null(text: str) -> str:
    return rf"nullif(regexp_replace({text}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g'), '')"


def normalize_borough(text: str) -> str:
    normalized = f"upper({trim_to_null(text)})"
    return (
        f"CASE WHEN {normalized} IN ({BOROUGHS}) THEN {normalized} ELSE 'Unknown' END"
    )


def same(left: str, right: str, columns: str) -> str:
    names = [name.strip() for name in columns.split(",")]
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def union_all(*queries: str) -> str:
    return " UNION ALL ".join(f"SELECT * FROM ({query})" for query in queries)


UPDATE_TIME = coalesce_timestamp(":updated_at", "updated_at")


def typed_complaints(feed: str = "complaint_feed") -> str:
    """Return SQL that parses complaint deliveries with a non-empty key into the landing schema."""
    string_columns = ("complaint_type", "descriptor", "borough", "status")
    return f"""
        SELECT {field("unique_key", "payload")} AS unique_key,
            {time(field("created_date", "payload"))} AS created_date,
            {time(field("closed_date", "payload"))} AS closed_date,
            {", ".join(f"{field(name, 'payload')} AS {name}" for name in string_columns)},
            {time(field("due_date", "payload"))} AS due_date,
            {field("resolution_description", "payload")} AS resolution_description,
            {UPDATE_TIME} AS updated_at, payload AS raw, fetched_at AS _loaded_at, delivery_id
        FROM {feed} WHERE {field("unique_key", "payload")} <> ''
    """


def _envelope_deliveries(
    feed: str, key: str, freshness_expr: str, where: str = "true"
) -> str:
    return f"""
        SELECT {field(key, "payload")} AS {key}, {freshness_expr} AS freshness_at, payload AS raw,
            fetched_at AS _loaded_at, delivery_id
        FROM {feed} WHERE {field(key, "payload")} IS NOT NULL AND {where}
    """


# Maps each landing table to its key column and the query for its deliveries that have a key.
DELIVERIES = {
    "landed_complaints": ("unique_key", typed_complaints()),
    "landed_noise": (
        "unique_key",
        _envelope_deliveries(
            "complaint_feed",
            "unique_key",
            coalesce_timestamp("updated_at", ":updated_at"),
            f"{field('complaint_type', 'payload')} = 'Noise'",
        ),
    ),
    "landed_crashes": (
        "collision_id",
        _envelope_deliveries(
            "crash_feed", "collision_id", time(field("crash_date", "payload"))
        ),
    ),
    "landed_trips": (
        "trip_id",
        _envelope_deliveries(
            "trip_feed", "trip_id", time(field("tpep_pickup_datetime", "payload"))
        ),
    ),
}


def latest_deliveries(
    table: str, where: str = "true", order: str = LATEST_DELIVERY_ORDER
) -> str:
    key, deliveries = DELIVERIES[table]
    return f"""
        SELECT * EXCLUDE (delivery_id) FROM ({deliveries}) WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1
    """


def applied(table: str, where: str = "true", order: str = LATEST_DELIVERY_ORDER) -> str:
    """Return a subquery for a landing table after upserting the deliveries matching ``where``."""
    key, _ = DELIVERIES[table]
    return f"""(
        WITH batch AS MATERIALIZED ({latest_deliveries(table, where, order)})
        SELECT * FROM {table} ANTI JOIN batch USING ({key}) UNION ALL BY NAME SELECT * FROM batch
    )"""
