"""DuckDB reference SQL for the ingest plans."""

from martflow.plans.common_sql import (
    DELIVERIES,
    END,
    FEEDS,
    LATEST_DELIVERY_ORDER,
    PERIOD_START,
    UPDATE_TIME,
    applied,
    field,
    coalesce_timestamp,
    integer,
    number,
    time,
    union_all,
    whole,
    latest_deliveries,
)


def _single_run_ingest(table: str, column: str, feed: str, freshness: str) -> str:
    is_fresh = f"(SELECT max({freshness}) FROM {feed}) > {PERIOD_START}"
    return f"SELECT * FROM {applied(table, f'{is_fresh} AND {column} >= {PERIOD_START} AND {column} < {END}')}"


COMPLAINT_INGEST = _single_run_ingest(
    "landed_complaints", "updated_at", "complaint_feed", UPDATE_TIME
)

NOISE_INGEST = _single_run_ingest(
    "landed_noise",
    "freshness_at",
    "complaint_feed",
    coalesce_timestamp("updated_at", ":updated_at"),
)

NOISE_EXTRACT = latest_deliveries(
    "landed_noise", f"freshness_at >= {PERIOD_START} AND freshness_at < {END}"
)

_PICKUP_TIME = time(field("tpep_pickup_datetime", "payload"))

TRIP_INGEST = _single_run_ingest(
    "landed_trips", "freshness_at", "trip_feed", _PICKUP_TIME
)

_PUBLISHED_CRASH_FILTER = f"""
    freshness_at >= {PERIOD_START} AND freshness_at < {END}
    AND CAST(freshness_at AS DATE)
        < (SELECT max({time(field("crash_date", "payload"))}) FROM crash_feed)
"""
_LATEST_DAY_ORDER = f"CAST(freshness_at AS DATE) DESC, {LATEST_DELIVERY_ORDER}"

CRASH_INGEST = f"SELECT * FROM {applied('landed_crashes', _PUBLISHED_CRASH_FILTER, _LATEST_DAY_ORDER)}"

_ALL_FEEDS = union_all(*[f"""
        SELECT '{feed}' AS feed_table, delivery_id, fetched_at, {whole("payload")} AS doc
        FROM {feed}
        """ for feed, _, _ in FEEDS])

# Join each source config to every delivery in the feed it reads.
_CONFIGURED_FRESHNESS_TEXT = f"""
    SELECT *, coalesce(
        nullif(json_extract_string(doc, '/' || ltrim(freshness_field, ':')), ''),
        json_extract_string(doc, '/' || freshness_field)
    ) AS freshness_text
    FROM source_configs LEFT JOIN ({_ALL_FEEDS}) USING (feed_table)
"""
CONFIGURED_DELIVERIES = f"""
    SELECT *, {time("freshness_text")} AS freshness FROM ({_CONFIGURED_FRESHNESS_TEXT})
"""

_EQUALITY_FILTER_PATTERN = "([A-Za-z0-9_]+)=''([^'']*)''"

_CONFIGURED_RUNS = f"""
    WITH judged AS (
        SELECT *, json_extract_string(doc, '/' || primary_key) AS record_key,
            freshness >= {PERIOD_START} AND freshness < {END} AND (
                coalesce(where_filter, '') = '' OR len([
                    test FOR test IN regexp_extract_all(where_filter, '{_EQUALITY_FILTER_PATTERN}')
                    IF json_extract_string(doc, '/' || regexp_extract(test, '{_EQUALITY_FILTER_PATTERN}', 1))
                        = regexp_extract(test, '{_EQUALITY_FILTER_PATTERN}', 2)
                ]) > 0
            ) AS extracted
        FROM ({CONFIGURED_DELIVERIES})
    ), runs AS (
        SELECT source_name,
            'raw_' || regexp_replace(asset_uri, '^raw_', '') || '.records' AS target_table,
            count(*) FILTER (extracted) AS taken, count(record_key) FILTER (extracted) AS keyed,
            count(DISTINCT record_key) FILTER (extracted) AS kept,
            CASE
                WHEN feed_table NOT IN ('complaint_feed', 'crash_feed', 'trip_feed')
                    OR NOT regexp_full_match(where_filter, '({_EQUALITY_FILTER_PATTERN}( OR {_EQUALITY_FILTER_PATTERN})*)?')
                    THEN 'invalid'
                WHEN NOT coalesce(max(freshness) > {PERIOD_START}, false)
                    THEN CASE WHEN soft_fail THEN 'skipped' ELSE 'stale' END
                WHEN taken > 0 AND keyed = 0 THEN 'no_keys'
                ELSE 'loaded'
            END AS outcome,
            CAST(outcome IN ('no_keys', 'loaded') AS BIGINT) AS ran
        FROM judged GROUP BY source_name, asset_uri, feed_table, where_filter, soft_fail
    )
"""

CONFIGURED_INGEST = f"""
    {_CONFIGURED_RUNS}
    SELECT source_name, target_table, outcome, ran * taken AS rows_extracted,
        ran * keyed AS rows_keyed, ran * kept AS rows_stored
    FROM runs
"""


def _case_by_feed(*field_names: str) -> str:
    cases = (
        f"WHEN '{feed}' THEN {field(name, 'doc')}"
        for (feed, _, _), name in zip(FEEDS, field_names, strict=True)
        if name
    )
    return f"CASE feed_table {' '.join(cases)} END"


CONFIGURED_STAGING = f"""
    {_CONFIGURED_RUNS}, texts AS (
        SELECT source_name, record_key, freshness,
            {_case_by_feed("created_date", "crash_date", "tpep_pickup_datetime")} AS moment,
            {_case_by_feed("agency", "cause", "pickup_zone")} AS category,
            {_case_by_feed("triage_level", "number_of_persons_injured", "passenger_count")} AS counted,
            {_case_by_feed("", "", "total_amount")} AS paid
        FROM judged JOIN runs USING (source_name)
        WHERE outcome = 'loaded' AND extracted AND record_key IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY source_name, record_key ORDER BY fetched_at DESC, delivery_id DESC
        ) = 1
    )
    SELECT source_name, record_key, freshness AS freshness_at, {time("moment")} AS event_at,
        CAST(event_at AS DATE) AS event_date, category, {integer("counted")} AS quantity,
        {number("paid")} AS amount, event_date IS NOT NULL AND category IS NOT NULL AS passed
    FROM texts
"""


def _backfill(table: str, feed: str, key: str, freshness: str, time_unit: str) -> str:
    return f"""
        WITH deliveries AS (SELECT {key} AS k, {freshness} AS freshness FROM {feed}),
        runs AS (
            SELECT range AS interval_start,
                coalesce((SELECT max(freshness) FROM deliveries) > range, false) AS is_fresh
            FROM range({PERIOD_START}, {END}, INTERVAL 1 {time_unit})
        ), loaded AS (
            SELECT runs.*, k, freshness,
                interval_start = min(interval_start) OVER (PARTITION BY k)
                    AND k NOT IN (SELECT {DELIVERIES[table][0]} FROM {table}) AS inserts,
                interval_start = max(interval_start) OVER (PARTITION BY k) AS stays
            FROM runs
            LEFT JOIN deliveries ON is_fresh AND date_trunc('{time_unit}', freshness) = interval_start
        )
        SELECT interval_start, is_fresh, count(freshness) AS rows_extracted, count(k) AS rows_keyed,
            count(DISTINCT k) FILTER (inserts) AS keys_inserted,
            count(DISTINCT k) FILTER (NOT inserts) AS keys_replaced,
            count(DISTINCT k) FILTER (stays) AS keys_final
        FROM loaded GROUP BY ALL
    """


_COMPLAINT_KEY = f"nullif({field('unique_key', 'payload')}, '')"

COMPLAINT_BACKFILL = f"""
    SELECT CAST(interval_start AS DATE) AS interval_date, * EXCLUDE (interval_start)
    FROM ({_backfill("landed_complaints", "complaint_feed", _COMPLAINT_KEY, UPDATE_TIME, "DAY")})
"""

TRIP_BACKFILL = f"""
    SELECT interval_start, is_fresh, CASE
        WHEN NOT is_fresh THEN 'stale'
        WHEN rows_extracted > 0 AND rows_keyed = 0 THEN 'no_keys'
        ELSE 'loaded'
    END AS outcome, * EXCLUDE (interval_start, is_fresh)
    FROM ({_backfill("landed_trips", "trip_feed", field("trip_id", "payload"), _PICKUP_TIME, "HOUR")})
"""

RESUME_STOPPED_LOAD = f"""
    WITH deliveries AS (
        SELECT *, fetched_at = min(fetched_at) OVER (PARTITION BY k)
            AND k NOT IN (SELECT collision_id FROM landed_crashes) AS inserts
        FROM (SELECT fetched_at, {field("collision_id", "payload")} AS k FROM crash_feed)
    ), pulls AS (
        SELECT fetched_at, count(*) AS rows_received,
            count(DISTINCT k) FILTER (inserts) AS keys_inserted,
            count(DISTINCT k) FILTER (NOT inserts) AS keys_replaced
        FROM deliveries GROUP BY ALL
    )
    SELECT *, (SELECT count(*) FROM landed_crashes)
        + CAST(sum(keys_inserted) OVER (ORDER BY fetched_at) AS BIGINT) AS table_rows
    FROM pulls
"""

LANDING_COMPACTION = f"""
    WITH delivered AS MATERIALIZED (SELECT unique_key FROM ({latest_deliveries("landed_complaints")})),
    losing AS (
        SELECT CAST(created_date AS DATE) AS day
        FROM landed_complaints SEMI JOIN delivered USING (unique_key)
    )
    SELECT *, EXISTS (SELECT 1 FROM losing WHERE day IS NOT DISTINCT FROM event_day) AS rewritten
    FROM (
        SELECT CAST(created_date AS DATE) AS event_day, count(*) AS row_count,
            count(delivered.unique_key) AS rows_delivered
        FROM {applied("landed_complaints")} LEFT JOIN delivered USING (unique_key) GROUP BY ALL
    )
"""

BACKFILL_GAPS = f"""
    WITH loaded AS (SELECT * FROM load_manifest WHERE interval_start < interval_end),
    candidates AS (
        SELECT source_name, {PERIOD_START} AS gap_start FROM load_manifest
        UNION SELECT source_name, interval_end FROM loaded
        WHERE interval_end > {PERIOD_START} AND interval_end < {END}
    ), found AS (
        SELECT *, least({END}, (
            SELECT min(interval_start) FROM loaded l
            WHERE l.source_name = c.source_name AND interval_start > gap_start
        )) AS gap_end
        FROM candidates c
        WHERE NOT EXISTS (
            SELECT 1 FROM loaded l WHERE l.source_name = c.source_name
                AND interval_start <= gap_start AND gap_start < interval_end
        )
    )
    SELECT *, date_diff('microsecond', gap_start, gap_end) / 3.6e9 AS gap_hours FROM found
"""

SPLIT_BY_COMPLAINT_TYPE = f"""
    SELECT complaint_type, count(*) AS record_count, min(updated_at) AS first_updated_at,
        max(updated_at) AS last_updated_at
    FROM ({latest_deliveries("landed_complaints")}) GROUP BY ALL
"""
