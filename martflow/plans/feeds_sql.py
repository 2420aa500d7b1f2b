"""DuckDB reference SQL for the feed plans."""

from martflow.plans.common_sql import (
    FEEDS,
    PERIOD_START,
    UPDATE_TIME,
    day,
    field,
    union_all,
    whole,
)
from martflow.plans.ingest_sql import CONFIGURED_DELIVERIES

_GATE_END = "TIMESTAMP '2026-07-21'"

FEED_ROWS = union_all(*[f"""
        SELECT '{feed}' AS feed_table, *, {field(key, "payload")} AS record_key,
            CASE WHEN feed_table <> 'complaint_feed' OR record_key <> '' THEN record_key END
                AS usable_key,
            {day(event_time, "payload")} AS event_date, {whole("payload")} IS NULL AS malformed
        FROM {feed}
        """ for feed, key, event_time in FEEDS])

SOURCE_FRESHNESS = f"""
    SELECT source_name, interval_start, max_freshness,
        coalesce(max_freshness > interval_start, false) AS is_fresh
    FROM (
        SELECT source_name, max(freshness) AS max_freshness, unnest(range({PERIOD_START}, {_GATE_END},
            CASE WHEN schedule = '@hourly' THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END
        )) AS interval_start
        FROM ({CONFIGURED_DELIVERIES}) GROUP BY source_name, schedule
    )
"""

FRESHNESS_WITH_VOLUME = f"""
    WITH updates AS MATERIALIZED (SELECT {UPDATE_TIME} AS updated_at FROM complaint_feed),
    gates AS (
        SELECT range AS interval_start, unnest([1, 1000]) AS min_rows,
            (SELECT max(updated_at) FROM updates) AS max_updated_at,
            (SELECT count(*) FROM updates WHERE updated_at >= range) AS new_rows
        FROM range({PERIOD_START}, {_GATE_END}, INTERVAL 1 DAY)
    )
    SELECT *, coalesce(max_updated_at > interval_start AND new_rows >= min_rows, false) AS is_fresh
    FROM gates
"""

LOAD_AUDIT = f"""
    SELECT feed_table, fetched_at, count(*) AS rows_received,
        count(*) FILTER (malformed) AS rows_malformed, count(usable_key) AS rows_keyed,
        count(DISTINCT usable_key) AS distinct_keys, count(usable_key) = 0 AS no_keys
    FROM ({FEED_ROWS}) GROUP BY ALL
"""

CHECK_UNIQUE_KEYS = f"""
    SELECT feed_table, record_key, count(*) AS row_count,
        count(DISTINCT delivery_id) AS delivery_count, count(DISTINCT payload) AS payload_count
    FROM ({FEED_ROWS}) WHERE record_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

VALIDATE_FEEDS = f"""
    SELECT DISTINCT feed_table, delivery_id, fetched_at, CASE
        WHEN malformed THEN 'malformed'
        WHEN usable_key IS NULL THEN 'no_key'
        WHEN event_date IS NULL THEN 'no_event_time'
        WHEN feed_table = 'complaint_feed' AND {field("complaint_type", "payload")} IS NULL
            THEN 'no_type'
    END AS reason, payload
    FROM ({FEED_ROWS}) WHERE reason IS NOT NULL
"""

ARRIVAL_LAG = f"""
    WITH lags AS (
        SELECT feed_table, CAST(CAST(fetched_at AS DATE) - event_date AS INTEGER) AS lag_days,
            count(DISTINCT delivery_id) AS delivery_count
        FROM ({FEED_ROWS}) WHERE event_date IS NOT NULL GROUP BY ALL
    )
    SELECT *, (
        SELECT coalesce(sum(delivery_count) FILTER (other.lag_days > lags.lag_days), 0)
            / sum(delivery_count)
        FROM lags other WHERE other.feed_table = lags.feed_table
    ) AS missed_share
    FROM lags
"""

# The exact counts that ``approx_feed_key_counts`` estimates.
EXACT_FEED_KEY_COUNTS = f"""
    WITH keyed AS MATERIALIZED (
        SELECT feed_table, CAST(fetched_at AS DATE) AS fetch_date, record_key
        FROM ({FEED_ROWS}) WHERE record_key <> ''
    )
    SELECT feed_table, fetch_date, count(*) AS rows_keyed, count(DISTINCT record_key) AS day_keys, (
        SELECT count(DISTINCT record_key) FROM keyed earlier
        WHERE earlier.feed_table = keyed.feed_table AND earlier.fetch_date <= keyed.fetch_date
    ) AS keys_so_far
    FROM keyed GROUP BY feed_table, fetch_date
"""
