"""DuckDB reference queries for the plans that replay recorded API responses."""

from martflow.plans.common_sql import (
    END,
    PERIOD_START,
    UPDATE_TIME,
    field,
    integer,
    time,
    whole,
)

_RUN_KEY_COLUMNS = "source_name, site_id, interval_start, interval_end"
_SITES = "(SELECT DISTINCT site_id FROM service_answers)"


def _pagination_ctes(runs_sql: str) -> str:
    """Build CTEs for the runs, their successful requests, completed runs and extracted records.

    A run is complete once pagination reaches a partial page. Only completed runs yield records.
    """
    return f"""
        WITH RECURSIVE runs AS ({runs_sql}), tries AS (
            SELECT *,
                CAST(json_extract({whole("response_body", "ARRAY")}, '$[*]') AS JSON[]) AS elements
            FROM service_answers
            QUALIFY row_number() OVER (
                PARTITION BY {_RUN_KEY_COLUMNS}, request_kind, row_offset ORDER BY answer_id
            ) <= 3
        ), answered AS MATERIALIZED (
            SELECT {_RUN_KEY_COLUMNS}, request_kind, row_offset, arg_min(elements, answer_id) AS elements
            FROM tries WHERE http_status = 200 AND elements IS NOT NULL GROUP BY ALL
        ), pages AS (SELECT * FROM answered WHERE request_kind = 'page'), walk AS (
            SELECT pages.* FROM pages SEMI JOIN runs USING ({_RUN_KEY_COLUMNS}) WHERE row_offset = 0
            UNION ALL
            SELECT pages.* FROM pages JOIN walk USING ({_RUN_KEY_COLUMNS})
            WHERE pages.row_offset = walk.row_offset + 1000 AND len(walk.elements) >= 1000
        ), complete AS (SELECT {_RUN_KEY_COLUMNS}, true AS was_read FROM walk WHERE len(elements) < 1000),
        records AS (
            SELECT * EXCLUDE (element), coalesce(CAST(element AS VARCHAR), 'null') AS payload FROM (
                SELECT {_RUN_KEY_COLUMNS}, CAST(row_offset / 1000 AS INTEGER) AS page_no,
                    CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS record_no,
                    unnest(elements) AS element
                FROM walk SEMI JOIN complete USING ({_RUN_KEY_COLUMNS})
            )
        )
    """


def _gate_response(request_kind: str) -> str:
    return f"""(
        SELECT {_RUN_KEY_COLUMNS}, coalesce(CAST(elements[1] AS VARCHAR), '') AS {request_kind}_answer
        FROM answered WHERE request_kind = '{request_kind}' AND row_offset = 0
    )"""


def _run_count_ctes(key_expr: str) -> str:
    """Build CTEs for row counts per run. Requires a prior ``gated`` CTE with a ``fresh`` flag."""
    return f"""
        keyed AS (
            SELECT *, {key_expr} AS record_key, record_key IS NOT NULL AND row_number() OVER (
                PARTITION BY source_name, record_key
                ORDER BY interval_start DESC, site_id DESC, page_no DESC, record_no DESC
            ) = 1 AS stays
            FROM records JOIN gated USING ({_RUN_KEY_COLUMNS}) WHERE fresh
        ), counted AS (
            SELECT {_RUN_KEY_COLUMNS}, count(payload) AS rows_extracted, count(record_key) AS rows_keyed,
                count(*) FILTER (stays) AS rows_stored,
                count({time(field("closed_date", "payload"))}) FILTER (stays) AS closed_stored
            FROM runs LEFT JOIN keyed USING ({_RUN_KEY_COLUMNS}) GROUP BY ALL
        )
    """


_SINGLE_INTERVAL_RUNS = f"""
    SELECT 'complaints' AS source_name, site_id, TIMESTAMP '2026-06-20' AS interval_start,
        TIMESTAMP '2026-06-23' AS interval_end
    FROM {_SITES}
"""

LIVE_API_EXTRACT = f"""
    {_pagination_ctes(_SINGLE_INTERVAL_RUNS)}, failed AS (
        SELECT {_RUN_KEY_COLUMNS}, coalesce(max(row_offset) + 1000, 0) AS row_offset
        FROM runs ANTI JOIN complete USING ({_RUN_KEY_COLUMNS}) LEFT JOIN walk USING ({_RUN_KEY_COLUMNS}) GROUP BY ALL
    ), last_tries AS (
        SELECT {_RUN_KEY_COLUMNS}, row_offset, list(http_status ORDER BY answer_id)[3] AS status
        FROM tries WHERE request_kind = 'page' GROUP BY ALL
    )
    SELECT site_id, page_no, record_no, {field("unique_key", "payload")} AS unique_key,
        {field("complaint_type", "payload")} AS complaint_type, {UPDATE_TIME} AS updated_at,
        payload, CAST(NULL AS VARCHAR) AS problem
    FROM records
    UNION ALL BY NAME
    SELECT site_id, 'page ' || (row_offset // 1000) || ': ' || CASE
        WHEN status IS NULL THEN 'no answer' WHEN status = 200 THEN 'no JSON array'
        ELSE 'status ' || status
    END || ' at try 3' AS problem
    FROM failed LEFT JOIN last_tries USING ({_RUN_KEY_COLUMNS}, row_offset)
"""

_DAILY_RUNS = f"""
    SELECT 'complaints' AS source_name, site_id, range AS interval_start,
        range + INTERVAL 1 DAY AS interval_end
    FROM {_SITES}, range({PERIOD_START}, {END}, INTERVAL 1 DAY)
"""

SERVICE_BACKFILL = f"""
    {_pagination_ctes(_DAILY_RUNS)}, gated AS (
        SELECT {_RUN_KEY_COLUMNS}, CASE WHEN newest_answer || count_answer IS NOT NULL THEN coalesce(
            {time(field("max_updated_at", "newest_answer"))} > interval_start
            AND {integer(field("row_count", "count_answer"))} >= 1, false
        ) END AS fresh
        FROM runs LEFT JOIN {_gate_response("newest")} USING ({_RUN_KEY_COLUMNS})
        LEFT JOIN {_gate_response("count")} USING ({_RUN_KEY_COLUMNS})
    ), {_run_count_ctes(f"nullif({field('unique_key', 'payload')}, '')")}
    SELECT site_id, CAST(interval_start AS DATE) AS interval_date, CASE
        WHEN fresh IS NULL THEN 'gate_failed' WHEN NOT fresh THEN 'stale'
        WHEN was_read THEN 'loaded' ELSE 'extract_failed'
    END AS outcome, rows_extracted, rows_keyed, rows_stored, closed_stored
    FROM gated JOIN counted USING ({_RUN_KEY_COLUMNS}) LEFT JOIN complete USING ({_RUN_KEY_COLUMNS})
"""

_SCHEDULED_RUNS = f"""
    SELECT source_name, site_id, range AS interval_start, primary_key, soft_fail,
        range + to_hours(CASE WHEN schedule = '@hourly' THEN 1 ELSE 24 END) AS interval_end
    FROM source_configs, {_SITES},
        range(TIMESTAMP '2026-06-08', TIMESTAMP '2026-06-15', INTERVAL 1 HOUR)
    WHERE schedule = '@hourly' OR hour(range) = 0
"""

SERVICE_SOURCE_LIST = f"""
    {_pagination_ctes(_SCHEDULED_RUNS)}, gated AS (
        SELECT runs.*, CASE WHEN newest_answer IS NOT NULL THEN coalesce(
            {time(field("max_freshness", "newest_answer"))} > interval_start, false
        ) END AS fresh
        FROM runs LEFT JOIN {_gate_response("newest")} USING ({_RUN_KEY_COLUMNS})
    ), {_run_count_ctes(f"json_extract_string({whole('payload')}, '/' || primary_key)")}
    SELECT source_name, site_id, interval_start, CASE
        WHEN fresh IS NULL THEN 'gate_failed'
        WHEN NOT fresh THEN CASE WHEN soft_fail THEN 'skipped' ELSE 'stale' END
        WHEN was_read IS NULL THEN 'extract_failed'
        WHEN rows_extracted > 0 AND rows_keyed = 0 THEN 'no_keys'
        ELSE 'loaded'
    END AS outcome, rows_extracted, rows_keyed, rows_stored
    FROM gated JOIN counted USING ({_RUN_KEY_COLUMNS}) LEFT JOIN complete USING ({_RUN_KEY_COLUMNS})
"""
