"""DuckDB reference SQL for the paginated API plans."""

from martflow.plans.common_sql import (
    LATEST_DELIVERY_ORDER,
    UPDATE_TIME,
    field,
    typed_complaints,
    whole,
)

_RESPONSES = f"""
    SELECT *, CAST(json_extract({whole("response_body", "ARRAY")}, '$[*]') AS JSON[]) AS elements
    FROM api_pages
"""


def _explode_records(pages_table: str) -> str:
    return f"""
        SELECT * EXCLUDE (element), coalesce(CAST(element AS VARCHAR), 'null') AS payload FROM (
            SELECT * EXCLUDE (elements, response_body), unnest(elements) AS element,
                CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS record_no
            FROM {pages_table}
        )
    """


_PAGINATION_CTES = f"""
    WITH RECURSIVE answered AS MATERIALIZED (
        {_RESPONSES}
        QUALIFY row_number() OVER (PARTITION BY extract_id, page_no ORDER BY response_id DESC) = 1
    ), walk AS (
        SELECT DISTINCT extract_id, -1 AS page_no, CAST(NULL AS VARCHAR) AS outcome FROM api_pages
        UNION ALL
        SELECT walk.extract_id, walk.page_no + 1, CASE
            WHEN response_id IS NULL THEN 'missing_page'
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN elements IS NULL THEN 'bad_body'
            WHEN len(elements) < page_limit THEN 'complete'
        END
        FROM walk LEFT JOIN answered
            ON answered.extract_id = walk.extract_id AND answered.page_no = walk.page_no + 1
        WHERE outcome IS NULL
    ), endings AS (
        SELECT extract_id, outcome, page_no AS last_page FROM walk WHERE outcome IS NOT NULL
    ), pages_read AS (
        SELECT answered.* FROM answered JOIN walk USING (extract_id, page_no)
        WHERE page_no >= 0 AND coalesce(outcome, 'complete') = 'complete'
    ), records AS ({_explode_records("pages_read")})
"""

PAGED_EXTRACT = f"""
    {_PAGINATION_CTES}
    SELECT extract_id, page_no, record_no, {field("unique_key", "payload")} AS unique_key,
        {field("complaint_type", "payload")} AS complaint_type, {UPDATE_TIME} AS updated_at, payload
    FROM records JOIN endings USING (extract_id) WHERE outcome = 'complete'
"""

PAGING_AUDIT = f"""
    {_PAGINATION_CTES}
    SELECT extract_id, outcome, last_page, count(record_no) AS record_count,
        count(DISTINCT nullif({field("unique_key", "payload")}, '')) AS distinct_keys,
        response_count, last_page >= 50 AS over_cap
    FROM endings
    JOIN (SELECT extract_id, count(*) AS response_count FROM api_pages GROUP BY ALL)
        USING (extract_id)
    LEFT JOIN records USING (extract_id)
    GROUP BY ALL
"""

PAGE_FILES_INGEST = f"""
    WITH saved AS ({_RESPONSES} WHERE http_status = 200),
    page_feed AS MATERIALIZED (
        SELECT [response_id, record_no] AS delivery_id, received_at AS fetched_at, payload
        FROM ({_explode_records("saved")})
    )
    SELECT * EXCLUDE (delivery_id) FROM ({typed_complaints("page_feed")})
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY {LATEST_DELIVERY_ORDER}) = 1
"""
