"""DuckDB reference queries for the daily mart plans."""

from martflow.plans.common_sql import (
    END,
    MIN_TIMESTAMP,
    LATEST_DELIVERY_ORDER,
    PERIOD_START,
    UPDATE_TIME,
    applied,
    same,
    normalize_borough,
    trim_to_null,
    typed_complaints,
    latest_deliveries,
)

_KEY_COLUMNS = "complaint_date, borough, complaint_type"
_KEY_EXPRESSIONS = f"""
    CAST(created_date AS DATE) AS complaint_date, {trim_to_null("borough")} AS borough, complaint_type
"""
_RESOLUTION_MINUTES = """
    date_diff('minute', date_trunc('minute', created_date), date_trunc('minute', closed_date))
"""
_MEASURES = f"""
    count(*) AS complaint_count, count(closed_date) AS closed_count,
    quantile_cont({_RESOLUTION_MINUTES}, 0.5) AS median_resolution_minutes,
    quantile_cont({_RESOLUTION_MINUTES}, CAST(0.95 AS DOUBLE)) AS p95_resolution_minutes,
    count(*) FILTER (closed_date > due_date) / nullif(count(closed_date), 0) AS pct_overdue
"""


def daily_mart(complaints: str) -> str:
    return f"SELECT {_KEY_EXPRESSIONS}, {_MEASURES} FROM {complaints} GROUP BY 1, 2, 3"


COMPLAINTS_DAILY = daily_mart("landed_complaints")

_WITH_LOAD = f"""
    WITH stored AS ({COMPLAINTS_DAILY}),
    rebuilt AS ({daily_mart(applied("landed_complaints"))}),
    delivered AS ({latest_deliveries("landed_complaints")}),
    touched AS (
        SELECT {_KEY_EXPRESSIONS} FROM delivered
        UNION SELECT {_KEY_EXPRESSIONS} FROM landed_complaints SEMI JOIN delivered USING (unique_key)
    ), recent AS (
        SELECT * FROM rebuilt
        WHERE complaint_date >= (SELECT coalesce(max(complaint_date), {MIN_TIMESTAMP}) FROM stored)
    ), refreshed AS (
        SELECT * FROM stored ANTI JOIN recent ON {same("stored", "recent", _KEY_COLUMNS)}
        UNION ALL SELECT * FROM recent
    )
"""

COMPLAINTS_DAILY_INCREMENTAL = f"{_WITH_LOAD} SELECT * FROM refreshed"

COMPLAINTS_DAILY_CHANGE_REFRESH = f"""
    {_WITH_LOAD}
    SELECT *, EXISTS (SELECT 1 FROM touched WHERE {same("touched", "rebuilt", _KEY_COLUMNS)}) AS refreshed
    FROM rebuilt
"""


def _has_date(table: str) -> str:
    return (
        f"EXISTS (SELECT 1 FROM {table} WHERE {same(table, 'dates', 'complaint_date')})"
    )


OVERWRITE_DATE_PARTITIONS = f"""
    {_WITH_LOAD}, dates AS (
        SELECT complaint_date FROM stored UNION SELECT complaint_date FROM rebuilt
    ), kinds AS (
        SELECT complaint_date, CASE
            WHEN NOT {_has_date("touched")} THEN 'kept'
            WHEN NOT {_has_date("stored")} THEN 'added'
            WHEN NOT {_has_date("rebuilt")} THEN 'dropped'
            ELSE 'replaced'
        END AS change_kind FROM dates
    )
    SELECT kinds.*, count(complaint_count) AS mart_rows,
        CAST(coalesce(sum(complaint_count), 0) AS BIGINT) AS complaint_count,
        CAST(coalesce(sum(closed_count), 0) AS BIGINT) AS closed_count
    FROM kinds LEFT JOIN rebuilt ON {same("kinds", "rebuilt", "complaint_date")} GROUP BY 1, 2
"""

FROZEN_HISTORY_DRIFT = f"""
    {_WITH_LOAD}
    SELECT coalesce(s.complaint_date, t.complaint_date) AS complaint_date,
        coalesce(s.borough, t.borough) AS borough,
        coalesce(s.complaint_type, t.complaint_type) AS complaint_type,
        CASE WHEN s.complaint_count IS NULL THEN 'missing'
            WHEN t.complaint_count IS NULL THEN 'orphaned' ELSE 'stale' END AS drift,
        s.complaint_count AS stored_count, t.complaint_count AS true_count,
        s.closed_count AS stored_closed, t.closed_count AS true_closed
    FROM refreshed s FULL JOIN rebuilt t ON {same("s", "t", _KEY_COLUMNS)}
    WHERE NOT ({same("s", "t", "complaint_count, closed_count")})
"""

_IN_FRESH_INTERVAL = f"""
    updated_at >= {PERIOD_START} AND updated_at < {END}
    AND (SELECT max({UPDATE_TIME}) FROM complaint_feed) > {PERIOD_START}
"""

FEED_TO_COMPLAINTS_DAILY = daily_mart(
    f"({latest_deliveries('landed_complaints', _IN_FRESH_INTERVAL)})"
)

_OBSERVATIONS = f"""
    SELECT *, false AS delivered FROM landed_complaints
    UNION ALL BY NAME SELECT DISTINCT *, true AS delivered FROM ({typed_complaints()})
"""

COMPLAINTS_DAILY_REPLAY = f"""
    WITH stored AS ({COMPLAINTS_DAILY}),
    cycles AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS refreshed_on FROM complaint_feed),
    states AS (
        SELECT * EXCLUDE (raw, resolution_description) FROM cycles JOIN ({_OBSERVATIONS})
            ON NOT delivered OR CAST(_loaded_at AS DATE) <= refreshed_on
        QUALIFY row_number() OVER (
            PARTITION BY refreshed_on, unique_key ORDER BY delivered DESC, {LATEST_DELIVERY_ORDER}
        ) = 1
    ), rebuilt AS MATERIALIZED (
        SELECT {_KEY_EXPRESSIONS}, {_MEASURES}, refreshed_on FROM states GROUP BY 1, 2, 3, refreshed_on
    ), cutoffs AS (
        SELECT refreshed_on, greatest(
            (SELECT coalesce(max(complaint_date), {MIN_TIMESTAMP}) FROM stored),
            (SELECT max(complaint_date) FROM rebuilt
                WHERE rebuilt.refreshed_on < cycles.refreshed_on)
        ) AS cutoff FROM cycles
    )
    SELECT * FROM (
        SELECT *, CAST(NULL AS DATE) AS refreshed_on FROM stored
        UNION ALL
        SELECT rebuilt.* FROM rebuilt JOIN cutoffs USING (refreshed_on)
        WHERE complaint_date >= cutoff
    ) QUALIFY row_number() OVER (PARTITION BY {_KEY_COLUMNS} ORDER BY refreshed_on DESC NULLS LAST) = 1
"""

COMPLAINT_VERSION_HISTORY = f"""
    WITH observed AS MATERIALIZED (
        SELECT unique_key, CAST(created_date AS DATE) AS complaint_date,
            {normalize_borough("borough")} AS borough, complaint_type, closed_date AS closed_at, _loaded_at,
            row_number() OVER (
                PARTITION BY unique_key ORDER BY delivered, _loaded_at, delivery_id
            ) AS n
        FROM ({_OBSERVATIONS})
    )
    SELECT unique_key, CAST(row_number() OVER in_order AS INTEGER) AS version_no, {_KEY_COLUMNS}, closed_at,
        _loaded_at AS valid_from, lead(_loaded_at) OVER in_order AS valid_to
    FROM observed this ANTI JOIN observed prior
        ON this.n = prior.n + 1 AND {same("this", "prior", f"unique_key, closed_at, {_KEY_COLUMNS}")}
    WINDOW in_order AS (PARTITION BY unique_key ORDER BY n)
"""

LATEST_COMPLAINTS_DAILY = f"""
    SELECT *, CAST(row_number() OVER (
        ORDER BY complaint_date DESC NULLS LAST, borough NULLS LAST, complaint_type NULLS LAST
    ) AS INTEGER) AS row_no
    FROM ({COMPLAINTS_DAILY}) QUALIFY row_no <= 10
"""

COMPLAINTS_MONTHLY_TOTALS = f"""
    SELECT CAST(3 - grouping(month_start) - grouping(borough) - grouping(complaint_type) AS INTEGER)
        AS group_level, month_start, borough, complaint_type, {_MEASURES}
    FROM (
        SELECT * REPLACE ({normalize_borough("borough")} AS borough),
            CAST(date_trunc('month', created_date) AS DATE) AS month_start
        FROM landed_complaints
    ) GROUP BY ROLLUP (month_start, borough, complaint_type) HAVING count(*) > 0
"""

COMPLAINT_RESOLUTION = f"""
    SELECT unique_key, CAST(created_date AS DATE) AS complaint_date,
        {_RESOLUTION_MINUTES} AS resolution_minutes,
        CASE WHEN closed_date > due_date THEN 1 ELSE 0 END AS is_overdue
    FROM landed_complaints
"""

OPEN_BACKLOG_DAILY = f"""
    WITH grid AS (
        SELECT CAST(range AS DATE) AS backlog_date, range + INTERVAL 1 DAY AS midnight,
            unnest(['BROOKLYN', 'QUEENS', 'BRONX', 'MANHATTAN', 'STATEN ISLAND', 'Unknown'])
                AS borough
        FROM range({PERIOD_START}, {END}, INTERVAL 1 DAY)
    ), complaints AS (
        SELECT {normalize_borough("borough")} AS label, created_date, closed_date, due_date
        FROM landed_complaints
    )
    SELECT backlog_date, borough, count(*) FILTER (is_open) AS open_count,
        count(*) FILTER (is_open AND due_date < midnight) AS past_due_count
    FROM (
        SELECT *, created_date < midnight AND coalesce(closed_date >= midnight, true) AS is_open
        FROM grid LEFT JOIN complaints ON borough = label
    ) GROUP BY ALL
"""

# Sorted resolution minutes per key, used to bound the estimates of ``approx_complaints_daily``.
RESOLUTION_MINUTES_BY_KEY = f"""
    SELECT {_KEY_EXPRESSIONS}, {_MEASURES},
        list_sort(list({_RESOLUTION_MINUTES}) FILTER ({_RESOLUTION_MINUTES} IS NOT NULL)) AS minutes
    FROM landed_complaints GROUP BY 1, 2, 3
"""
