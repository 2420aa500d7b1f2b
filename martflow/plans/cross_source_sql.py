"""DuckDB reference queries for the cross-source mart plans."""

from martflow.plans import ingest_sql
from martflow.plans.common_sql import (
    MIN_TIMESTAMP,
    PERIOD_START,
    WATERMARK_COLUMNS,
    applied,
    day,
    field,
    integer,
    normalize_borough,
)
from martflow.plans.staging_sql import STAGE_CRASHES


def _source_records(complaints: str, crashes: str, noise: str) -> str:
    return f"""
        SELECT 'complaints' AS source_name, unique_key AS record_key,
            CAST(created_date AS DATE) AS activity_date,
            {normalize_borough("borough")} AS borough, _loaded_at,
            CAST(NULL AS INTEGER) AS injured, CAST(NULL AS INTEGER) AS killed
        FROM {complaints}
        UNION ALL
        SELECT 'crashes', collision_id, {day("crash_date")},
            {normalize_borough(field("borough"))}, _loaded_at,
            {integer(field("number_of_persons_injured"))},
            {integer(field("number_of_persons_killed"))}
        FROM {crashes}
        UNION ALL
        SELECT 'noise', unique_key, {day("created_date")}, {normalize_borough(field("borough"))}, _loaded_at,
            NULL, NULL
        FROM {noise}
    """


def latest_day(records: str, source: str) -> str:
    return f"(SELECT max(r.activity_date) FROM {records} r WHERE r.source_name = '{source}')"


def _within_frontier(records: str, source: str) -> str:
    frontier_source = "complaints" if source == "noise" else source
    return f"coalesce(activity_date <= {latest_day(records, frontier_source)}, false)"


def _casualty_total(measure: str) -> str:
    return f"""
        CASE WHEN crashes_covered AND count({measure}) = count(*) FILTER (source_name = 'crashes')
            THEN CAST(coalesce(sum({measure}), 0) AS BIGINT) END
    """


def _mart_from_records(records: str, coverage_predicate=_within_frontier) -> str:
    def count_if_covered(source: str, coverage_col: str) -> str:
        return f"CASE WHEN {coverage_col} THEN count(*) FILTER (source_name = '{source}') END"

    return f"""
        SELECT activity_date, borough, {count_if_covered("complaints", "c311_covered")} AS complaint_count,
            c311_covered, {count_if_covered("crashes", "crashes_covered")} AS crash_count,
            {_casualty_total("injured")} AS persons_injured, {_casualty_total("killed")} AS persons_killed,
            crashes_covered, {count_if_covered("noise", "noise_covered")} AS noise_count, noise_covered,
            complaint_count / nullif(crash_count, 0) AS complaints_per_crash,
            complaint_count / nullif(persons_injured, 0) AS complaints_per_person_injured,
            max(_loaded_at) FILTER (source_name = 'complaints') AS _c311_loaded_at_hwm,
            max(_loaded_at) FILTER (source_name = 'crashes') AS _crashes_loaded_at_hwm,
            max(_loaded_at) FILTER (source_name = 'noise') AS _noise_loaded_at_hwm
        FROM (
            SELECT *, {coverage_predicate(records, "complaints")} AS c311_covered,
                {coverage_predicate(records, "crashes")} AS crashes_covered,
                {coverage_predicate(records, "noise")} AS noise_covered
            FROM {records} WHERE activity_date IS NOT NULL
        ) GROUP BY activity_date, borough, c311_covered, crashes_covered, noise_covered
    """


def cross_source_mart(complaints: str, crashes: str, noise: str) -> str:
    records = _source_records(complaints, crashes, noise)
    return f"WITH records AS MATERIALIZED ({records}) {_mart_from_records('records')}"


_LANDED_TABLES = ("landed_complaints", "landed_crashes", "landed_noise")

# CTEs for the landed records, the stored mart and the mart without its watermark columns.
WITH_MART = f"""
    WITH old_records AS MATERIALIZED ({_source_records(*_LANDED_TABLES)}),
    stored AS MATERIALIZED ({_mart_from_records("old_records")}),
    mart AS (SELECT * EXCLUDE ({WATERMARK_COLUMNS}) FROM stored)
"""


def _loaded_since_watermark(watermark_col: str) -> str:
    stored_watermark = (
        f"(SELECT coalesce(max({watermark_col}), {MIN_TIMESTAMP}) FROM stored)"
    )
    return f"coalesce(f.{watermark_col} >= {stored_watermark}, false)"


# Adds CTEs for the records after upserting the feeds, a full rebuild and a watermark-based refresh.
WITH_LOAD = f"""
    {WITH_MART},
    new_records AS MATERIALIZED ({_source_records(*map(applied, _LANDED_TABLES))}),
    rebuilt AS MATERIALIZED ({_mart_from_records("new_records")}),
    key_plan AS (
        SELECT * FROM (
            SELECT activity_date, borough,
                {_loaded_since_watermark("_c311_loaded_at_hwm")} AS complaints_changed,
                {_loaded_since_watermark("_crashes_loaded_at_hwm")} AS crashes_changed,
                {_loaded_since_watermark("_noise_loaded_at_hwm")} AS noise_changed,
                coalesce(
                    f.c311_covered > s.c311_covered OR f.crashes_covered > s.crashes_covered, false
                ) AS coverage_advanced
            FROM rebuilt f LEFT JOIN stored s USING (activity_date, borough)
        ) WHERE complaints_changed OR crashes_changed OR noise_changed OR coverage_advanced
    ), refreshed AS (
        SELECT * FROM stored ANTI JOIN key_plan USING (activity_date, borough)
        UNION ALL SELECT * FROM rebuilt SEMI JOIN key_plan USING (activity_date, borough)
    ), moved AS (
        SELECT source_name, record_key, o.activity_date AS old_date, o.borough AS old_borough,
            n.activity_date AS new_date, n.borough AS new_borough
        FROM old_records o JOIN new_records n USING (source_name, record_key)
        WHERE old_date IS DISTINCT FROM new_date OR old_borough <> new_borough
    )
"""

CROSS_SOURCE_DAILY = f"{WITH_MART} SELECT * FROM stored"

CROSS_SOURCE_DAILY_INCREMENTAL = f"{WITH_LOAD} SELECT * FROM refreshed"

REFRESH_KEY_PLAN = f"{WITH_LOAD} SELECT * FROM key_plan"

MOVED_RECORDS = f"{WITH_LOAD} SELECT * FROM moved"

REPAIR_MOVED_KEYS = f"""
    {WITH_LOAD}
    SELECT * EXCLUDE ({WATERMARK_COLUMNS}),
        (
            SELECT count(*) FROM moved WHERE old_date = activity_date AND old_borough = borough
        ) AS moved_out
    FROM rebuilt
"""

_INGEST_QUERIES = (
    ingest_sql.COMPLAINT_INGEST,
    ingest_sql.CRASH_INGEST,
    ingest_sql.NOISE_INGEST,
)

FEEDS_TO_CROSS_SOURCE_DAILY = f"""
    WITH records AS MATERIALIZED ({_source_records(*[f"({query})" for query in _INGEST_QUERIES])})
    SELECT * EXCLUDE ({WATERMARK_COLUMNS}) FROM ({_mart_from_records("records")})
"""


def _in_manifest(_: str, source: str) -> str:
    return f"activity_date IN (SELECT opening FROM loaded_days l WHERE l.source_name = '{source}')"


# A day is fully loaded if its start and every interval end on that day fall within a loaded interval.
MANIFEST_COVERAGE = f"""
    {WITH_MART}, probes AS (
        SELECT DISTINCT source_name, activity_date AS opening, CASE
            WHEN CAST(interval_end AS DATE) = activity_date THEN interval_end ELSE activity_date
        END AS moment
        FROM (SELECT DISTINCT activity_date FROM stored), load_manifest
        UNION SELECT source_name, activity_date, activity_date FROM stored, load_manifest
    ), loaded_days AS (
        SELECT source_name, opening FROM probes p GROUP BY ALL HAVING bool_and(EXISTS (
            SELECT 1 FROM load_manifest m
            WHERE m.source_name = p.source_name
                AND interval_start <= moment AND moment < interval_end
        ))
    )
    SELECT * EXCLUDE ({WATERMARK_COLUMNS}) FROM ({_mart_from_records("old_records", _in_manifest)})
"""

SOURCE_DAILY_ROLLUP = f"""
    SELECT source_name, activity_date, borough, count(*) AS record_count,
        max(_loaded_at) AS last_loaded_at
    FROM ({_source_records(*_LANDED_TABLES)}) GROUP BY ALL
"""

PUBLICATION_FRONTIERS = f"""
    {WITH_MART}, ends AS (
        SELECT source_name, max(activity_date) AS latest_day,
            coalesce(max(_loaded_at) FILTER (activity_date IS NOT NULL), {MIN_TIMESTAMP}) AS watermark,
            {latest_day("old_records", "complaints")} AS leader
        FROM (SELECT unnest(['complaints', 'crashes', 'noise']) AS source_name)
        LEFT JOIN old_records USING (source_name) GROUP BY source_name
    )
    SELECT source_name, latest_day,
        CASE WHEN source_name = 'noise' THEN leader ELSE latest_day END AS frontier,
        CAST(leader - frontier AS INTEGER) AS lag_days, watermark
    FROM ends
"""

CRASH_SEVERITY_DAILY = f"""
    SELECT crash_date, borough, measure, count(*) AS crash_count,
        count(*) - count(reported) AS unreported_count,
        count(*) FILTER (reported = 0) AS zero_count,
        CASE WHEN count(reported) = count(*) THEN CAST(sum(reported) AS BIGINT) END AS persons
    FROM (
        SELECT crash_date, borough, unnest(['persons_injured', 'persons_killed']) AS measure,
            unnest([persons_injured, persons_killed]) AS reported
        FROM ({STAGE_CRASHES}) WHERE crash_date IS NOT NULL
    ) GROUP BY crash_date, borough, measure
"""

LATEST_CROSS_SOURCE_DAILY = f"""
    {WITH_MART}
    SELECT *, CAST(row_number() OVER (ORDER BY activity_date DESC, borough) AS INTEGER) AS row_no
    FROM mart WHERE borough <> 'Unknown' QUALIFY row_no <= 20
"""

BOROUGH_SERIES = f"""
    {WITH_MART}
    SELECT * FROM mart
    WHERE borough = 'BROOKLYN' AND activity_date BETWEEN {PERIOD_START} AND DATE '2026-07-10'
"""

INJURY_RATIO_NULL_REASON = f"""
    {WITH_MART}
    SELECT activity_date, borough, complaints_per_person_injured, CASE
        WHEN NOT crashes_covered THEN 'crashes_uncovered'
        WHEN crash_count = 0 THEN 'no_crashes'
        WHEN persons_injured = 0 THEN 'no_injuries'
        WHEN persons_injured IS NULL THEN 'severity_unreported'
        WHEN NOT c311_covered THEN 'complaints_uncovered'
    END AS null_reason FROM mart
"""

COVERAGE_REGIONS = f"""
    {WITH_MART}, states AS (
        SELECT activity_date, borough, CASE
            WHEN c311_covered AND crashes_covered THEN 'overlap'
            WHEN c311_covered THEN 'complaints_only'
            WHEN crashes_covered THEN 'crashes_only'
            ELSE 'neither'
        END AS coverage_state FROM mart
    ), openings AS (
        SELECT DISTINCT activity_date AS first_date FROM states this ANTI JOIN states prior
            ON prior.activity_date + 1 = this.activity_date
            AND prior.coverage_state = this.coverage_state
    )
    SELECT first_date, max(activity_date) AS last_date, coverage_state,
        count(DISTINCT activity_date) AS day_count,
        count(DISTINCT nullif(borough, 'Unknown')) AS borough_count,
        coverage_state = 'overlap' AND day_count >= 30 AND borough_count = 5
            OR coverage_state = 'complaints_only' AND day_count >= 7 AS meets_target
    FROM states ASOF JOIN openings ON activity_date >= first_date
    GROUP BY first_date, coverage_state
"""

COMPLAINT_CRASH_CORRELATION = f"""
    {WITH_MART}
    SELECT borough, count(*) AS day_count, CAST(sum(complaint_count) AS BIGINT) AS complaint_total,
        CAST(sum(crash_count) AS BIGINT) AS crash_total,
        complaint_total / nullif(crash_total, 0) AS complaints_per_crash,
        CASE WHEN count(DISTINCT complaint_count) > 1 AND count(DISTINCT crash_count) > 1
            THEN round(corr(complaint_count, crash_count), 6) END AS correlation
    FROM mart WHERE activity_date >= {PERIOD_START} AND c311_covered AND crashes_covered GROUP BY borough
"""

COMPLAINTS_PER_TRIP_DAILY = """
    WITH days AS (
        SELECT activity_date, count(*) FILTER (NOT is_trip) AS complaints,
            count(*) FILTER (is_trip) AS trips,
            coalesce(activity_date <= (SELECT max(created_date) FROM landed_complaints), false)
                AS c311_covered,
            coalesce(activity_date <= (SELECT max(freshness_at) FROM landed_trips), false)
                AS trips_covered
        FROM (
            SELECT CAST(created_date AS DATE) AS activity_date, false AS is_trip
            FROM landed_complaints
            UNION ALL SELECT CAST(freshness_at AS DATE), true FROM landed_trips
        ) WHERE activity_date IS NOT NULL GROUP BY activity_date
    )
    SELECT activity_date,
        CASE WHEN c311_covered THEN complaints END AS complaint_count, c311_covered,
        CASE WHEN trips_covered THEN trips END AS trip_count, trips_covered,
        complaint_count / nullif(trip_count, 0) AS complaints_per_trip
    FROM days
"""
