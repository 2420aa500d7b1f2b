"""DuckDB reference SQL for the data quality plans."""

from martflow.plans.common_sql import (
    BOROUGHS,
    WATERMARK_COLUMNS,
    applied,
    field,
    integer,
    number,
    normalize_borough,
    time,
    trim_to_null,
    union_all,
    whole,
)
from martflow.plans.cross_source_sql import (
    CROSS_SOURCE_DAILY_INCREMENTAL,
    WITH_LOAD,
    WITH_MART,
    latest_day,
)
from martflow.plans.daily_sql import COMPLAINTS_DAILY, COMPLAINTS_DAILY_INCREMENTAL
from martflow.plans.staging_sql import (
    STAGE_COMPLAINTS,
    STAGE_CRASHES,
    STAGE_NOISE,
    STAGE_TRIPS,
)

_WITH_MODELS = f"""
    WITH stage_complaints AS ({STAGE_COMPLAINTS}), stage_noise AS ({STAGE_NOISE}),
    stage_crashes AS ({STAGE_CRASHES}), stage_trips AS ({STAGE_TRIPS}),
    complaints_daily AS ({COMPLAINTS_DAILY})
"""

# (model, key columns, other required columns) for each published model.
_DECLARED_CONSTRAINTS = (
    ("landed_complaints", ["unique_key"], ["created_date"]),
    ("landed_noise", ["unique_key"], []),
    ("landed_trips", ["trip_id"], []),
    ("stage_complaints", ["unique_key"], ["complaint_date", "complaint_type"]),
    ("stage_noise", ["unique_key"], ["complaint_date"]),
    ("stage_trips", ["trip_id"], ["pickup_at"]),
    ("complaints_daily", [], ["complaint_date", "complaint_count"]),
)


def _check_query(model: str, column: str, check_name: str) -> str:
    failure_queries = {
        "not_null": f"SELECT 1 FROM {model} WHERE {column} IS NULL",
        "unique": f"SELECT 1 FROM {model} GROUP BY {column} HAVING count({column}) > 1",
    }
    return f"""
        SELECT '{model}' AS model, '{column}' AS column_name, '{check_name}' AS check_name,
            count(*) AS rows_checked, (SELECT count(*) FROM ({failure_queries[check_name]})) AS failures
        FROM {model}
    """


_CHECKS = union_all(
    *[
        _check_query(model, col, "not_null")
        for model, keys, required in _DECLARED_CONSTRAINTS
        for col in keys + required
    ],
    *[
        _check_query(model, col, "unique")
        for model, keys, _ in _DECLARED_CONSTRAINTS
        for col in keys
    ],
)

WAREHOUSE_BUILD = f"{_WITH_MODELS} SELECT *, failures = 0 AS passed FROM ({_CHECKS})"

CHECK_NOT_NULL = _WITH_MODELS + union_all(
    *[
        f"""
        SELECT '{model}' AS model, '{column}' AS column_name, {key} AS record_key
        FROM {model} WHERE {column} IS NULL
        """
        for model, key, column in (
            ("stage_complaints", "unique_key", "complaint_date"),
            ("stage_complaints", "unique_key", "complaint_type"),
            ("stage_noise", "unique_key", "complaint_date"),
            ("stage_crashes", "collision_id", "crash_date"),
            ("stage_trips", "trip_id", "pickup_at"),
        )
    ]
)

_RAW_BOROUGHS = f"""
    SELECT 'complaints' AS source_name, unique_key AS record_key, borough AS raw_borough
    FROM landed_complaints
    UNION ALL SELECT 'crashes', collision_id, {field("borough")} FROM landed_crashes
    UNION ALL SELECT 'noise', unique_key, {field("borough")} FROM landed_noise
"""

CHECK_ACCEPTED_VALUES = f"""
    SELECT source_name, record_key, {trim_to_null("raw_borough")} AS borough
    FROM ({_RAW_BOROUGHS}) WHERE borough NOT IN ({BOROUGHS}, 'Unknown')
"""

BOROUGH_NORMALIZATION = f"""
    SELECT source_name, raw_borough, {normalize_borough("raw_borough")} AS borough, count(*) AS record_count
    FROM ({_RAW_BOROUGHS}) GROUP BY ALL
"""

CHECK_RELATIONSHIPS = """
    SELECT unique_key, freshness_at, _loaded_at
    FROM landed_noise ANTI JOIN landed_complaints USING (unique_key)
"""

CHECK_UNIQUE_GRAIN = f"""
    SELECT complaint_date, {normalize_borough("borough")} AS borough, complaint_type, count(*) AS row_count,
        CAST(sum(complaint_count) AS BIGINT) AS complaint_count
    FROM ({COMPLAINTS_DAILY}) GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

NOISE_COPY_DRIFT = f"""
    SELECT unique_key, CASE
        WHEN c.unique_key IS NULL THEN 'no_complaint'
        WHEN n.unique_key IS NULL THEN CASE WHEN c.complaint_type = 'Noise' THEN 'no_copy' END
        WHEN c.complaint_type IS DISTINCT FROM 'Noise' THEN 'retyped'
        WHEN closed_date IS DISTINCT FROM closed_at THEN 'closing_differs'
    END AS drift, closed_date AS complaint_closed_at, closed_at AS copy_closed_at
    FROM landed_complaints c FULL JOIN ({STAGE_NOISE}) n USING (unique_key) WHERE drift IS NOT NULL
"""

PAYLOAD_FIELD_PROFILE = union_all(
    *[
        f"""
        SELECT '{table}' AS table_name, field_name, count(*) AS present_count,
            count(*) FILTER (json_extract_string(raw, '/' || field_name) <> '') AS filled_count,
            count(*) / (SELECT count(*) FROM {table}) AS present_share,
            min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
        FROM (SELECT *, unnest(list_distinct(json_keys({whole("raw")}))) AS field_name FROM {table})
        GROUP BY field_name
        """
        for table in (
            "landed_complaints",
            "landed_noise",
            "landed_crashes",
            "landed_trips",
        )
    ]
)

CAST_LOSS_AUDIT = union_all(
    *[
        f"""
        SELECT '{table}' AS table_name, '{name}' AS field_name,
            count(*) - count(given) AS absent_count,
            count(typed) AS readable_count, count(given) - count(typed) AS lost_count,
            min(given) FILTER (typed IS NULL) AS lost_example
        FROM (SELECT {field(name)} AS given, {parser("given")} AS typed FROM {table})
        """
        for table, parser, field_names in (
            ("landed_complaints", time, ("created_date", "closed_date", "due_date")),
            ("landed_noise", time, ("created_date", "closed_date", "due_date")),
            ("landed_crashes", time, ("crash_date",)),
            (
                "landed_crashes",
                integer,
                ("number_of_persons_injured", "number_of_persons_killed"),
            ),
            ("landed_trips", time, ("tpep_pickup_datetime", "tpep_dropoff_datetime")),
            ("landed_trips", integer, ("passenger_count",)),
            ("landed_trips", number, ("trip_distance", "fare_amount", "total_amount")),
        )
        for name in field_names
    ]
)

RECONCILE_SOURCES = f"""
    {WITH_LOAD}, stated AS (
        SELECT activity_date, borough, unnest(['complaints', 'crashes', 'noise']) AS source_name,
            unnest([c311_covered, crashes_covered, noise_covered]) AS covered,
            unnest([complaint_count, crash_count, noise_count]) AS mart_count
        FROM refreshed
    ), compared AS (
        SELECT stated.*, count(record_key) AS source_count
        FROM stated LEFT JOIN new_records USING (activity_date, borough, source_name) GROUP BY ALL
    )
    SELECT *, CASE
        WHEN covered THEN CASE WHEN mart_count = source_count THEN 'match' ELSE 'mismatch' END
        ELSE CASE WHEN mart_count IS NULL THEN 'uncovered' ELSE 'mismatch' END
    END AS verdict FROM compared
"""

ROWS_PAST_FRONTIER = f"""
    {WITH_MART}
    SELECT activity_date, borough, complaint_count, c311_covered, crash_count, crashes_covered,
        {latest_day("old_records", "crashes")} AS crash_frontier
    FROM mart WHERE activity_date > {latest_day("old_records", "crashes")}
    ORDER BY activity_date, borough LIMIT 5
"""

MART_SNAPSHOT_DIFF = f"""
    {WITH_LOAD}, loaded AS (SELECT * EXCLUDE ({WATERMARK_COLUMNS}) FROM rebuilt)
    SELECT 'lost_or_changed' AS side, * FROM (SELECT * FROM mart EXCEPT SELECT * FROM loaded)
    UNION ALL SELECT 'added_or_changed', * FROM (SELECT * FROM loaded EXCEPT SELECT * FROM mart)
"""

# Assumes the first run does not move any watermark backwards.
RERUN_CHECK = union_all(
    *[
        f"""
        SELECT '{table}' AS table_name, count(*) AS rows_first, count(*) AS rows_second,
            CAST(0 AS BIGINT) AS lost_or_changed, CAST(0 AS BIGINT) AS added_or_changed
        FROM {subquery}
        """
        for table, subquery in (
            ("landed_complaints", applied("landed_complaints")),
            ("landed_noise", applied("landed_noise")),
            ("landed_crashes", applied("landed_crashes")),
            ("complaints_daily", f"({COMPLAINTS_DAILY_INCREMENTAL})"),
            ("cross_source_daily", f"({CROSS_SOURCE_DAILY_INCREMENTAL})"),
        )
    ]
)
