"""DuckDB batch reference queries for the final state of the streaming plans."""

from martflow.plans.common_sql import (
    DELIVERIES,
    MIN_TIMESTAMP,
    WATERMARK_COLUMNS,
    applied,
    same,
    union_all,
    latest_deliveries,
)
from martflow.plans.cross_source_sql import WITH_LOAD, cross_source_mart
from martflow.plans.daily_sql import daily_mart
from martflow.plans.feeds_sql import FEED_ROWS
from martflow.plans.run_logs_sql import DEDUP_ALERTS

STREAM_COMPLAINT_UPSERT = f"SELECT * FROM {applied('landed_complaints')}"

STREAM_ENVELOPE_UPSERT = union_all(*[f"""
        SELECT '{name}' AS source_name, {DELIVERIES[f"landed_{name}"][0]} AS record_key,
            freshness_at, raw, _loaded_at
        FROM {applied(f"landed_{name}")}
        """ for name in ("noise", "crashes", "trips")])

STREAM_COMPLAINTS_DAILY = daily_mart(f"({latest_deliveries('landed_complaints')})")

STREAM_REFRESH_MARTS = (
    f"{WITH_LOAD} SELECT * EXCLUDE ({WATERMARK_COLUMNS}) FROM rebuilt"
)

_LOAD_ORDER = ("crashes", "noise", "complaints")


def _refresh_step_ctes(step: int) -> str:
    """Build CTEs for both marts after ``step`` loads, incrementally from the previous step."""
    complaints, crashes, noise = (
        applied(f"landed_{name}") if name in _LOAD_ORDER[:step] else f"landed_{name}"
        for name in ("complaints", "crashes", "noise")
    )
    daily_sql = daily_mart(complaints)
    cross_source_sql = cross_source_mart(complaints, crashes, noise)
    if step:
        previous_daily = f"daily_{step - 1}"
        previous_cross_source = f"joined_{step - 1}"
        daily_sql = f"""
            WITH recent AS (
                SELECT * FROM ({daily_sql}) WHERE complaint_date >= (
                    SELECT coalesce(max(complaint_date), {MIN_TIMESTAMP}) FROM {previous_daily}
                )
            )
            SELECT * FROM recent UNION ALL SELECT * FROM {previous_daily} ANTI JOIN recent
                ON {same(previous_daily, "recent", "complaint_date, borough, complaint_type")}
        """
        watermark_filter = " OR ".join(
            f"f.{column} >= (SELECT coalesce(max({column}), {MIN_TIMESTAMP}) FROM {previous_cross_source})"
            for column in WATERMARK_COLUMNS.split(", ")
        )
        cross_source_sql = f"""
            WITH chosen AS MATERIALIZED (
                SELECT f.* FROM ({cross_source_sql}) f LEFT JOIN {previous_cross_source} s USING (activity_date, borough)
                WHERE {watermark_filter}
                    OR f.c311_covered > s.c311_covered OR f.crashes_covered > s.crashes_covered
            )
            SELECT * FROM chosen
            UNION ALL SELECT * FROM {previous_cross_source} ANTI JOIN chosen USING (activity_date, borough)
        """
    return f"daily_{step} AS MATERIALIZED ({daily_sql}), joined_{step} AS MATERIALIZED ({cross_source_sql})"


def _mart_rows_after_step(step: int, source_name: str) -> str:
    return f"""
        SELECT '{source_name}' AS signal_source, 'complaints_daily' AS mart,
            * RENAME (complaint_date AS mart_date)
        FROM daily_{step}
        UNION ALL BY NAME
        SELECT '{source_name}' AS signal_source, 'cross_source_daily' AS mart,
            * EXCLUDE ({WATERMARK_COLUMNS}) RENAME (activity_date AS mart_date)
        FROM joined_{step}
    """


# The non-negative check is the only one that a cross-source mart built this way can fail.
SIGNAL_DRIVEN_REFRESH = f"""
    WITH {", ".join(map(_refresh_step_ctes, range(len(_LOAD_ORDER) + 1)))}
    SELECT *, bool_and(row_passed) OVER (PARTITION BY signal_source, mart) AS mart_ready FROM (
        SELECT *,
            mart_date IS NOT NULL AND least(0, persons_injured, persons_killed) = 0 AS row_passed
        FROM ({union_all(*[_mart_rows_after_step(step, source_name) for step, source_name in enumerate(_LOAD_ORDER, 1)])})
    )
"""

STREAM_DEDUP_ALERTS = DEDUP_ALERTS

STREAM_ARRIVAL_MONITOR = f"""
    SELECT feed_table, event_date, count(DISTINCT delivery_id) AS delivery_count,
        min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
        coalesce(event_date = max(event_date) OVER (PARTITION BY feed_table), false) AS is_frontier
    FROM ({FEED_ROWS}) GROUP BY feed_table, event_date
"""
