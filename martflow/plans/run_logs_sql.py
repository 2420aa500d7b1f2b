"""DuckDB reference queries for the run log plans."""

_IS_FINAL_FAILURE = """
    task_state = 'failed' AND (try_number IS NULL OR max_tries IS NULL OR try_number > max_tries)
"""
_ALERTS = f"""
    SELECT DISTINCT attempt_id, dag_id, coalesce(ended_at, started_at) AS alerted_at
    FROM task_attempts WHERE {_IS_FINAL_FAILURE}
"""


def _format_iso_timestamp(column: str) -> str:
    return f"replace(strftime({column}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS {column}"


FINAL_FAILURE_ALERTS = f"""
    SELECT *, CAST(to_json(struct_pack(*COLUMNS(* EXCLUDE (attempt_id)))) AS VARCHAR) AS alert_json
    FROM (
        SELECT DISTINCT attempt_id, 'task_failed' AS event, dag_id, task_id, run_id, try_number,
            max_tries, {_format_iso_timestamp("data_interval_start")}, {_format_iso_timestamp("data_interval_end")}, exception_type,
            exception_message, log_url
        FROM task_attempts WHERE {_IS_FINAL_FAILURE}
    )
"""

DEDUP_ALERTS = f"""
    SELECT dag_id, time_bucket(INTERVAL 10 MINUTE, alerted_at) AS window_start,
        first(attempt_id ORDER BY alerted_at, attempt_id) AS attempt_id,
        min(alerted_at) AS alerted_at, count(*) - 1 AS suppressed_count
    FROM ({_ALERTS}) GROUP BY 1, 2
"""

ALERT_COOLDOWN = f"""
    WITH RECURSIVE alerts AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY alerted_at, attempt_id) AS n
        FROM ({_ALERTS})
    ), walk AS (
        SELECT dag_id, n, attempt_id AS sent_id, alerted_at AS sent_at FROM alerts WHERE n = 1
        UNION ALL
        SELECT alerts.dag_id, alerts.n,
            CASE WHEN alerted_at >= sent_at + INTERVAL 10 MINUTE THEN attempt_id ELSE sent_id END,
            CASE WHEN alerted_at >= sent_at + INTERVAL 10 MINUTE THEN alerted_at ELSE sent_at END
        FROM walk JOIN alerts ON alerts.dag_id = walk.dag_id AND alerts.n = walk.n + 1
    )
    SELECT sent_id AS attempt_id, dag_id, sent_at AS alerted_at, count(*) - 1 AS suppressed_count
    FROM walk GROUP BY ALL
"""

TASK_RETRY_SUMMARY = f"""
    WITH attempts AS (
        SELECT *,
            row_number() OVER (one_run ORDER BY started_at DESC, attempt_id DESC) = 1 AS is_last,
            bool_or(task_state = 'failed') OVER one_run AS run_failed
        FROM (SELECT DISTINCT * FROM task_attempts)
        WINDOW one_run AS (PARTITION BY dag_id, task_id, run_id)
    )
    SELECT dag_id, task_id, count(DISTINCT run_id) AS run_count, count(*) AS attempt_count,
        count(*) FILTER (task_state = 'failed') AS failed_attempts,
        count(*) FILTER ({_IS_FINAL_FAILURE}) AS final_failures,
        count(*) FILTER (is_last AND run_failed AND task_state = 'success') AS recovered_runs
    FROM attempts GROUP BY ALL
"""

CLASSIFY_STALLS = """
    SELECT dag_id, run_id, source_name, CASE
        WHEN bool_or(
            error_type IS NULL AND max_freshness > data_interval_start
            AND (new_rows IS NULL OR new_rows >= 1)
        ) THEN 'fresh'
        WHEN count(error_type) > 0 THEN 'failed'
        WHEN max(polled_at) < min(polled_at) + INTERVAL 6 HOUR THEN 'waiting'
        WHEN bool_or(soft_fail) THEN 'skipped'
        ELSE 'failed'
    END AS outcome, count(DISTINCT poll_id) AS poll_count, min(polled_at) AS first_polled_at,
        max(polled_at) AS last_polled_at
    FROM sensor_polls LEFT JOIN source_configs USING (source_name) GROUP BY 1, 2, 3
"""
