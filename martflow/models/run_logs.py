"""Alerts and summaries derived from the job scheduler's logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import format_iso_utc
from martflow.operators.freshness import is_fresh
from martflow.operators.throttle import apply_cooldown, first_per_window

ALERT_WINDOW = timedelta(minutes=10)
GATE_TIMEOUT = timedelta(hours=6)

# JSON leaves these characters unescaped, but some readers treat them as line breaks.
_LINE_SEPARATORS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def is_final_failure() -> Column:
    """Match failed attempts that will not be retried. A null retry counter counts as final."""
    will_retry = F.coalesce(F.col("try_number") <= F.col("max_tries"), F.lit(False))
    return (F.col("task_state") == "failed") & ~will_retry


def final_failure_alerts(attempts: DataFrame) -> DataFrame:
    """Build one alert per final failure, as columns and as single-line JSON in ``alert_json``."""
    alerts = (
        attempts.where(is_final_failure())
        .dropDuplicates(["attempt_id"])
        .select(
            "attempt_id",
            F.lit("task_failed").alias("event"),
            "dag_id",
            "task_id",
            "run_id",
            "try_number",
            "max_tries",
            format_iso_utc(F.col("data_interval_start")).alias("data_interval_start"),
            format_iso_utc(F.col("data_interval_end")).alias("data_interval_end"),
            "exception_type",
            "exception_message",
            "log_url",
        )
    )
    json_line = F.to_json(
        F.struct(*alerts.drop("attempt_id").columns), {"ignoreNullFields": "false"}
    )
    for separator in _LINE_SEPARATORS:
        json_line = F.replace(
            json_line, F.lit(separator), F.lit(f"\\u{ord(separator):04x}")
        )
    return alerts.withColumn("alert_json", json_line)


def alert_times(attempts: DataFrame) -> DataFrame:
    """Return each distinct final failure with its end time, falling back to its start time."""
    alerted_at = F.coalesce("ended_at", "started_at").alias("alerted_at")
    return (
        attempts.where(is_final_failure())
        .select("attempt_id", "dag_id", alerted_at)
        .distinct()
    )


def deduplicate_alerts(
    alerts: DataFrame, window_size: timedelta = ALERT_WINDOW
) -> DataFrame:
    """Keep the first alert per job and tumbling window, with a count of the alerts it covers."""
    return first_per_window(alerts, "dag_id", "alerted_at", "attempt_id", window_size)


def apply_alert_cooldown(
    alerts: DataFrame, cooldown: timedelta = ALERT_WINDOW
) -> DataFrame:
    """Return the alerts to send, suppressing a job's alerts for ``cooldown`` after each send."""
    return apply_cooldown(alerts, "dag_id", "alerted_at", "attempt_id", cooldown)


def summarize_retries(attempts: DataFrame) -> DataFrame:
    """Count runs, attempts, failures and runs recovered by a retry, per job and task."""
    state = F.col("task_state")
    outcomes = attempts.select(
        "dag_id",
        "task_id",
        "run_id",
        "attempt_id",
        "started_at",
        (state == "failed").alias("failed"),
        (state == "success").alias("succeeded"),
        is_final_failure().alias("final"),
    ).distinct()
    runs = outcomes.groupBy("dag_id", "task_id", "run_id").agg(
        F.count("*").alias("attempt_count"),
        F.count_if("failed").alias("failed_attempts"),
        F.count_if("final").alias("final_failures"),
        F.max_by("succeeded", F.struct("started_at", "attempt_id")).alias("ended_well"),
    )
    return runs.groupBy("dag_id", "task_id").agg(
        F.count("*").alias("run_count"),
        *[
            F.sum(c).alias(c)
            for c in ("attempt_count", "failed_attempts", "final_failures")
        ],
        F.count_if((F.col("failed_attempts") > 0) & F.col("ended_well")).alias(
            "recovered_runs"
        ),
    )


def classify_stalls(
    polls: DataFrame, configs: DataFrame, timeout: timedelta = GATE_TIMEOUT
) -> DataFrame:
    """Classify the outcome of each freshness gate run.

    ``soft_fail`` turns a timeout into a skip, but does not apply to errors.
    """
    poll_succeeded = F.col("error_type").isNull()
    has_rows = F.coalesce("new_rows", F.lit(1)) >= 1
    fresh = poll_succeeded & is_fresh(
        F.col("max_freshness"), F.col("data_interval_start"), has_rows
    )
    keys = ["dag_id", "run_id", "source_name"]
    runs = polls.groupBy(*keys).agg(
        F.bool_or(fresh).alias("fresh"),
        F.bool_and(poll_succeeded).alias("answered"),
        F.count_distinct("poll_id").alias("poll_count"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )
    outcome = (
        F.when(F.col("fresh"), "fresh")
        .when(~F.col("answered"), "failed")
        .when(
            F.col("last_polled_at") < F.col("first_polled_at") + F.lit(timeout),
            "waiting",
        )
        .when(F.col("soft_fail"), "skipped")
        .otherwise("failed")
    )
    return runs.join(
        configs.select("source_name", "soft_fail"), "source_name", "left"
    ).select(
        *keys,
        outcome.alias("outcome"),
        "poll_count",
        "first_polled_at",
        "last_polled_at",
    )
