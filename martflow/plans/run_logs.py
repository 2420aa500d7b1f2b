"""Plans that analyze the task attempt and freshness sensor logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from martflow.models import run_logs
from martflow.models.run_logs import ALERT_WINDOW
from martflow.plans.inputs import PlanInputs
from martflow.session import checkpointed, create_workspace


def final_failure_alerts(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Return one alert per non-retried failure and write them to a new directory as JSON Lines."""
    attempts = PlanInputs(spark, data_dir).table("task_attempts")
    alerts = checkpointed(run_logs.final_failure_alerts(attempts))
    alerts.select("alert_json").write.text(
        outbox or (create_workspace(spark) / "alerts").path
    )
    return alerts


def dedup_alerts(
    spark: SparkSession, data_dir: str, window_size: timedelta = ALERT_WINDOW
) -> DataFrame:
    """Deduplicate alerts to one per job and tumbling window, counting those suppressed."""
    alerts = run_logs.alert_times(PlanInputs(spark, data_dir).table("task_attempts"))
    return run_logs.deduplicate_alerts(alerts, window_size)


def alert_cooldown(
    spark: SparkSession, data_dir: str, cooldown: timedelta = ALERT_WINDOW
) -> DataFrame:
    """Throttle each job's alerts with a cooldown after each one sent, counting those suppressed."""
    alerts = run_logs.alert_times(PlanInputs(spark, data_dir).table("task_attempts"))
    return run_logs.apply_alert_cooldown(alerts, cooldown)


def task_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successful retries and final failures per job and task."""
    return run_logs.summarize_retries(
        PlanInputs(spark, data_dir).table("task_attempts")
    )


def classify_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the source of each freshness sensor run as fresh, lagging or broken."""
    inputs = PlanInputs(spark, data_dir)
    return run_logs.classify_stalls(
        inputs.table("sensor_polls"), inputs.table("source_configs")
    )
