"""Streaming aggregations that tolerate duplicate and arbitrarily late rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.functions.clock import window_start
from martflow.models.feed_audits import with_event_date
from martflow.models.run_logs import ALERT_WINDOW, alert_times, deduplicate_alerts
from martflow.operators.days import collect_distinct_days
from martflow.operators.reshape import union_with_label
from martflow.session import staged
from martflow.sinks.table import DatePartitionedTable
from martflow.sinks.warehouse import Warehouse
from martflow.sources.source import Source
from martflow.streaming.batches import for_each_batch


@dataclass(frozen=True)
class SummarizedLog:
    """A narrow append-only log and a summary table that is updated incrementally by day.

    Each micro-batch is appended to the log and the affected days are re-aggregated. Duplicate rows
    fall on the same day and are deduplicated there, so replaying a batch is also safe.
    """

    log: DatePartitionedTable
    summary: DatePartitionedTable
    summarize: Callable[[DataFrame], DataFrame]

    def absorb(self, batch: DataFrame) -> None:
        with staged(batch, self.log.spark) as staged_df:
            days = collect_distinct_days(staged_df, self.log.day_column)
            if days:
                self.log.append(staged_df)
                self.summary.replace_days(
                    days, self.summarize(self.log.read(days).distinct())
                )


class AlertDigest:
    """Maintain one alert per job and time window from a stream of task attempts."""

    def __init__(
        self, warehouse: Warehouse, window_size: timedelta = ALERT_WINDOW
    ) -> None:
        self._warehouse = warehouse
        self._width = window_size
        alert_ddl = "attempt_id bigint, alerted_at timestamp_ntz"
        digest_ddl = f"dag_id string, window_start timestamp_ntz, {alert_ddl}, suppressed_count bigint"
        self._tables = SummarizedLog(
            warehouse.table(
                "alert_log", f"dag_id string, {alert_ddl}, day date", "day"
            ),
            warehouse.table("alert_digest", f"{digest_ddl}, day date", "day"),
            lambda alerts: self._dated(deduplicate_alerts(alerts, window_size)),
        )

    def follow(
        self, attempts: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame) -> None:
            self._tables.absorb(self._dated(alert_times(batch)))

        return for_each_batch(
            self._warehouse, "alert_digest", attempts, process_batch, trigger_interval
        )

    def read(self) -> DataFrame:
        return self._tables.summary.read().drop("day")

    def _dated(self, alerts: DataFrame) -> DataFrame:
        return alerts.withColumn(
            "day", window_start(F.col("alerted_at"), self._width).cast("date")
        )


class ArrivalMonitor:
    """Track which event dates each streaming feed has delivered and when they arrived."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        keys_ddl = "feed_table string, event_date date, fetch_date date"
        delivery_ddl = "delivery_id bigint, fetched_at timestamp_ntz"
        metrics_ddl = """
            delivery_count bigint, first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz
        """
        self._tables = SummarizedLog(
            warehouse.table("arrival_log", f"{keys_ddl}, {delivery_ddl}", "fetch_date"),
            warehouse.summary(
                "arrival_tally", f"{keys_ddl}, {metrics_ddl}", "fetch_date", "year"
            ),
            _aggregate_arrivals,
        )

    def follow(
        self, feeds: Mapping[Source, DataFrame], trigger_interval: str | None = None
    ) -> StreamingQuery:
        arrivals_by_feed = {
            source.feed: with_event_date(source, feed) for source, feed in feeds.items()
        }
        fetch_date = F.col("fetched_at").cast("date")
        arrivals = union_with_label("feed_table", arrivals_by_feed).withColumn(
            "fetch_date", fetch_date
        )
        return for_each_batch(
            self._warehouse,
            "arrival_monitor",
            arrivals,
            self._tables.absorb,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return one row per feed and event date.

        Each delivery has exactly one fetch date, so counts are additive across fetch dates.
        """
        max_event_date = F.max("event_date").over(Window.partitionBy("feed_table"))
        return (
            self._tables.summary.read()
            .groupBy("feed_table", "event_date")
            .agg(
                F.sum("delivery_count").alias("delivery_count"),
                F.min("first_fetched_at").alias("first_fetched_at"),
                F.max("last_fetched_at").alias("last_fetched_at"),
            )
            .withColumn(
                "is_frontier",
                F.coalesce(F.col("event_date") == max_event_date, F.lit(False)),
            )
        )


def _aggregate_arrivals(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("feed_table", "event_date", "fetch_date").agg(
        F.count("*").alias("delivery_count"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
