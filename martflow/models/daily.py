"""The daily complaint mart and related resolution-time views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.clock import date_literal, minute_boundaries_between
from martflow.models.staging import normalize_borough
from martflow.operators.coverage import safe_divide
from martflow.operators.percentiles import percentiles_from_histogram
from martflow.operators.reshape import union_by_name
from martflow.sources.city import BOROUGH_LABELS

KEYS = ("complaint_date", "borough", "complaint_type")
SCHEMA = """
    complaint_date date, borough string, complaint_type string, complaint_count bigint,
    closed_count bigint, median_resolution_minutes double, p95_resolution_minutes double,
    pct_overdue double
"""
PERCENTILES = {"median_resolution_minutes": 0.5, "p95_resolution_minutes": 0.95}

# The staged columns that the mart is computed from.
INPUT_COLUMNS = (*KEYS, "created_at", "closed_at", "due_at")

_COUNT_COLUMNS = ("complaint_count", "closed_count", "overdue_count")


def resolution_minutes() -> Column:
    """Count the minute boundaries crossed between creation and closing.

    The result is null for open complaints and negative if closing precedes creation.
    """
    return minute_boundaries_between(F.col("created_at"), F.col("closed_at"))


def is_closed_late() -> Column:
    """Return true if closed strictly after a non-null due time. Open complaints are never late."""
    return F.coalesce(F.col("closed_at") > F.col("due_at"), F.lit(False))


def complaint_resolution(staged: DataFrame) -> DataFrame:
    """Return the resolution time and overdue flag of each complaint."""
    return staged.select(
        "unique_key",
        "complaint_date",
        resolution_minutes().alias("resolution_minutes"),
        is_closed_late().cast("int").alias("is_overdue"),
    )


def daily_counts(staged: DataFrame, keys: Sequence[str | Column] = KEYS) -> DataFrame:
    """Count total, closed and overdue complaints per key. Closed means ``closed_at`` is not null."""
    return staged.groupBy(*keys).agg(*_count_aggregates())


def complaints_daily(staged: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Compute counts, exact median and p95 resolution time, and the share closed late per key."""
    return compute_measures(resolution_histogram(staged, keys), keys)


def resolution_histogram(staged: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Count complaints per key and resolution time. Unlike percentiles, histograms are additive."""
    return daily_counts(staged, [*keys, resolution_minutes().alias("minutes")])


def compute_measures(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mart's measures from a resolution histogram."""
    summary = percentiles_from_histogram(
        histogram, keys, "minutes", "complaint_count", PERCENTILES, _COUNT_COLUMNS
    )
    return _select_mart_columns(summary, keys)


def approx_complaints_daily(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Build the mart in one shuffle using approximate percentiles with rank error 1/accuracy."""
    percentiles = F.percentile_approx(
        resolution_minutes(), list(PERCENTILES.values()), accuracy
    )
    estimates = [
        percentiles[i].cast("double").alias(name) for i, name in enumerate(PERCENTILES)
    ]
    return _select_mart_columns(
        staged.groupBy(*KEYS).agg(*_count_aggregates(), *estimates), KEYS
    )


def monthly_totals(staged: DataFrame) -> DataFrame:
    """Compute the measures by month, normalized borough and type, with subtotals and a grand total.

    ``group_level`` is the number of those columns a row is grouped by. Subtotals are rolled up from
    the finest-grained histogram, so the complaints themselves are aggregated only once.
    """
    keys = ("month_start", "borough", "complaint_type")
    monthly = staged.withColumns(
        {
            "month_start": F.trunc("complaint_date", "month"),
            "borough": normalize_borough(F.col("borough")),
        }
    )
    grouping_sets = [["minutes", *keys[:depth]] for depth in range(len(keys) + 1)]
    group_level = (len(keys) - F.bit_count(F.grouping_id())).alias("group_level")
    histogram = (
        resolution_histogram(monthly, keys)
        .groupingSets(grouping_sets, "minutes", *keys)
        .agg(group_level, *[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )
    return compute_measures(histogram, ("group_level", *keys))


def open_backlog(staged: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count open and past-due complaints at the end of each day for every normalized borough.

    Each complaint contributes +1 on the day it opens or becomes due and -1 on the day it closes.
    A running sum over these deltas avoids exploding each complaint into one row per open day.
    """
    start = date_literal(start_date)
    end_exclusive = F.date_add(date_literal(end_date), 1)
    open_date = F.greatest("complaint_date", start)
    close_date = F.least(F.col("closed_at").cast("date"), end_exclusive)
    due_date = F.greatest(
        F.coalesce(F.col("due_at").cast("date"), end_exclusive), open_date
    )
    intervals = (
        staged.where(F.col("created_at").isNotNull() & (open_date < close_date))
        .groupBy(
            normalize_borough(F.col("borough")).alias("borough"),
            open_date.alias("opens"),
            F.least(due_date, close_date).alias("falls_due"),
            close_date.alias("closes"),
        )
        .count()
    )

    def build_delta(date_col: str, open_delta: int, past_due_delta: int) -> Column:
        return F.struct(
            F.col(date_col).alias("backlog_date"),
            (F.col("count") * open_delta).alias("open_count"),
            (F.col("count") * past_due_delta).alias("past_due_count"),
        )

    deltas = F.array(
        build_delta("opens", 1, 0),
        build_delta("falls_due", 0, 1),
        build_delta("closes", -1, -1),
    )
    date_spine = (
        staged.sparkSession.range(0, (end_date - start_date).days + 1, 1, 1)
        .select(F.date_add(start, F.col("id").cast("int")).alias("backlog_date"))
        .withColumn("borough", F.explode(F.lit(list(BOROUGH_LABELS))))
    )
    count_cols = ["open_count", "past_due_count"]
    cumulative_window = Window.partitionBy("borough").orderBy("backlog_date")
    return (
        union_by_name([intervals.select("borough", F.inline(deltas)), date_spine])
        .groupBy("backlog_date", "borough")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols])
        .withColumns({name: F.sum(name).over(cumulative_window) for name in count_cols})
        .where(F.col("backlog_date") < end_exclusive)
    )


def _count_aggregates() -> list[Column]:
    counts = (F.count("*"), F.count("closed_at"), F.count_if(is_closed_late()))
    return [
        count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS, strict=True)
    ]


def _select_mart_columns(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    pct_overdue = safe_divide(F.col("overdue_count"), F.col("closed_count")).alias(
        "pct_overdue"
    )
    return summary.select(
        *keys, "complaint_count", "closed_count", *PERCENTILES, pct_overdue
    )
