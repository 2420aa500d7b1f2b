"""Filtering, enumeration, merging and gap detection for half-open time intervals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.clock import DAY, as_datetime, hours_between, timestamp_literal


@dataclass(frozen=True)
class Interval:
    """The half-open time range ``[start, end)``, used as the unit of reprocessing."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_datetime(self.start))
        object.__setattr__(self, "end", as_datetime(self.end))
        if self.start >= self.end:
            raise ValueError(
                f"an interval must end after it starts: {self.start}, {self.end}"
            )

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> Interval:
        """Create an interval from ``first_day`` through ``last_day``, inclusive."""
        return cls(as_datetime(first_day), as_datetime(last_day) + DAY)

    def contains(self, timestamp: Column) -> Column:
        return (timestamp >= timestamp_literal(self.start)) & (
            timestamp < timestamp_literal(self.end)
        )

    def steps(self, step: timedelta) -> Column:
        """Return an array of start times for consecutive sub-intervals of length ``step``."""
        num_steps = -((self.start - self.end) // step)
        indices = F.sequence(F.lit(0), F.lit(num_steps - 1))
        return F.transform(
            indices, lambda i: timestamp_literal(self.start) + i * F.lit(step)
        )


def filter_by_interval(
    df: DataFrame,
    column: str,
    interval: Interval,
    condition: Column | str | None = None,
) -> DataFrame:
    """Keep the rows whose ``column`` is in the interval and that match ``condition``, if given."""
    filtered = df.where(interval.contains(F.col(column)))
    return filtered if condition is None else filtered.where(condition)


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, dropping empty and reversed ones."""
    window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.where(F.col(start) < F.col(end))
        .groupBy(*keys, start)
        .agg(F.max(end).alias(end))
        .withColumn("_after_gap", F.col(start) > previous_max_end)
        .withColumn("_stretch", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_stretch")
        .agg(F.min(start).alias(start), F.max(end).alias(end))
        .drop("_stretch")
    )


def find_fully_covered_days(
    df: DataFrame, keys: Sequence[str], start: str, end: str, date_col: str
) -> DataFrame:
    """Return one row per key and day that is fully covered by the key's merged intervals."""
    first_day = F.date_add(
        (F.col(start) - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
    )
    last_day = F.date_sub(F.col(end).cast("date"), 1)
    merged = merge_intervals(df, keys, start, end).where(first_day <= last_day)
    return merged.select(
        *keys, F.explode(F.sequence(first_day, last_day)).alias(date_col)
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], start: str, end: str, bounds: Interval
) -> DataFrame:
    """Return, per key, the maximal ranges within ``bounds`` that none of its intervals covers."""
    lower = timestamp_literal(bounds.start)
    upper = timestamp_literal(bounds.end)
    merged = merge_intervals(df, keys, start, end).where(F.col(start) < upper)
    end_sentinels = df.select(*keys, upper.alias(start), upper.alias(end)).distinct()
    previous_end = F.lag(end).over(Window.partitionBy(*keys).orderBy(start))
    return (
        merged.unionByName(end_sentinels)
        .select(*keys, F.greatest(previous_end, lower), start)
        .toDF(*keys, "gap_start", "gap_end")
        .where(F.col("gap_start") < F.col("gap_end"))
        .withColumn("gap_hours", hours_between(F.col("gap_start"), F.col("gap_end")))
    )
