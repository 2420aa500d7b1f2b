"""Pre-extract freshness gate that checks whether a source has data past the interval start."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.clock import timestamp_literal, window_start
from martflow.operators.intervals import Interval


def is_fresh(
    max_timestamp: Column, start: Column, has_enough_rows: Column | bool = True
) -> Column:
    """Return whether ``max_timestamp`` is strictly after ``start`` and there are enough rows.

    An empty source is stale.
    """
    return F.coalesce((max_timestamp > start) & has_enough_rows, F.lit(False))


def evaluate_freshness_gate(
    df: DataFrame,
    column: str,
    interval: Interval,
    step: timedelta,
    min_rows: Sequence[int],
    **count_conditions: Column,
) -> DataFrame:
    """Evaluate the gate for every ``step`` of an interval and every volume threshold, in one scan.

    ``newest`` is the global maximum of ``column``. ``new_rows`` counts the rows at or after
    ``interval_start``, with no upper bound. Each entry in ``count_conditions`` adds a column that
    counts the matching rows within that step only.
    """
    timestamp = F.col(column)
    interval_end = timestamp_literal(interval.end)
    # Use one bucket for all earlier rows and one for all later rows, so outliers add no groups.
    bucket = F.when(
        interval.contains(timestamp), window_start(timestamp, step, interval.start)
    ).when(timestamp >= interval_end, interval_end)
    bucket_stats = df.groupBy(bucket.alias("interval_start")).agg(
        F.max(timestamp).alias("newest"),
        F.count(timestamp).alias("new_rows"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    steps = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(interval.steps(step)).alias("interval_start")
    )
    desc_window = Window.partitionBy("min_rows").orderBy(F.col("interval_start").desc())
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_enough_rows = F.col("new_rows") >= F.col("min_rows")
    return (
        steps.join(bucket_stats, "interval_start", "full")
        .fillna(0, ["new_rows", *count_conditions])
        .withColumn("min_rows", F.explode(F.lit(sorted(set(min_rows)))))
        .select(
            "interval_start",
            "min_rows",
            F.max("newest").over(full_window).alias("newest"),
            F.sum("new_rows").over(desc_window).alias("new_rows"),
            *count_conditions,
        )
        .where(interval.contains(F.col("interval_start")))
        .withColumn(
            "is_fresh",
            is_fresh(F.col("newest"), F.col("interval_start"), has_enough_rows),
        )
    )
