"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percentiles_from_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the interpolated ``quantiles`` and the sums of ``sum_cols`` for each key.

    ``histogram`` has one row per key and value, with its frequency in ``weight_col``. Null values
    contribute only to the sums. Building the histogram distributes a large group across the cluster
    by value, so only one row per distinct value is sorted here, and that sort can spill to disk.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(F.when(F.col(value_col).isNotNull(), F.col(weight_col)))
    cumulative = histogram.withColumns(
        {
            "_so_far": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_size": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return cumulative.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        *[
            _interpolate_percentile(value_col, quantile).alias(name)
            for name, quantile in quantiles.items()
        ],
    )


def _interpolate_percentile(value_col: str, quantile: float) -> Column:
    position = (F.col("_size") - 1) * quantile
    lower = F.min(F.when(F.col("_so_far") > F.floor(position), F.col(value_col)))
    upper = F.min(F.when(F.col("_so_far") > F.ceil(position), F.col(value_col)))
    fraction = F.max(position - F.floor(position))
    interpolated = (1 - fraction) * lower + fraction * upper
    return F.when(lower == upper, lower.cast("double")).otherwise(interpolated)
