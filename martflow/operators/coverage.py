"""Join sources while distinguishing zeros from unpublished and unreported values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import date_literal
from martflow.operators.reshape import union_by_name


def build_key_spine(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys across ``dfs``. Unlike a date spine, gaps are not filled."""
    return union_by_name(df.select(*keys) for df in dfs).distinct()


def spine_join(rollups: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join the rollups on ``keys``, with nulls where a rollup lacks a key.

    Each rollup must have one row per key and non-overlapping value columns. This is equivalent to
    left joining each onto their key spine, but needs one shuffle for any number of rollups.
    """
    unioned = union_by_name(rollups)
    value_aggs = [
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*value_aggs)


def is_covered(day: Column, watermark: date | None) -> Column:
    """Return whether a source published through ``watermark`` covers ``day``. Never null."""
    return F.coalesce(day <= date_literal(watermark), F.lit(False))


def all_or_null_sum(value: Column) -> Column:
    """Sum a group, returning null if any value is null, since a partial sum would be misleading."""
    return F.when(F.count(value) == F.count("*"), F.sum(value))


def count_if_covered(count: Column, covered: Column) -> Column:
    """Return the count if covered (0 when there are no records), otherwise null."""
    return F.when(covered, F.coalesce(count, F.lit(0)))


def total_if_covered(total: Column, count: Column, covered: Column) -> Column:
    """Like ``count_if_covered``, but an unreported total stays null when records exist."""
    return F.when(covered, F.when(count.isNull(), F.lit(0)).otherwise(total))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
