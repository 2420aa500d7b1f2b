"""Helpers for date sets and consecutive-day runs. None represents a null date."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Days = Collection[date | None]


def collect_distinct_days(df: DataFrame, date_col: str | Column) -> set[date | None]:
    """Collect a column's distinct dates. The result is bounded by date range, not row count."""
    return {row[0] for row in df.select(date_col).distinct().collect()}


def is_in_days(column: str, days: Days) -> Column:
    """Build a membership test for ``days`` that is never null and supports predicate pushdown."""
    literals = ", ".join(
        f"DATE'{day.isoformat()}'" for day in sorted(filter(None, days))
    )
    in_list = F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)
    return (
        in_list | F.col(column).isNull()
        if None in days
        else in_list & F.col(column).isNotNull()
    )


def consecutive_day_group_id(date_col: str, state_col: str) -> Column:
    """Return a gaps-and-islands group ID shared by consecutive days in the same state.

    The input must have one row per day.
    """
    return F.date_sub(
        date_col, F.row_number().over(Window.partitionBy(state_col).orderBy(date_col))
    )
