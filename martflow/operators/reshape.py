"""Combine multiple DataFrames, or multiple aggregates of one, into a long-format table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding a leading ``label_col`` with the name of each row's DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def aggregate_to_rows(
    df: DataFrame, keys: Sequence[str], agg_structs: Iterable[Column]
) -> DataFrame:
    """Aggregate once and explode the result into one row per key and struct of aggregates."""
    return (
        df.groupBy(*keys)
        .agg(F.array(*agg_structs).alias("_rows"))
        .select(*keys, F.inline("_rows"))
    )
