"""Null-safe, two-way comparison of table snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.reshape import union_by_name


def snapshot_diff(
    before: DataFrame, after: DataFrame, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows found in only one snapshot, with a leading ``side`` column."""
    before = before.drop(*ignore)
    after = after.drop(*ignore)
    side = F.when(F.col("_after") == 0, "lost_or_changed").when(
        F.col("_before") == 0, "added_or_changed"
    )
    labelled = _count_occurrences(before, after).select(
        side.alias("side"), *before.columns
    )
    return labelled.where(F.col("side").isNotNull())


def diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with each snapshot's row count and number of distinct unmatched rows."""
    return _count_occurrences(before, after).agg(
        F.coalesce(F.sum("_before"), F.lit(0)).alias("rows_first"),
        F.coalesce(F.sum("_after"), F.lit(0)).alias("rows_second"),
        F.count_if(F.col("_after") == 0).alias("lost_or_changed"),
        F.count_if(F.col("_before") == 0).alias("added_or_changed"),
    )


def fingerprints(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Hash each row's values with SHA-256, producing a snapshot of 32 bytes per row."""
    return df.select(fingerprint(df.columns, ignore))


def fingerprint(columns: Sequence[str], ignore: Sequence[str] = ()) -> Column:
    """Build the row hash expression that ``fingerprints`` uses for the given columns."""
    values = F.array(
        *[F.col(name).cast("string") for name in columns if name not in ignore]
    )
    return F.unhex(F.sha2(F.to_json(values), 256)).alias("fingerprint")


def _count_occurrences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each row's occurrences in each snapshot, covering both directions in one shuffle."""
    unioned = union_by_name(
        [before.withColumn("_old", F.lit(True)), after.withColumn("_old", F.lit(False))]
    )
    return unioned.groupBy(*before.columns).agg(
        F.count_if("_old").alias("_before"), F.count_if(~F.col("_old")).alias("_after")
    )
