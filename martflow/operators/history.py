"""Build an SCD Type 2 version history from record observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.ordered import SlicedWindow


def build_version_history(
    observations: DataFrame,
    key: str,
    order_by: Sequence[str],
    observed_at_col: str,
    tracked_cols: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """Collapse a key's consecutive observations with equal ``tracked_cols`` into one version.

    Versions are numbered from 1 and are valid from their first observation until the next version
    starts. Reverting to earlier values also starts a new version. Duplicate rows are ignored.
    """
    state = F.struct(*tracked_cols)
    versions = (
        SlicedWindow.of(observations.distinct(), [key], order_by, slices)
        .annotate(previous={"_before": state})
        .where(~state.eqNullSafe(F.col("_before")))
        .annotate(
            totals={"version_no": F.lit(1)},
            following={"valid_to": F.col(observed_at_col)},
        )
    )
    return versions.rows.select(
        key,
        F.col("version_no").cast("int"),
        *tracked_cols,
        F.col(observed_at_col).alias("valid_from"),
        "valid_to",
    )
