"""Count the keys inserted and replaced by a series of loads without running them sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.reshape import union_by_name

TURNOVER_COLUMNS = ("keys_inserted", "keys_replaced", "keys_final")


def compute_key_turnover(
    df: DataFrame, existing_df: DataFrame, key_col: str, load_col: str
) -> DataFrame:
    """Count the distinct keys inserted and replaced per load, in ascending ``load_col`` order.

    A key is inserted by its first load unless it is already in ``existing_df``; every other load
    that contains it replaces it. ``keys_final`` counts the keys that appear in no later load.
    """
    key_loads = df.select(key_col, load_col).distinct()
    load_ranges = (
        key_loads.groupBy(key_col)
        .agg(F.min(load_col).alias("_first"), F.max(load_col).alias("_last"))
        .join(
            existing_df.select(key_col, F.lit(True).alias("_stored")), key_col, "left"
        )
    )
    boundary_markers = F.array(
        F.struct(
            F.col("_first").alias(load_col),
            F.when(F.isnull("_stored"), "new").alias("_mark"),
        ),
        F.struct(F.col("_last").alias(load_col), F.lit("final").alias("_mark")),
    )
    seen_markers = key_loads.select(load_col, F.lit("seen").alias("_mark"))
    markers = union_by_name(
        [load_ranges.select(F.inline(boundary_markers)), seen_markers]
    )
    seen, new, final = (
        F.count_if(F.col("_mark") == marker) for marker in ("seen", "new", "final")
    )
    counts = zip((new, seen - new, final), TURNOVER_COLUMNS, strict=True)
    return markers.groupBy(load_col).agg(*[count.alias(name) for count, name in counts])
