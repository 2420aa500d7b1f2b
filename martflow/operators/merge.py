"""Key-based deduplication, joins and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 32 * 2**20

# Estimated size of a narrow row in a broadcast hash table, excluding string data.
_ROW_BYTES = 64


def fits_broadcast(row_count: int, text_bytes: int = 0) -> bool:
    """Return whether the keys fit the broadcast limit. Larger key sets need a shuffle join."""
    return row_count * _ROW_BYTES + text_bytes <= BROADCAST_LIMIT_BYTES


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Using an aggregate means each task shuffles at most one row per key, regardless of how many
    versions the key has.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def semi_join_on_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, using null-safe equality."""
    return join_on_keys(df, keys_df.select(*keys), keys, "left_semi")


def anti_join_on_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, using null-safe equality."""
    return join_on_keys(df, keys_df.select(*keys), keys, "left_anti")


def semi_join_on_id(wide_df: DataFrame, ids_df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose fixed-width ``column`` value is in ``ids_df``.

    Spark only detects that a derived join side is small after it has started shuffling both sides.
    Counting ``ids_df`` first avoids shuffling the wide rows when the IDs can be broadcast, so
    ``ids_df`` should be cheap to compute.
    """
    return wide_df.join(_broadcast_ids_if_small(ids_df, column), column, "left_semi")


def anti_join_on_id(wide_df: DataFrame, ids_df: DataFrame, column: str) -> DataFrame:
    """Return the rows that ``semi_join_on_id`` would exclude."""
    return wide_df.join(_broadcast_ids_if_small(ids_df, column), column, "left_anti")


def _broadcast_ids_if_small(df: DataFrame, column: str) -> DataFrame:
    ids = df.select(column)
    return F.broadcast(ids) if fits_broadcast(ids.count()) else ids


def replace_by_key(
    target: DataFrame,
    fresh: DataFrame,
    keys: Sequence[str],
    stale: DataFrame | None = None,
) -> DataFrame:
    """Delete the ``stale`` keys (default: those of ``fresh``) from ``target`` and append ``fresh``.

    Key matching is null-safe, so a row with a null in its key is replaced rather than duplicated.
    """
    return anti_join_on_keys(
        target, fresh if stale is None else stale, keys
    ).unionByName(fresh)


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    version: Column | None = None,
    *,
    broadcast_keys: bool = False,
) -> DataFrame:
    """Upsert ``batch`` into ``target``, replacing whole rows. Each side must have one row per key.

    Without ``version``, batch rows always overwrite target rows. With it, a target row with a
    strictly greater version is retained, so batches can be applied in any order. If either version
    is null, the batch row overwrites the target row.

    Set ``broadcast_keys`` only after checking the batch's keys with ``fits_broadcast``.
    """

    def select_key_versions(df: DataFrame) -> DataFrame:
        version_cols = [] if version is None else [version.alias("_rival")]
        return df.select(F.col(key).alias("_rival_key"), *version_cols).dropna()

    batch_keys = (
        F.broadcast(select_key_versions(batch))
        if broadcast_keys
        else select_key_versions(batch)
    )
    same_key = F.col(key) == F.col("_rival_key")
    other_version = F.col("_rival")
    if version is None:
        return target.join(batch_keys, same_key, "left_anti").unionByName(batch)
    retained = target.join(
        batch_keys,
        same_key & (version.isNull() | (other_version >= version)),
        "left_anti",
    )
    return retained.unionByName(
        batch.join(
            select_key_versions(target),
            same_key & (other_version > version),
            "left_anti",
        )
    )
