"""Overwrite selected partitions of a Parquet dataset without touching the others."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from martflow.files import Folder
from martflow.session import concurrently

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_OWNERSHIP_MARKER_FILE = "_martflow.json"
_EMPTIED_MARKER_FILE = "_emptied.json"


def claim_folder(folder: Folder, column: str) -> None:
    """Mark a new or empty folder as partitioned by ``column``, or validate its existing marker.

    Raises:
        FileExistsError: If the folder contains anything else. Unrelated data is never overwritten.
    """
    marker = {"partitioned_by": column}
    if not folder.has(_OWNERSHIP_MARKER_FILE) and not any(folder.names()):
        folder.write_note(_OWNERSHIP_MARKER_FILE, marker)
    elif (
        not folder.has(_OWNERSHIP_MARKER_FILE)
        or folder.read_note(_OWNERSHIP_MARKER_FILE) != marker
    ):
        raise FileExistsError(
            f"{folder.path} is not a martflow table partitioned by {column}"
        )


def list_partition_folders(folder: Folder, column: str) -> dict[str, Folder]:
    """Return the folder of each non-empty partition, keyed by Spark's partition value string."""
    prefix = f"{column}="
    # An overwrite deletes the marker with the old files; an append keeps it but adds a second file.
    marked = folder.children_having(_EMPTIED_MARKER_FILE)
    emptied = {name for name in marked if len(list((folder / name).names())) == 1}
    names = [
        name
        for name in folder.names()
        if name.startswith(prefix) and name not in emptied
    ]
    return {name.removeprefix(prefix): folder / name for name in names}


def rebalance_partitions(rows: DataFrame, column: str, *sort_by: str) -> DataFrame:
    """Rebalance and sort rows to limit small files and split large partitions across tasks."""
    return rows.hint("rebalance", column).sortWithinPartitions(column, *sort_by)


def overwrite_partitions(
    rows: DataFrame, folder: Folder, column: str, values: Collection[str] | None = None
) -> None:
    """Overwrite the partitions in ``values`` (by default, all partitions) with ``rows``.

    ``rows`` may read from the same folder, because Spark commits the new files only after every
    task succeeds. Dynamic overwrite skips partitions that receive no rows, so these are truncated
    separately: each gets a zero-row file and a marker that excludes it from partition listings.
    """
    claim_folder(folder, column)
    old_files = [
        (partition, next(partition.names(), None))
        for value, partition in list_partition_folders(folder, column).items()
        if values is None or value in values
    ]

    writer = rows.write.partitionBy(column).option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(folder.path)

    def truncate(partition: Folder) -> None:
        rows.drop(column).limit(0).write.mode("overwrite").parquet(partition.path)
        partition.write_note(_EMPTIED_MARKER_FILE, {})

    skipped = [
        partition
        for partition, filename in old_files
        if filename and partition.has(filename)
    ]
    concurrently(folder.spark, [partial(truncate, partition) for partition in skipped])
