"""Replay stored tables through streaming jobs to backfill history or test a deployment."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.files import Folder
from martflow.functions.clock import timestamp_literal
from martflow.operators.reshape import union_by_name
from martflow.session import concurrently
from martflow.streaming.batches import read_inbox

StartJobs = Callable[[Mapping[str, DataFrame]], Iterable[StreamingQuery]]

# Payloads compress well but are expensive to parse, and a row group cannot be split across tasks.
# Capping the rows per file lets all cores process a batch, however few tasks wrote it.
MAX_RECORDS_PER_FILE = 10_000


def replay(
    inbox: Folder,
    tables: Mapping[str, DataFrame],
    arrival_col: str,
    start_jobs: StartJobs,
    num_batches: int = 3,
) -> None:
    """Write ``tables`` to ``inbox`` in up to ``num_batches`` batches, ordered by ``arrival_col``.

    After each batch is written, ``start_jobs`` is called with one stream per table, and its queries
    run until they have processed that batch. From the second batch on, every query therefore
    resumes from its checkpoint.
    """
    streams = {
        name: read_inbox(inbox / name, df.schema.toDDL()) for name, df in tables.items()
    }
    for range_filter in _split_arrival_ranges(
        tables.values(), arrival_col, num_batches
    ):
        write_tasks = [
            partial(_write_to_inbox, df.where(range_filter), inbox / name)
            for name, df in tables.items()
        ]
        concurrently(inbox.spark, write_tasks)
        concurrently(
            inbox.spark, [query.awaitTermination for query in start_jobs(streams)]
        )


def _write_to_inbox(rows: DataFrame, folder: Folder) -> None:
    rows.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).mode("append").parquet(
        folder.path
    )


def _split_arrival_ranges(
    tables: Iterable[DataFrame], arrival_col: str, num_ranges: int
) -> list[Column]:
    """Return filters for consecutive ranges of similar row count. ``arrival_col`` must be non-null."""
    arrival_time = F.col(arrival_col)
    percentiles = [i / num_ranges for i in range(num_ranges)]
    range_starts = union_by_name(df.select(arrival_time) for df in tables).agg(
        F.percentile_approx(arrival_time, percentiles)
    )
    boundaries = sorted(set(range_starts.first()[0] or []))[1:]
    lower_bound_filters = [
        F.lit(True),
        *[arrival_time >= timestamp_literal(bound) for bound in boundaries],
        F.lit(False),
    ]
    return [
        current_filter & ~next_filter
        for current_filter, next_filter in pairwise(lower_bound_filters)
    ]
