"""Helpers for building small test inputs. All records are synthetic."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from martflow.session import create_small_df
from martflow.sinks import table
from martflow.sources.source import DELIVERY_ID, EVENT_DAY, Source
from martflow.sources.tables import FEED_SCHEMA


def may(day: int, *time_parts: int) -> datetime:
    return datetime(2026, 5, day, *time_parts)


def may_day(day: int) -> date:
    return date(2026, 5, day)


def make_df(schema: str, *rows: tuple) -> DataFrame:
    return create_small_df(SparkSession.active(), rows, schema)


def evaluate(expression: Column, schema: str, *rows: tuple) -> list:
    """Evaluate the expression on each row and return the results in input order."""
    return [row[0] for row in make_df(schema, *rows).select(expression).collect()]


def complaint(
    key: object, day: int | None = 1, updated: datetime | None = None, **fields
) -> dict:
    defaults = {
        "complaint_type": "Noise",
        "borough": "QUEENS",
        "created_date": day and may(day, 10),
    }
    return {
        "unique_key": key,
        ":updated_at": updated or may(day or 1, 12),
        **defaults,
        **fields,
    }


def crash(
    key: object, day: int, injured: object = 0, killed: object = 0, **fields
) -> dict:
    casualties = {
        "number_of_persons_injured": injured,
        "number_of_persons_killed": killed,
    }
    return (
        {"collision_id": key, "crash_date": may(day), "borough": "QUEENS"}
        | casualties
        | fields
    )


def attempt(
    attempt_id: int,
    minute: int = 0,
    try_number: int | None = 3,
    state: str | None = "failed",
    run: str = "run",
    message: str | None = None,
) -> tuple:
    """Build an attempt log row for a task with two retries. Defaults to a failed final attempt."""
    timestamps = (may(1), None, may(2, 0, minute), None)
    return (
        attempt_id,
        "job",
        "load",
        run,
        try_number,
        2,
        state,
        *timestamps,
        None,
        message,
        None,
    )


def make_feed_batch(fetch_day: int, *records: dict | str | None) -> DataFrame:
    """Build a feed batch from the records in order, fetched on day ``fetch_day`` of June."""
    rows = [
        (fetch_day * 1000 + index, datetime(2026, 6, fetch_day), as_json(record))
        for index, record in enumerate(records)
    ]
    return make_df(FEED_SCHEMA, *rows)


def as_json(value: object) -> str | None:
    is_text = value is None or isinstance(value, str)
    return value if is_text else json.dumps(value, default=datetime.isoformat)


def landed(source: Source, *records: dict) -> DataFrame:
    return source.last_deliveries(make_feed_batch(1, *records)).drop(
        DELIVERY_ID, EVENT_DAY
    )


def fail_during_partition_swap(job: Callable[[], object]) -> None:
    """Interrupt a job's first partition overwrite, with old partitions deleted and none written."""
    original_overwrite = table.overwrite_partitions

    def delete_and_interrupt(df: DataFrame, *args) -> None:
        original_overwrite(df.limit(0), *args)
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "overwrite_partitions", delete_and_interrupt)
        job()


def list_data_files(path: str | Path) -> set[str]:
    """List the Parquet files under a directory. Spark gives every file it writes a unique name."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}
