"""Date-partitioned Parquet tables in which updates rewrite only the affected partitions."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.files import Folder
from martflow.functions.clock import date_literal
from martflow.operators.days import Days, collect_distinct_days, is_in_days
from martflow.operators.merge import replace_by_key
from martflow.session import checkpointed, create_small_df
from martflow.sinks.journal import Journal
from martflow.sinks.partitions import (
    NULL_PARTITION,
    rebalance_partitions,
    claim_folder,
    overwrite_partitions,
    list_partition_folders,
)

Grain = Literal["day", "month", "year"]

_LAYOUT_NOTE = "_layout.json"


class DatePartitionedTable:
    """A Parquet table partitioned by the day, month or year of ``day_column``.

    Null dates get their own partition. An existing table keeps the grain it was created with, and
    a missing table reads as empty. Concurrent writers are not supported.
    """

    def __init__(
        self, folder: Folder, schema: str, day_column: str, grain: Grain
    ) -> None:
        self.folder = folder
        self.spark = folder.spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.day_column = day_column
        self.grain = folder.read_note(_LAYOUT_NOTE)["grain"] if self.exists() else grain
        self.partition_column = day_column
        self.stored_schema = schema
        if self.grain != "day":
            self.partition_column = f"partition_{self.grain}"
            self.stored_schema = f"{schema}, {self.partition_column} date"

    def exists(self) -> bool:
        """Return whether the table exists. A partially created table counts as missing."""
        return self.folder.has(_LAYOUT_NOTE)

    def identity(self) -> str | None:
        """Return the unique table ID, which changes if the table is recreated at the same path."""
        return self.folder.read_note(_LAYOUT_NOTE)["id"] if self.exists() else None

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given days."""
        if days is None:
            return self._scan([self.folder] if self.exists() else [])
        return self.read_partitions(days).where(is_in_days(self.day_column, days))

    def read_since(self, first: date) -> DataFrame:
        """Read the rows dated on or after ``first``."""
        start_period = self._period(first)
        periods = [
            period for period in self._partitions() if period and period >= start_period
        ]
        return self.read_partitions(periods).where(
            F.col(self.day_column) >= date_literal(first)
        )

    def read_partitions(self, days: Days) -> DataFrame:
        """Read the full partitions containing ``days``. Spark skips listing the other ones."""
        periods = set(map(self._period, days))
        partitions = self._partitions()
        return self._scan(
            [folder for period, folder in partitions.items() if period in periods]
        )

    def latest_day(self) -> date | None:
        """Return the maximum date, read from the latest non-empty partition."""
        for period in sorted(filter(None, self._partitions()), reverse=True):
            if (
                latest := self.read_partitions([period])
                .agg(F.max(self.day_column))
                .first()[0]
            ):
                return latest
        return None

    def partition_values(self) -> set[str]:
        """Return the values of non-empty partitions in Spark's string format."""
        return set(map(_format_partition_value, self._partitions()))

    def possible_days(self) -> set[date]:
        """Return every day covered by a non-empty partition."""
        return self._days_of(self._partitions().keys() - {None})

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally populated from ``df``."""
        if df is not None and not self.exists():
            self.overwrite(df)
        self._mark_created()

    def append(self, df: DataFrame) -> None:
        """Append rows. Retrying after a failure can leave duplicates, which readers must handle."""
        self._mark_created()
        writer = self._laid_out(df).write.partitionBy(self.partition_column)
        writer.mode("append").parquet(self.folder.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(self._laid_out(df), None)

    def overwrite_partitions(
        self, days: Days, df: DataFrame, as_they_lie: bool = False
    ) -> None:
        """Overwrite the full partitions containing the given days with ``df``.

        Set ``as_they_lie`` to skip the shuffle when ``df`` is already clustered by day.
        """
        if days:
            output_df = self._with_period(df) if as_they_lie else self._laid_out(df)
            self._write(
                output_df, {_format_partition_value(self._period(day)) for day in days}
            )

    def replace_days(self, days: Days, df: DataFrame) -> None:
        """Replace the given days' rows with ``df``. Days with no rows in ``df`` are cleared."""
        if self.grain != "day":
            retained_df = self.read_partitions(days).where(
                ~is_in_days(self.day_column, days)
            )
            df = retained_df.unionByName(df.select(*self.columns))
        self.overwrite_partitions(days, df)

    def replace_keys(
        self, fresh: DataFrame, keys: Sequence[str], stale_df: DataFrame | None = None
    ) -> None:
        """Delete rows matching the keys in ``stale_df`` (default: ``fresh``) and insert ``fresh``.

        ``keys`` must include the day column, and ``stale_df`` must contain every key in ``fresh``.
        """
        if stale_df is None:
            stale_df = fresh = checkpointed(fresh)
        days = collect_distinct_days(stale_df, self.day_column)
        merged_df = replace_by_key(
            self.read_partitions(days), fresh.select(*self.columns), keys, stale_df
        )
        self.overwrite_partitions(days, merged_df)

    def _partitions(self) -> dict[date | None, Folder]:
        folders = (
            list_partition_folders(self.folder, self.partition_column)
            if self.exists()
            else {}
        )
        return {
            _parse_partition_value(value): folder for value, folder in folders.items()
        }

    def _days_of(self, periods: Collection[date]) -> set[date]:
        max_days = {"day": 1, "month": 31, "year": 366}[self.grain]
        offsets = (
            (p, n)
            for p in periods
            for n in range(min(max_days, (date.max - p).days + 1))
        )
        return {
            day for p, n in offsets if self._period(day := p + timedelta(n)) in periods
        }

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.stored_schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*[folder.path for folder in folders]).select(
            *self.columns
        )

    def _write(self, df: DataFrame, values: set[str] | None) -> None:
        overwrite_partitions(df, self.folder, self.partition_column, values)
        self._mark_created()

    def _mark_created(self) -> None:
        if not self.exists():
            claim_folder(self.folder, self.partition_column)
            self.folder.write_note(
                _LAYOUT_NOTE, {"grain": self.grain, "id": uuid.uuid4().hex}
            )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return rebalance_partitions(
            self._with_period(df), self.partition_column, self.day_column
        )

    def _with_period(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.columns)
        if self.grain == "day":
            return df
        return df.withColumn(
            self.partition_column, F.trunc(self.day_column, self.grain)
        )

    def _period(self, day: date | None) -> date | None:
        if day is None or self.grain == "day":
            return day
        return (
            day.replace(day=1) if self.grain == "month" else day.replace(month=1, day=1)
        )


class SummaryTable(DatePartitionedTable):
    """An aggregate table. At daily grain, partitions are so small that file opens dominate cost.

    An interruption during Spark's commit can lose a partition. Aggregates can be recomputed, so no
    backup is kept; each write only logs which partitions it is about to overwrite.
    """

    def write_broke_off(self) -> bool:
        return self._open_writes.last() is not None

    def doubtful_days(self) -> set[date | None]:
        """Return every day covered by a partition whose overwrite started but did not complete."""
        periods = set(map(_parse_partition_value, self._open_writes.last() or ()))
        return self._days_of(periods - {None}) | (periods & {None})

    @property
    def _open_writes(self) -> Journal:
        return Journal(self.folder / "_writes")

    def _write(self, df: DataFrame, values: set[str] | None) -> None:
        if not self.exists():
            super()._write(df, values)
            return
        incomplete = set(self._open_writes.last() or ())
        replaced = incomplete | self.partition_values() if values is None else values
        self._open_writes.append(sorted(incomplete | replaced))
        super()._write(df, values)
        self._open_writes.append(sorted(incomplete - replaced) or None)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if self.grain != "day":
            return super()._laid_out(df)
        # Size-based rebalancing would coalesce years of tiny partitions into a single task.
        num_partitions = self.spark.sparkContext.defaultParallelism
        return self._with_period(df).repartition(num_partitions, self.day_column)


def _format_partition_value(period: date | None) -> str:
    return period.isoformat() if period else NULL_PARTITION


def _parse_partition_value(value: str) -> date | None:
    return None if value == NULL_PARTITION else date.fromisoformat(value)
