"""Landing tables: one row per key, with upsert cost that depends only on the batch size."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.files import Folder
from martflow.functions.clock import timestamp_literal
from martflow.functions.lenient import read_day
from martflow.functions.payloads import field, with_json_fields
from martflow.operators.days import Days, collect_distinct_days, is_in_days
from martflow.operators.merge import fits_broadcast
from martflow.operators.reshape import union_by_name
from martflow.sinks.journal import Journal
from martflow.sinks.table import DatePartitionedTable, Grain
from martflow.sources.source import ARRIVAL_ORDER, DELIVERY_ID, EVENT_DAY, Source

JournalEntry = dict[str, Any]
# An (event day, load timestamp) pair.
PartitionLoadTime = tuple[date | None, datetime | None]

# Sequence number of the batch that wrote a row. Compacted rows are treated as batch -1.
_BATCH_COLUMN = "_batch"


class UnfinishedCompactionError(RuntimeError):
    """A partition swap is in progress or was interrupted. The next write completes it."""


class TableVersion(NamedTuple):
    """A landing table version: the table ID and the number of journal entries."""

    table_id: str | None
    noted: int


@dataclass(frozen=True)
class PendingUpsert:
    """An upsert that has been staged but not yet committed.

    Attributes:
        table: The target table, before the upsert is applied.
        new_rows: The incoming batch.
        row_count: The number of rows in the batch, which equals its number of keys.
    """

    table: LandingTable
    new_rows: DataFrame
    row_count: int

    @property
    def old_rows(self) -> DataFrame:
        """The existing rows whose keys appear in the batch."""
        key = self.table.source.key_column
        return self.table.read().join(self.new_rows.select(key), key, "semi")


class LandingTable:
    """A source's merge-on-read table: base data partitioned by event day, plus pending batches.

    An upsert writes its batch as plain Parquet and then commits it to the journal, so it is atomic
    and neither reads nor rewrites existing data. Reads filter out rows whose key reappears in a
    later batch. The caller decides when to run ``compact``, which merges the pending batches into
    the base partitions.
    """

    def __init__(self, folder: Folder, source: Source, grain: Grain) -> None:
        self.folder = folder
        self.source = source
        self.spark = folder.spark
        schema = f"{source.schema}, {DELIVERY_ID} bigint, {EVENT_DAY} date"
        self.compacted = DatePartitionedTable(folder, schema, EVENT_DAY, grain)
        self._changes = Journal(folder / "_changes")

    def exists(self) -> bool:
        return self.compacted.exists()

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally from externally loaded rows."""
        self.compacted.create(None if df is None else self._with_bookkeeping(df))

    def read(self, days: Days | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered to the given event days."""
        return self.select(*self.compacted.columns, days=days)

    def select(self, *columns: str | Column, days: Days | None = None) -> DataFrame:
        """Select columns from ``read``, projecting before the join to avoid shuffling payloads."""
        pending = self._pending()
        base_df = self.compacted.read(days)
        if not pending:
            return base_df.select(*columns)

        def read_batches(entries: Sequence[JournalEntry]) -> DataFrame:
            df = self._rows_of(entries)
            return df if days is None else df.where(is_in_days(EVENT_DAY, days))

        bypass_dfs, entries_to_join = [], pending
        if not _can_broadcast_keys(pending):
            # The join needs a shuffle, so rows that no batch can supersede bypass it.
            latest_entry, *entries_to_join = pending
            bypass_dfs.append(read_batches([latest_entry]))
            if days is None:
                is_affected_day = is_in_days(
                    EVENT_DAY, self._days_of_keys(base_df, pending)
                )
                bypass_dfs.append(base_df.where(~is_affected_day))
                base_df = base_df.where(is_affected_day)
        df = base_df.withColumn(_BATCH_COLUMN, F.lit(-1))
        if entries_to_join:
            df = df.unionByName(read_batches(entries_to_join))
        projected_df = df.select(
            *columns, F.col(self.source.key_column).alias("_own_key"), _BATCH_COLUMN
        )
        current_df = self._not_superseded(projected_df, pending, "_own_key").drop(
            "_own_key"
        )
        return union_by_name(
            [current_df, *(part.select(*columns) for part in bypass_dfs)]
        )

    def read_since(self, start_day: date) -> DataFrame:
        """Return the current rows with an event day on or after ``start_day``."""
        return self.read({day for day in self._days() if day >= start_day})

    @property
    def record_columns(self) -> list[str]:
        return [
            name
            for name in self.compacted.columns
            if name not in (DELIVERY_ID, EVENT_DAY)
        ]

    def records(self) -> DataFrame:
        """Return the current rows without the internal metadata columns."""
        return self.select(*self.record_columns)

    def records_sql(self, compacted_table: str) -> str:
        """Return ``records`` as SQL for a catalog view, given the compacted table's name."""
        key = self.source.key_column
        pending = self._pending()
        columns = ", ".join(f"`{name}`" for name in self.record_columns)
        if not pending:
            return f"SELECT {columns} FROM {compacted_table}"
        batch_glob = self._part(
            "{" + ",".join(entry["batch"] for entry in pending) + "}"
        )
        batches = f"parquet.`{batch_glob.path.replace('`', '``')}`"
        return f"""
            SELECT {columns} FROM (
                SELECT {columns}, -1 AS {_BATCH_COLUMN} FROM {compacted_table}
                UNION ALL SELECT {columns}, {_BATCH_COLUMN} FROM {batches}
            ) AS kept ANTI JOIN {batches} AS later
                ON kept.`{key}` = later.`{key}` AND kept.{_BATCH_COLUMN} < later.{_BATCH_COLUMN}
        """

    def latest_day(self) -> date | None:
        """Return the latest event day, scanning backwards in exponentially growing windows."""
        days, window_size = sorted(self._days()), 8
        while days:
            if (
                latest := self.read(days[-window_size:])
                .agg(F.max(EVENT_DAY))
                .first()[0]
            ):
                return latest
            days = days[:-window_size]
            window_size = 8 * window_size
        return None

    def upsert(self, batch_df: DataFrame, *, any_order: bool = False) -> int:
        """Upsert ``batch_df``, which must have one row per key, and return its row count.

        Incoming rows replace existing ones by default. With ``any_order``, existing rows from a
        later delivery are retained, so out-of-order or replayed batches do not affect the result.
        If the table does not exist, it is created directly from the batch.
        """
        if not self.exists():
            self.compacted.overwrite(batch_df)
            return self.compacted.read().count()
        with self.upserting(batch_df, any_order=any_order) as pending_upsert:
            return pending_upsert.row_count

    @contextmanager
    def upserting(
        self, batch_df: DataFrame, *, any_order: bool = False
    ) -> Iterator[PendingUpsert]:
        """Like ``upsert``, but yield the staged change and commit it when the block succeeds."""
        self._finish_swap()
        entry = self._written(batch_df)
        row_count = entry["keys"]
        if any_order and row_count:
            entry = self._without_outdated(entry)
        yield PendingUpsert(self, self._rows_of([entry]).drop(_BATCH_COLUMN), row_count)
        if entry["keys"]:
            self.create()
            self._changes.append(entry)

    def compact(self) -> set[date | None]:
        """Merge pending batches into the base partitions and return the days that had rows removed.

        Only the partitions for those days are rewritten, without a shuffle as long as the batch
        keys can be broadcast. Compacted batch files remain on disk but are no longer read. Safe to
        retry after an interruption at any point.
        """
        self._finish_swap()
        pending = self._pending()
        if not pending:
            return set()
        affected_days = self._days_of_keys(self.compacted.read(), pending)
        if affected_days:
            staging_id = uuid.uuid4().hex
            base_df = self.compacted.read_partitions(affected_days).withColumn(
                _BATCH_COLUMN, F.lit(-1)
            )
            self._not_superseded(base_df, pending).write.parquet(
                self._part(staging_id).path
            )
            self._changes.append(
                {"step": "swapping", "kept": staging_id, "days": list(affected_days)}
            )
            self._finish_swap()
        # Until the "folded" entry is committed, the batches supersede any copies already appended.
        self.compacted.append(self._not_superseded(self._rows_of(pending), pending))
        self._changes.append(
            {"step": "folded", "days": list(_get_affected_days(pending))}
        )
        return affected_days

    def position(self) -> TableVersion:
        """Return the current table version."""
        return TableVersion(self.compacted.identity(), len(self._changes))

    def changed_days(
        self, since: TableVersion, until: TableVersion
    ) -> set[date | None]:
        """Return the event days that may have had rows added or removed between two versions."""
        entries = [
            self._changes.note(index) for index in range(since.noted, until.noted)
        ]
        if not any(entry["step"] == "upsert" for entry in entries):
            return set()
        pending = self._pending()
        # Compaction logs the days it removes rows from, since a key lookup cannot find them later.
        later_entries = map(self._changes.note, range(until.noted, len(self._changes)))
        days = _get_affected_days([*entries, *later_entries])
        if uncompacted := [entry for entry in entries if entry in pending]:
            versions_df = self.compacted.read().unionByName(
                self._rows_of(pending).drop(_BATCH_COLUMN)
            )
            days |= self._days_of_keys(versions_df, uncompacted)
        return days

    def loads(
        self, since: TableVersion, until: TableVersion
    ) -> Iterator[PartitionLoadTime]:
        """Yield (event day, batch's latest load time) for each upsert between two versions."""
        for entry in map(self._changes.note, range(since.noted, until.noted)):
            if entry["step"] == "upsert" and entry["last_load"]:
                last_load = datetime.fromisoformat(entry["last_load"])
                yield from ((day, last_load) for day in _get_affected_days([entry]))

    def _pending(self) -> list[JournalEntry]:
        """Return the journal entries of uncompacted batches, newest first."""
        entries = []
        for index in reversed(range(len(self._changes))):
            entries.append(self._changes.note(index))
            if entries[0]["step"] == "swapping":
                raise UnfinishedCompactionError(
                    f"compact {self.folder.path} again before reading it"
                )
            if entries[-1]["step"] == "folded":
                break
        return [entry for entry in entries if entry["step"] == "upsert"]

    def _part(self, name: str) -> Folder:
        return self.folder / "_batches" / name

    def _rows_of(self, entries: Sequence[JournalEntry]) -> DataFrame:
        schema = f"{self.compacted.schema}, {_BATCH_COLUMN} int"
        paths = [self._part(entry["batch"]).path for entry in entries]
        return self.spark.read.schema(schema).parquet(*paths)

    def _keys_of(self, entries: Sequence[JournalEntry]) -> DataFrame:
        keys_df = (
            self._rows_of(entries)
            .select(self.source.key_column, _BATCH_COLUMN)
            .toDF("_key", "_later")
        )
        return F.broadcast(keys_df) if _can_broadcast_keys(entries) else keys_df

    def _not_superseded(
        self,
        df: DataFrame,
        entries: Sequence[JournalEntry],
        key_column: str | None = None,
    ) -> DataFrame:
        keys_match = F.col(key_column or self.source.key_column) == F.col("_key")
        is_superseded = keys_match & (F.col(_BATCH_COLUMN) < F.col("_later"))
        return df.join(self._keys_of(entries), is_superseded, "anti").drop(
            _BATCH_COLUMN
        )

    def _days_of_keys(
        self, df: DataFrame, entries: Sequence[JournalEntry]
    ) -> set[date | None]:
        keys_match = F.col(self.source.key_column) == F.col("_key")
        return collect_distinct_days(
            df.join(self._keys_of(entries), keys_match, "semi"), EVENT_DAY
        )

    def _days(self) -> set[date]:
        """Return all non-null event days that may contain rows."""
        return (
            self.compacted.possible_days() | _get_affected_days(self._pending())
        ) - {None}

    def _written(self, batch_df: DataFrame) -> JournalEntry:
        """Stage a batch as Parquet and return its uncommitted journal entry."""
        entry = {"step": "upsert", "batch": uuid.uuid4().hex}
        df = batch_df.select(
            *self.compacted.columns, F.lit(len(self._changes)).alias(_BATCH_COLUMN)
        )
        df.sortWithinPartitions(EVENT_DAY).write.parquet(
            self._part(entry["batch"]).path
        )
        agg_exprs = (
            F.count("*").alias("keys"),
            F.sum(F.octet_length(self.source.key_column)).alias("key_bytes"),
            F.collect_set(F.struct(EVENT_DAY))[EVENT_DAY].alias("days"),
            F.min("_loaded_at").alias("first_load"),
            F.max("_loaded_at").alias("last_load"),
        )
        return entry | self._rows_of([entry]).agg(*agg_exprs).first().asDict()

    def _without_outdated(self, entry: JournalEntry) -> JournalEntry:
        """Drop staged rows whose key is already stored from the same or a later delivery.

        In the common case, the batch was fetched after all stored rows and the join is skipped.
        """
        has_delivery_id = F.col(DELIVERY_ID).isNotNull()
        if saved_watermark := (self._changes.last() or {}).get("table_last_load"):
            watermark = datetime.fromisoformat(saved_watermark)
        else:
            (watermark,) = (
                self.read().where(has_delivery_id).agg(F.max("_loaded_at")).first()
            )
            watermark = watermark or datetime.min
        new_watermark = max(watermark, entry["last_load"])
        if entry["first_load"] <= watermark:
            key = F.col(self.source.key_column)
            arrival_order = F.struct(*ARRIVAL_ORDER)
            may_conflict = has_delivery_id & (
                F.col("_loaded_at") >= timestamp_literal(entry["first_load"])
            )
            existing_df = (
                self.read()
                .where(may_conflict)
                .select(key, arrival_order)
                .toDF("_key", "_arrival")
            )
            is_stale = (key == F.col("_key")) & (arrival_order <= F.col("_arrival"))
            entry = self._written(
                self._rows_of([entry]).join(existing_df, is_stale, "anti")
            )
        return entry | {"table_last_load": new_watermark}

    def _finish_swap(self) -> None:
        """Complete any pending partition swap from the rows staged by compaction. Idempotent."""
        entry = self._changes.last()
        if entry and entry["step"] == "swapping":
            path = self._part(entry["kept"]).path
            staged_df = self.spark.read.schema(self.compacted.schema).parquet(path)
            self.compacted.overwrite_partitions(
                _get_affected_days([entry]), staged_df, as_they_lie=True
            )
            self._changes.append({"step": "swapped", "days": []})

    def _with_bookkeeping(self, df: DataFrame) -> DataFrame:
        time_field = self.source.day_field or self.source.freshness_column
        if time_field in df.columns:
            event_day = F.col(time_field).cast("date")
        else:
            df = with_json_fields(df, "raw", [time_field])
            event_day = read_day(field(time_field))
        return df.withColumns(
            {DELIVERY_ID: F.lit(None).cast("long"), EVENT_DAY: event_day}
        )


def _can_broadcast_keys(entries: Sequence[JournalEntry]) -> bool:
    return fits_broadcast(
        *(sum(entry[stat] for entry in entries) for stat in ("keys", "key_bytes"))
    )


def _get_affected_days(entries: Iterable[JournalEntry]) -> set[date | None]:
    return {
        day and date.fromisoformat(day) for entry in entries for day in entry["days"]
    }
