"""Track the latest load time per event day so that refreshes can avoid scanning landing tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.files import Folder
from martflow.sinks.journal import Journal
from martflow.sinks.landing import (
    LandingTable,
    PartitionLoadTime,
    JournalEntry,
    TableVersion,
)
from martflow.sources.source import EVENT_DAY


class LoadTimeIndex:
    """An upper bound on row load times for each source and event day.

    The index is updated incrementally from upsert journal entries. A landing table is scanned only
    if it is not yet indexed. The amount of data collected and stored is bounded by the day count.
    """

    def __init__(self, folder: Folder, landing_tables: Iterable[LandingTable]) -> None:
        self._journal = Journal(folder)
        self._landings = {table.source.name: table for table in landing_tables}

    def restart(
        self, versions: Mapping[str, TableVersion], loads_df: DataFrame
    ) -> None:
        """Rebuild the index from ``loads_df`` (source name, day, load time) as of ``versions``."""
        source_col, day_col, loaded_at_col = loads_df.columns
        rows = loads_df.groupBy(source_col, day_col).agg(F.max(loaded_at_col)).collect()
        by_source = {
            name: [row[1:] for row in rows if row[0] == name] for name in versions
        }
        self._journal.append(
            {name: _entry(versions[name], by_source[name]) for name in versions}
        )

    def days_loaded_since(self, watermarks: Mapping[str, datetime]) -> set[date]:
        """Return the days that may contain rows loaded at or after their source's watermark."""
        saved = self._journal.last() or {}
        entries = {
            name: _get_current_entry(table, saved.get(name))
            for name, table in self._landings.items()
        }
        if entries != saved:
            self._journal.append(entries)
        return {
            day
            for name, entry in entries.items()
            for day, loaded_at in _parse_load_times(entry)
            if loaded_at >= watermarks[name]
        }


def _get_current_entry(
    table: LandingTable, saved_entry: JournalEntry | None
) -> JournalEntry:
    version = table.position()
    if (
        saved_entry
        and (since := TableVersion(*saved_entry["position"])).table_id
        == version.table_id
    ):
        return _entry(
            version, [*_parse_load_times(saved_entry), *table.loads(since, version)]
        )
    return _entry(
        version, table.read().groupBy(EVENT_DAY).agg(F.max("_loaded_at")).collect()
    )


def _entry(
    version: TableVersion, load_times: Iterable[PartitionLoadTime]
) -> JournalEntry:
    sorted_times = sorted(
        (day, loaded_at) for day, loaded_at in load_times if day and loaded_at
    )
    latest_by_day = {
        day.isoformat(): loaded_at.isoformat() for day, loaded_at in sorted_times
    }
    return {"position": list(version), "days": latest_by_day}


def _parse_load_times(entry: JournalEntry) -> list[PartitionLoadTime]:
    load_times = entry["days"].items()
    return [
        (date.fromisoformat(day), datetime.fromisoformat(time))
        for day, time in load_times
    ]
