"""The two materialized marts and their full and incremental refresh strategies."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import MIN_TIMESTAMP
from martflow.models import activity, cross_source, daily
from martflow.models.activity import build_activity
from martflow.models.cross_source import Frontiers
from martflow.models.mart_checks import cross_source_expectations
from martflow.models.staging import stage_complaints
from martflow.operators.checks import Expectations
from martflow.operators.coverage import build_key_spine
from martflow.operators.days import Days, collect_distinct_days
from martflow.operators.merge import semi_join_on_keys
from martflow.operators.reshape import union_by_name
from martflow.session import checkpointed, concurrently
from martflow.sinks.journal import Journal
from martflow.sinks.landing import TableVersion
from martflow.sinks.load_times import LoadTimeIndex
from martflow.sinks.table import Grain, SummaryTable
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS, CRASHES
from martflow.sources.source import Source


class MaterializedMart(ABC):
    """A mart table that tracks the last version of each source it is known to be in sync with."""

    name: str

    def __init__(
        self, warehouse: Warehouse, table: SummaryTable, sources: Sequence[Source]
    ) -> None:
        self.table = table
        self._landings = {source: warehouse.landing(source) for source in sources}
        self._progress = Journal(table.folder / "_progress")

    def read(self) -> DataFrame:
        return self.table.read()

    def build(self) -> None:
        """Run a full build of the mart."""
        with self._becoming_exact():
            self.table.overwrite(self._compute_all())

    def catch_up(self) -> set[date | None]:
        """Recompute only the days changed by upserts, with the same result as a full build.

        Days that an interrupted write may have lost are also recomputed. Returns all these days.
        If the mart was never built from the current landing tables, runs a full build and returns
        an empty set.
        """
        last_progress = self._progress.last() or {}
        synced_versions = {
            name: TableVersion(*version) for name, version in last_progress.items()
        }
        with self._becoming_exact() as current_versions:
            if _table_ids(synced_versions) != _table_ids(current_versions):
                self.table.overwrite(self._compute_all())
                return set()
            days = self.table.doubtful_days()
            for source, landing in self._landings.items():
                days |= landing.changed_days(
                    synced_versions[source.name], current_versions[source.name]
                )
            if days:
                self._replace_days(days)
        return days

    @abstractmethod
    def expectations(self) -> Expectations:
        """Return the mart's data quality checks."""

    @contextmanager
    def _becoming_exact(self) -> Iterator[dict[str, TableVersion]]:
        """Yield the current source versions and record them as synced if the block succeeds."""
        versions = self._positions()
        yield versions
        self._progress.append(versions)

    def _positions(self) -> dict[str, TableVersion]:
        return {
            source.name: landing.position()
            for source, landing in self._landings.items()
        }

    def _restored(self) -> bool:
        """Recover a missing or partially written mart, and return whether recovery was needed.

        An incremental refresh has no valid baseline in either case.
        """
        if not self.table.exists():
            self.build()
        elif self.table.write_broke_off():
            self.catch_up()
        else:
            return False
        return True

    @abstractmethod
    def _compute_all(self) -> DataFrame: ...

    @abstractmethod
    def _replace_days(self, days: set[date | None]) -> None: ...


class DailyMart(MaterializedMart):
    """The materialized ``complaints_daily`` mart."""

    name = "complaints_daily"

    def __init__(self, warehouse: Warehouse, grain: Grain | None = None) -> None:
        table = warehouse.summary(self.name, daily.SCHEMA, "complaint_date", grain)
        super().__init__(warehouse, table, [COMPLAINTS])
        self._complaints = self._landings[COMPLAINTS]

    def expectations(self) -> Expectations:
        return Expectations(daily.KEYS, not_null=["complaint_date", "complaint_count"])

    def refresh_recent(self) -> None:
        """Recompute the latest stored date and all later dates, and upsert those rows by key.

        This is the cheapest refresh, but it does not pick up revisions to earlier dates.
        """
        if self._restored():
            return
        recent = self._complaints.read_since(
            self.table.latest_day() or MIN_TIMESTAMP.date()
        )
        self.table.replace_keys(self._compute(recent), daily.KEYS)

    def apply_and_refresh(self, feed: DataFrame) -> DataFrame:
        """Upsert a feed, recompute the old and new keys of its complaints, and return those keys.

        Keys with no remaining complaints are deleted.
        """
        self.catch_up()
        with self._complaints.upserting(COMPLAINTS.last_deliveries(feed)) as change:
            row_versions = map(stage_complaints, (change.old_rows, change.new_rows))
            affected_keys = checkpointed(build_key_spine(row_versions, daily.KEYS))
        with self._becoming_exact():
            # Aggregate first: joining raw complaints to the keys would send a hot key to one task.
            days = collect_distinct_days(affected_keys, "complaint_date")
            daily_rows = self._compute(self._complaints.read(days))
            updates = semi_join_on_keys(daily_rows, affected_keys, daily.KEYS)
            self.table.replace_keys(updates, daily.KEYS, affected_keys)
        return affected_keys

    def _compute(self, landing_df: DataFrame) -> DataFrame:
        return daily.complaints_daily(stage_complaints(landing_df))

    def _compute_all(self) -> DataFrame:
        return self._compute(self._complaints.read())

    def _replace_days(self, days: set[date | None]) -> None:
        self.table.replace_days(days, self._compute(self._complaints.read(days)))


class CrossSourceMart(MaterializedMart):
    """The stored ``cross_source_daily``. At six rows a day, a partition per year is plenty."""

    name = "cross_source_daily"

    def __init__(self, warehouse: Warehouse) -> None:
        table = warehouse.summary(
            self.name, cross_source.SCHEMA, "activity_date", "year"
        )
        super().__init__(warehouse, table, activity.SOURCES)
        self._load_times = LoadTimeIndex(
            warehouse.folder / "_load_times", self._landings.values()
        )

    def expectations(self) -> Expectations:
        return cross_source_expectations()

    def refresh_loaded(self) -> None:
        """Recompute the keys loaded since their source's watermark and those with new coverage.

        Late-arriving events are included regardless of age. When a record moves to another key,
        its old key is not detected; ``catch_up`` and ``apply_and_repair`` handle that case.
        """
        if self._restored():
            return
        existing = self.read()
        lookups = [self._frontiers, partial(cross_source.watermarks_of, existing)]
        frontiers, watermarks = concurrently(self.table.spark, lookups)
        # These days only prune the scan. The refresh plan decides which keys change.
        newly_covered = existing.where(cross_source.coverage_advanced(frontiers))
        days = self._load_times.days_loaded_since(watermarks)
        days |= collect_distinct_days(newly_covered, "activity_date")

        rollup = cross_source.build_dated_rollup(self._activity(days))
        rows = cross_source.refreshed(
            self.table.read(days), rollup, frontiers, watermarks
        )
        self.table.replace_days(days, rows)

    def apply_and_repair(self, feeds: Mapping[Source, DataFrame]) -> DataFrame:
        """Upsert the feeds, then recompute the old and new keys of their records.

        Keys whose coverage changed are also recomputed, and keys with no remaining records are
        deleted. Returns the number of records that ``moved_out`` of each key.
        """
        self.catch_up()
        upserts = [partial(self._apply, source, feed) for source, feed in feeds.items()]
        affected = union_by_name(concurrently(self.table.spark, upserts)).dropna(
            subset="activity_date"
        )
        with self._becoming_exact():
            frontiers = self._frontiers()
            coverage_changes = self.read().where(
                cross_source.coverage_changed(frontiers)
            )
            keys = checkpointed(
                build_key_spine([affected, coverage_changes], activity.MART_KEYS)
            )
            self.table.replace_keys(
                self._compute_keys(keys, frontiers), activity.MART_KEYS, keys
            )
        return affected.groupBy(*activity.MART_KEYS).agg(
            F.sum("moved_out").alias("moved_out")
        )

    def _apply(self, source: Source, feed: DataFrame) -> DataFrame:
        """Upsert one feed and return the affected keys with their counts of moved-out records."""
        with self._landings[source].upserting(source.last_deliveries(feed)) as change:
            old, new = (
                build_activity({source: rows})
                for rows in (change.old_rows, change.new_rows)
            )
            return checkpointed(activity.find_affected_keys(old, new))

    def _activity(self, days: Days | None = None) -> DataFrame:
        return build_activity(
            {source: table.read(days) for source, table in self._landings.items()}
        )

    def _frontiers(self) -> Frontiers:
        lookups = {s.name: self._landings[s].latest_day for s in (COMPLAINTS, CRASHES)}
        latest_days = concurrently(self.table.spark, lookups.values())
        return cross_source.frontiers_from_latest_days(
            dict(zip(lookups, latest_days, strict=True))
        )

    def _compute_days(self, days: Days, frontiers: Frontiers) -> DataFrame:
        rollup = activity.daily_rollup(self._activity(days))
        return cross_source.cross_source_daily(rollup, frontiers)

    def _compute_keys(self, keys: DataFrame, frontiers: Frontiers) -> DataFrame:
        rows = self._compute_days(
            collect_distinct_days(keys, "activity_date"), frontiers
        )
        return semi_join_on_keys(rows, keys, activity.MART_KEYS)

    def _compute_all(self) -> DataFrame:
        versions = self._positions()
        rollup = cross_source.build_dated_rollup(self._activity())
        load_times = rollup.select("source_name", "activity_date", "last_loaded_at")
        self._load_times.restart(versions, load_times)
        return cross_source.cross_source_daily(rollup)

    def _replace_days(self, days: set[date | None]) -> None:
        frontiers = self._frontiers()
        coverage_changes = self.read().where(cross_source.coverage_changed(frontiers))
        days = (days - {None}) | collect_distinct_days(
            coverage_changes, "activity_date"
        )
        self.table.replace_days(days, self._compute_days(days, frontiers))


def _table_ids(versions: Mapping[str, TableVersion]) -> dict[str, str | None]:
    return {name: version.table_id for name, version in versions.items()}
