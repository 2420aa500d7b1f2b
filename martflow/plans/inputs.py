"""Input tables, default date range and warehouse setup shared by all plans."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martflow.models import activity, cross_source
from martflow.models.staging import stage_complaints
from martflow.operators.intervals import Interval
from martflow.session import concurrently, create_workspace
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS, PRIMARY_FEED_SOURCES
from martflow.sources.source import Source
from martflow.sources.tables import read_table

# Default date range that plans load and report on.
FIRST_DAY = date(2026, 5, 1)
LAST_DAY = date(2026, 7, 10)
PERIOD = Interval.of_days(FIRST_DAY, LAST_DAY)


@dataclass(frozen=True)
class PlanInputs:
    """Access to the tables in ``data_dir``, shared upstream models and the target warehouse."""

    spark: SparkSession
    data_dir: str
    warehouse: Warehouse | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def landed(self, source: Source) -> DataFrame:
        return self.table(source.table)

    def feed(self, source: Source) -> DataFrame:
        return self.table(source.feed)

    def feeds(
        self, sources: Iterable[Source] = PRIMARY_FEED_SOURCES
    ) -> dict[str, DataFrame]:
        return {source.feed: self.feed(source) for source in sources}

    def complaints(self) -> DataFrame:
        return stage_complaints(self.landed(COMPLAINTS))

    def activity(self) -> DataFrame:
        return activity.build_activity(
            {source: self.landed(source) for source in activity.SOURCES}
        )

    def delivered_activity(self) -> DataFrame:
        feeds = {source: self.feed(source) for source in activity.SOURCES}
        return activity.delivered_activity(feeds)

    def rollup(self) -> DataFrame:
        return cross_source.build_dated_rollup(self.activity())

    def rollups_around_load(self) -> list[DataFrame]:
        """Return the dated rollups before and after applying the feeds."""

        def build_updated_rollup() -> DataFrame:
            activity_df = activity.build_updated_activity(
                self.activity(), self.delivered_activity()
            )
            return cross_source.build_dated_rollup(activity_df)

        return concurrently(self.spark, [self.rollup, build_updated_rollup])

    def cross_source_mart(self) -> DataFrame:
        return cross_source.drop_metadata_columns(
            cross_source.cross_source_daily(self.rollup())
        )

    def warehouse_with(self, *sources: Source) -> Warehouse:
        """Return the given or a new warehouse, seeding any missing tables for ``sources``."""
        warehouse = self.warehouse or Warehouse(create_workspace(self.spark))
        seed_tasks = [
            partial(warehouse.landing(s).create, self.landed(s)) for s in sources
        ]
        concurrently(self.spark, seed_tasks)
        return warehouse
