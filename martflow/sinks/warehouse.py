"""The warehouse: a root folder for landing tables, marts, signals and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.files import Folder, safe_name
from martflow.operators.reshape import union_with_label
from martflow.sinks import catalog
from martflow.sinks.landing import LandingTable
from martflow.sinks.signals import SignalStore
from martflow.sinks.table import DatePartitionedTable, Grain, SummaryTable
from martflow.sources.source import Source


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables under ``folder``. New tables are partitioned by ``grain``."""

    folder: Folder
    grain: Grain = "day"

    @classmethod
    def at(cls, spark: SparkSession, path: str, grain: Grain = "day") -> Warehouse:
        return cls(Folder(spark, str(path)), grain)

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def signals(self) -> SignalStore:
        return SignalStore(self.folder / "signals")

    def landing(self, source: Source) -> LandingTable:
        """Return the source's landing table, stored at ``<schema>/records``.

        Sources may share an asset but never a table, so the folder name is suffixed with the source
        name when the source does not use its default target schema.
        """
        name = (
            "records"
            if _has_default_target_schema(source)
            else safe_name(f"records_{source.name}")
        )
        folder = self.folder / safe_name(source.target_schema) / name
        return LandingTable(folder, source, self.grain)

    def table(
        self, name: str, schema: str, day_column: str, grain: Grain | None = None
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.folder / name, schema, day_column, grain or self.grain
        )

    def summary(
        self, name: str, schema: str, day_column: str, grain: Grain | None = None
    ) -> SummaryTable:
        return SummaryTable(self.folder / name, schema, day_column, grain or self.grain)

    def manifest(self, sources: Iterable[Source]) -> DataFrame:
        """Return the intervals loaded for the sources, using the ``load_manifest`` schema.

        For a multi-site service, an interval appears once for each site that loaded it.
        """
        loads_df = self.signals.read().dropna(subset="interval_start")
        columns = [
            "interval_start",
            "interval_end",
            F.col("sent_at").alias("landed_at"),
        ]
        by_source = {
            s.name: loads_df.where(F.col("asset") == s.asset).select(*columns)
            for s in sources
        }
        return union_with_label("source_name", by_source)

    def publish(self, table: DatePartitionedTable, schema: str, name: str) -> str:
        """Register a table and its partitions in the catalog, and return its qualified name.

        If another warehouse has already registered that name, it is repointed to this table.
        """
        qualified_name = self._in_schema(
            f"{catalog.to_catalog_identifier(schema)}.{catalog.to_catalog_identifier(name)}"
        )
        catalog.publish_table(table, qualified_name)
        return qualified_name

    def publish_landing(self, source: Source, name: str | None = None) -> str:
        """Register a source's current records in the catalog, by default as ``target_table``."""
        name = self._in_schema(name or self.table_names([source])[source])
        catalog.publish_landing(self.landing(source), name)
        return name

    def compact(self, source: Source) -> None:
        """Compact a source's landing table and refresh its catalog entry if it is published."""
        landing = self.landing(source)
        name = self.table_names([source])[source]
        landing.compact()
        if catalog.is_published_as(name, landing):
            catalog.publish_landing(landing, name)

    @staticmethod
    def table_names(sources: Sequence[Source]) -> dict[Source, str]:
        """Map each source to its ``target_table``, suffixing later names that would collide."""
        names = {}
        for source in sorted(
            sources, key=lambda source: not _has_default_target_schema(source)
        ):
            name = f"{catalog.to_catalog_identifier(source.target_schema)}.records"
            suffix = f"_{catalog.to_catalog_identifier(safe_name(source.name))}"
            names[source] = name + suffix if name in names.values() else name
        return names

    def stream_checkpoint(self, name: str) -> str:
        return (self.folder / "streams" / safe_name(name)).path

    def _in_schema(self, qualified_name: str) -> str:
        schema = qualified_name.partition(".")[0]
        path = (self.folder / "schemas" / schema).path
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :path", {"path": path}
        )
        return qualified_name


def _has_default_target_schema(source: Source) -> bool:
    return source.target_schema == f"raw_{source.name}"
