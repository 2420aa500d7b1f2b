"""Load a feed with a per-pull audit ledger, so that an interrupted load can be resumed."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.files import safe_name
from martflow.functions.clock import timestamp_literal
from martflow.operators.merge import semi_join_on_id
from martflow.operators.ordered import SlicedWindow
from martflow.operators.turnover import compute_key_turnover
from martflow.session import checkpointed
from martflow.sinks.journal import Journal
from martflow.sinks.partitions import overwrite_partitions
from martflow.sinks.warehouse import Warehouse
from martflow.sources.source import Source

LEDGER_SCHEMA = """
    fetched_at timestamp_ntz, rows_received bigint, keys_inserted bigint, keys_replaced bigint,
    table_rows bigint
"""


class AuditedLoad:
    """Applies a feed to an existing landing table and records each completed pull in a ledger.

    After a pull is upserted, its inserted keys cannot be distinguished from its replaced keys. Its
    ledger entry is therefore computed and saved as a draft first, then the table is written, and
    finally the ledger. The last two steps are idempotent, and a draft with no ledger entry tells
    the next run where to resume. Instances are stateless.
    """

    def __init__(self, warehouse: Warehouse, source: Source, feed: DataFrame) -> None:
        folder = warehouse.folder / "ledgers" / safe_name(source.name)
        self._source = source
        self._feed = feed
        self._spark = warehouse.spark
        self._landing = warehouse.landing(source)
        self._ledger = (folder / "ledger").create()
        self._drafts = folder / "drafts"
        self._journal = Journal(folder / "journal")

    def run(self) -> None:
        """Commit any draft left by an earlier run, then load all pulls missing from the ledger."""
        self._finish()
        self.draft()
        self._finish()

    def ledger(self) -> DataFrame:
        """Return the ledger, with one row per completed pull."""
        schema = f"{LEDGER_SCHEMA}, draft string"
        return self._spark.read.schema(schema).parquet(self._ledger.path).drop("draft")

    def draft(self, through: datetime | None = None) -> None:
        """Save draft entries for pending pulls, optionally only those fetched up to ``through``."""
        if self._open_draft():
            raise RuntimeError("an earlier draft has not been recorded yet")
        pulls = self._feed.groupBy("fetched_at").agg(
            F.count("*").alias("rows_received")
        )
        if through is not None:
            pulls = pulls.where(F.col("fetched_at") <= timestamp_literal(through))
        pending = checkpointed(pulls.join(self.ledger(), "fetched_at", "anti"))
        if not pending.isEmpty():
            draft_id = uuid.uuid4().hex
            self._entries(pending).write.parquet((self._drafts / draft_id).path)
            self._journal.append(draft_id)

    def write_table(self) -> None:
        """Upsert the pulls in the uncommitted draft, if there is one."""
        if draft_id := self._open_draft():
            batch = self._source.last_deliveries(
                self._rows_of(self._read_draft(draft_id))
            )
            self._landing.upsert(batch, any_order=True)

    def _finish(self) -> None:
        if draft_id := self._open_draft():
            self.write_table()
            entries = self._read_draft(draft_id).withColumn("draft", F.lit(draft_id))
            overwrite_partitions(entries, self._ledger, "draft", [draft_id])

    def _open_draft(self) -> str | None:
        draft_id = self._journal.last()
        return (
            None
            if draft_id is None or self._ledger.has(f"draft={draft_id}")
            else draft_id
        )

    def _read_draft(self, draft_id: str) -> DataFrame:
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(
            (self._drafts / draft_id).path
        )

    def _rows_of(self, pulls: DataFrame) -> DataFrame:
        """Return the feed rows of the given pulls, using their time range to prune the scan."""
        start, end = pulls.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        in_range = F.col("fetched_at").between(
            timestamp_literal(start), timestamp_literal(end)
        )
        return semi_join_on_id(self._feed.where(in_range), pulls, "fetched_at")

    def _entries(self, pulls: DataFrame) -> DataFrame:
        existing = self._landing.read()
        incoming = self._source.extract(self._rows_of(pulls), keep=["fetched_at"])
        turnover = compute_key_turnover(
            incoming, existing, self._source.key_column, "fetched_at"
        )
        entries = (
            pulls.join(turnover.drop("keys_final"), "fetched_at", "left")
            .fillna(0)
            .withColumn("table", F.lit(self._source.table))
        )
        window = SlicedWindow.of(entries, ["table"], ["fetched_at"])
        cumulative = window.annotate(
            totals={"table_rows": F.col("keys_inserted")}
        ).rows.drop("table")
        return cumulative.withColumn(
            "table_rows", F.col("table_rows") + existing.count()
        )
