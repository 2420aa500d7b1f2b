"""Backfill scheduled intervals in one batch, with the same result as running them in order."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import window_start
from martflow.jobs.ingest import LoadReport, LoadOutcome, cache_parsed_feed
from martflow.operators.freshness import evaluate_freshness_gate
from martflow.operators.intervals import Interval
from martflow.operators.turnover import TURNOVER_COLUMNS, compute_key_turnover
from martflow.session import checkpointed, create_small_df
from martflow.sinks.signals import Signal
from martflow.sinks.warehouse import Warehouse
from martflow.sources.source import ARRIVAL_ORDER, HAS_KEY, MATCHES_FILTER, Source

log = logging.getLogger(__name__)


def backfill(
    warehouse: Warehouse,
    source: Source,
    feed: DataFrame,
    first: date,
    last: date,
    seed: DataFrame | None = None,
) -> dict[Interval, LoadReport]:
    """Load each scheduled interval from ``first`` through ``last`` and return a report per run.

    A missing landing table is initialized from ``seed`` if given, otherwise created empty.
    """
    if seed is not None:
        warehouse.landing(source).create(seed)
    with cache_parsed_feed(feed, [source]) as parsed_df:
        plan = Backfill.plan(source, parsed_df, first, last)
        plan.load(warehouse)
    return plan.runs


@dataclass(frozen=True)
class Backfill:
    """The scheduled runs of a date range and their expected outcomes, loaded in one upsert."""

    source: Source
    feed: DataFrame
    span: Interval
    runs: dict[Interval, LoadReport]

    @classmethod
    def plan(cls, source: Source, feed: DataFrame, first: date, last: date) -> Backfill:
        date_range = Interval.of_days(first, last)
        freshness_df = evaluate_freshness_gate(
            source.deliveries(feed),
            source.freshness_column,
            date_range,
            source.step,
            [source.min_new_rows],
            extracted=F.col(MATCHES_FILTER),
            keyed=F.col(HAS_KEY),
        )
        runs = {}
        for row in sorted(freshness_df.collect()):
            run = Interval(row.interval_start, row.interval_start + source.step)
            runs[run] = LoadReport.expected(
                source, row.is_fresh, row.extracted, row.keyed
            )
        return cls(source, feed, date_range, runs)

    def report(self, existing_df: DataFrame) -> DataFrame:
        """Return one row per run with its outcome and key turnover against ``existing_df``.

        The result is materialized eagerly, so it stays valid after that table is loaded.
        """
        rows = [
            (run.start, r.is_fresh, r.outcome.value, r.rows_extracted, r.rows_keyed)
            for run, r in self.runs.items()
        ]
        schema = """
            interval_start timestamp_ntz, is_fresh boolean, outcome string, rows_extracted bigint,
            rows_keyed bigint
        """
        keyed_df = self._extracted().withColumn("interval_start", self._run_start())
        turnover_df = compute_key_turnover(
            keyed_df, existing_df, self.source.key_column, "interval_start"
        )
        runs_df = create_small_df(existing_df.sparkSession, rows, schema)
        return runs_df.join(checkpointed(turnover_df), "interval_start", "left").fillna(
            0, list(TURNOVER_COLUMNS)
        )

    def load(self, warehouse: Warehouse) -> None:
        """Upsert the latest record per key, by run then arrival, and signal each loaded run."""
        landing = warehouse.landing(self.source)
        if any(report.rows_keyed for report in self.runs.values()):
            order_by = [self._run_start(), *ARRIVAL_ORDER]
            landing.upsert(self.source.latest(self._extracted(), order_by))
        landing.create()
        loaded_runs = [
            run
            for run, report in self.runs.items()
            if report.outcome is LoadOutcome.LOADED
        ]
        warehouse.signals.send(
            *[Signal(self.source.asset, run.start, run.end) for run in loaded_runs]
        )

        name = self.source.name
        outcome_counts = Counter(report.outcome.value for report in self.runs.values())
        log.info("%s: backfill ended with %s", name, dict(outcome_counts))
        for run, report in self.runs.items():
            if report.outcome.needs_attention:
                log.warning(
                    "%s: the run from %s ended %s", name, run.start, report.outcome
                )

    def _extracted(self) -> DataFrame:
        # If a run passes the freshness check, all earlier runs pass it too.
        fresh_run_ends = [
            run.end for run, report in self.runs.items() if report.is_fresh
        ]
        if not fresh_run_ends:
            return self.source.extract(self.feed).limit(0)
        return self.source.extract(
            self.feed, Interval(self.span.start, max(fresh_run_ends))
        )

    def _run_start(self) -> Column:
        return window_start(
            F.col(self.source.freshness_column), self.source.step, self.span.start
        )
