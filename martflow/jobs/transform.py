"""Publish models as tables and views, run data quality checks, and signal the marts that pass."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from martflow.jobs.marts import CrossSourceMart, DailyMart, MaterializedMart
from martflow.models import daily, staging
from martflow.operators.checks import REPORT_SCHEMA, Expectations
from martflow.operators.reshape import union_by_name
from martflow.session import create_small_df
from martflow.sinks.journal import Journal
from martflow.sinks.signals import Signal
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS
from martflow.sources.source import Source

log = logging.getLogger(__name__)

MART_SCHEMA = "marts"


def landing_expectations(source: Source) -> Expectations:
    """Return landing table checks: a unique non-null key and, if promoted, a non-null event time."""
    event_time_columns = (
        [source.day_field] if source.day_field in dict(source.promoted) else []
    )
    return Expectations(
        unique=[source.key_column], not_null=[source.key_column, *event_time_columns]
    )


def publish_staging(source: Source, landing_df: DataFrame) -> dict[str, Expectations]:
    """Register a source's staging temp view, and return its checks keyed by view name."""
    view = staging.get_staging_view(source)
    key = source.key_column
    view.build(landing_df).createOrReplaceTempView(view.name)
    return {view.name: Expectations([key], not_null=[key, *view.required])}


def check_tables(warehouse: Warehouse, checks: Mapping[str, Expectations]) -> DataFrame:
    """Return a report with one row per check for each named table or view."""
    reports = [
        expectations.report(warehouse.spark.table(name), name.rpartition(".")[2])
        for name, expectations in checks.items()
    ]
    return (
        union_by_name(reports)
        if reports
        else create_small_df(warehouse.spark, [], REPORT_SCHEMA)
    )


def build_warehouse(
    warehouse: Warehouse,
    landing_dfs: Mapping[Source, DataFrame],
    schema: str = MART_SCHEMA,
) -> DataFrame:
    """Register the landing and staging temp views, and publish the daily mart in ``schema``.

    Returns one row per declared check. All models are built and all checks run, even if some
    checks fail.
    """
    spark = warehouse.spark
    checks = {}
    for source, df in landing_dfs.items():
        df.createOrReplaceTempView(source.table)
        checks[source.table] = landing_expectations(source)
        checks |= publish_staging(source, spark.table(source.table))

    mart = DailyMart(warehouse)
    mart.table.overwrite(
        daily.complaints_daily(spark.table(staging.VIEWS[COMPLAINTS].name))
    )
    table_name = warehouse.publish(mart.table, schema, mart.name)
    checks[table_name] = Expectations(not_null=mart.expectations().not_null)
    return signal_if_passed(warehouse, mart, check_tables(warehouse, checks))


def check_daily_mart(warehouse: Warehouse) -> DataFrame:
    """Check the stored complaints and their mart for null keys, duplicate keys and null dates."""
    landing_df = warehouse.landing(COMPLAINTS).records()
    mart = DailyMart(warehouse)
    reports = [
        landing_expectations(COMPLAINTS).report(landing_df, COMPLAINTS.table),
        mart.expectations().report(mart.read(), mart.name),
    ]
    return signal_if_passed(warehouse, mart, union_by_name(reports))


def check_cross_source_mart(warehouse: Warehouse) -> DataFrame:
    """Check the cross-source mart's key, boroughs and coverage rules, and for negative values."""
    mart = CrossSourceMart(warehouse)
    return signal_if_passed(
        warehouse, mart, mart.expectations().report(mart.read(), mart.name)
    )


def publish_and_check(
    warehouse: Warehouse, mart: MaterializedMart, schema: str = MART_SCHEMA
) -> DataFrame:
    """Publish a mart, check the published table, and signal the mart if it passes."""
    table_name = warehouse.publish(mart.table, schema, mart.name)
    return signal_if_passed(
        warehouse, mart, check_tables(warehouse, {table_name: mart.expectations()})
    )


def catch_up_and_check(warehouse: Warehouse, mart: MaterializedMart) -> DataFrame:
    """Bring a mart up to date, check it, and signal it if it passes.

    No check compares rows across days, so if the previous run passed, only the rewritten days are
    checked. After a failed check or an interrupted run, all days are checked.
    """
    check_journal = Journal(mart.table.folder / "_verdicts")
    last_run_passed = check_journal.last()
    check_journal.append(False)
    days = mart.catch_up()
    df = mart.table.read(days) if last_run_passed and days else mart.read()
    report = signal_if_passed(
        warehouse, mart, mart.expectations().report(df, mart.name)
    )
    check_journal.append(all(result.passed for result in report.collect()))
    return report


def run_checks(report: DataFrame) -> DataFrame:
    """Eagerly evaluate a report with one row per check, and log any failures."""
    results = report.collect()
    for model, column, check, row_count, failures, passed in results:
        if not passed:
            log.warning(
                "%s: %s fails %s %d times in %d rows",
                model,
                column,
                check,
                failures,
                row_count,
            )
    return create_small_df(report.sparkSession, results, REPORT_SCHEMA)


def signal_if_passed(
    warehouse: Warehouse, mart: MaterializedMart, report: DataFrame
) -> DataFrame:
    """Evaluate a report, and signal the mart if it exists and all checks pass."""
    report = run_checks(report)
    if mart.table.exists() and all(result.passed for result in report.collect()):
        warehouse.signals.send(Signal(mart.name))
    return report
