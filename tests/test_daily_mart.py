from datetime import date, timedelta

import pytest

from martflow.jobs.end_to_end import load_complaints_daily
from martflow.jobs.ingest import apply_feed
from martflow.jobs.marts import DailyMart
from martflow.jobs.transform import build_warehouse
from martflow.models import daily, revisions
from martflow.models.staging import stage_complaints
from martflow.operators.intervals import Interval
from martflow.operators.reshape import union_by_name
from martflow.sources.city import COMPLAINTS
from tests.builders import (
    complaint,
    list_data_files,
    landed,
    may,
    may_day,
    make_feed_batch,
    fail_during_partition_swap,
)
from tests.compare import assert_tables_equal, collect_sorted_rows

COUNT_COLUMNS = ("complaint_date", "complaint_count", "closed_count")
INITIAL_RECORDS = [
    complaint("closes", 2),
    complaint("moves", 3),
    complaint("idle", 4),
    complaint("last", 5),
]
REVISIONS = [
    complaint("closes", 2, closed_date=may(6)),
    complaint("moves", 5),
    complaint("late", 1),
]


def stage_records(*records):
    return stage_complaints(landed(COMPLAINTS, *records))


@pytest.fixture
def mart(warehouse):
    warehouse.landing(COMPLAINTS).create(landed(COMPLAINTS, *INITIAL_RECORDS))
    daily_mart = DailyMart(warehouse)
    daily_mart.build()
    return daily_mart


def test_computes_daily_metrics():
    closed_dates = [may(1, 10, minute) for minute in (1, 2, 10, 20)] + [None]
    due = may(1, 10, 10)
    records = [
        complaint(i, closed_date=closed, due_date=due)
        for i, closed in enumerate(closed_dates)
    ]
    (row,) = collect_sorted_rows(daily.complaints_daily(stage_records(*records)))
    assert row == (may_day(1), "QUEENS", "Noise", 5, 4, 6.0, pytest.approx(18.5), 0.25)


def test_groups_without_resolution_times_have_null_percentiles():
    still_open = complaint("a", status="Closed", due_date=may(1, 11))
    undated = complaint("b", None, closed_date=may(2), borough=" ")
    assert collect_sorted_rows(
        daily.complaints_daily(stage_records(still_open, undated))
    ) == [
        (None, None, "Noise", 1, 1, None, None, 0.0),
        (may_day(1), "QUEENS", "Noise", 1, 0, None, None, None),
    ]


def test_backlog_is_an_end_of_day_snapshot():
    complaints_df = stage_records(
        complaint("closed at midnight", 1, closed_date=may(3), due_date=may(2)),
        complaint("years old", created_date="2019-01-01", due_date="2019-02-01"),
        complaint(
            "closed the same day", 2, closed_date=may(3) - timedelta(microseconds=1)
        ),
        complaint("closed before created", 3, closed_date=may(1)),
        complaint("undated", None),
    )
    backlog_df = daily.open_backlog(complaints_df, may_day(1), may_day(3))
    queens_rows = collect_sorted_rows(
        backlog_df.where("borough = 'QUEENS'").drop("borough")
    )
    assert queens_rows == [(may_day(1), 2, 1), (may_day(2), 2, 2), (may_day(3), 1, 1)]
    assert backlog_df.count() == 18


def test_refresh_recent_skips_older_days_and_drift_report_lists_them(warehouse, mart):
    feed = make_feed_batch(2, *REVISIONS)
    apply_feed(warehouse, COMPLAINTS, feed)
    for _ in range(2):
        mart.refresh_recent()
        counts = [
            (day.day, total, closed)
            for day, total, closed in collect_sorted_rows(mart.read(), *COUNT_COLUMNS)
        ]
        assert counts == [(2, 1, 0), (3, 1, 0), (4, 1, 0), (5, 2, 0)]
    drift_df = revisions.frozen_history_drift(
        landed(COMPLAINTS, *INITIAL_RECORDS), feed
    )
    expected = [
        (may_day(1), "missing"),
        (may_day(2), "stale"),
        (may_day(3), "orphaned"),
    ]
    assert collect_sorted_rows(drift_df, "complaint_date", "drift") == expected


def test_catch_up_matches_full_rebuild_and_skips_unchanged_partitions(warehouse, mart):
    unchanged_files = {
        name for name in list_data_files(mart.table.folder.path) if "05-04" in name
    }
    apply_feed(warehouse, COMPLAINTS, make_feed_batch(2, *REVISIONS[:2]))
    apply_feed(warehouse, COMPLAINTS, make_feed_batch(3, *REVISIONS[2:]))
    assert mart.catch_up() == set(map(may_day, (1, 2, 3, 5)))
    assert_tables_equal(
        mart.read(), daily.complaints_daily(stage_records(*INITIAL_RECORDS, *REVISIONS))
    )
    assert unchanged_files and unchanged_files <= list_data_files(
        mart.table.folder.path
    )
    assert mart.catch_up() == set()


def test_catch_up_restores_partitions_after_interrupted_rebuild(warehouse, mart):
    apply_feed(warehouse, COMPLAINTS, make_feed_batch(2, complaint("undated", None)))
    mart.catch_up()
    before = collect_sorted_rows(mart.read(), *COUNT_COLUMNS)
    fail_during_partition_swap(mart.build)
    assert mart.catch_up() == {None, *map(may_day, range(2, 6))}
    assert collect_sorted_rows(mart.read(), *COUNT_COLUMNS) == before
    assert mart.catch_up() == set()


def test_catch_up_does_not_lose_concurrent_upsert(warehouse, mart):
    with warehouse.landing(COMPLAINTS).upserting(
        COMPLAINTS.last_deliveries(make_feed_batch(2, *REVISIONS))
    ):
        assert mart.catch_up() == set()
    mart.catch_up()
    assert_tables_equal(
        mart.read(), daily.complaints_daily(stage_records(*INITIAL_RECORDS, *REVISIONS))
    )


def test_catch_up_after_compaction_refreshes_old_partition_of_moved_record(
    warehouse, mart
):
    apply_feed(warehouse, COMPLAINTS, make_feed_batch(2, complaint("moves", 9)))
    mart.catch_up()
    apply_feed(warehouse, COMPLAINTS, make_feed_batch(3, *REVISIONS))
    warehouse.compact(COMPLAINTS)
    mart.catch_up()
    assert_tables_equal(
        mart.read(), daily.complaints_daily(stage_records(*INITIAL_RECORDS, *REVISIONS))
    )


def test_apply_and_refresh_recovers_from_failure_after_upsert(warehouse, mart):
    feed = make_feed_batch(2, *REVISIONS)
    apply_feed(warehouse, COMPLAINTS, feed)
    mart.apply_and_refresh(feed)
    assert_tables_equal(
        mart.read(), daily.complaints_daily(stage_records(*INITIAL_RECORDS, *REVISIONS))
    )


def test_replay_matches_sequential_daily_refreshes(warehouse, mart):
    batches = [
        make_feed_batch(2, *REVISIONS, complaint("wanders", 6, borough="BRONX")),
        make_feed_batch(3, complaint("wanders", 20), complaint("next", 7)),
        make_feed_batch(
            4, complaint("wanders", 7), complaint("behind the stray date", 8)
        ),
        make_feed_batch(5, None),
    ]
    for feed in batches:
        apply_feed(warehouse, COMPLAINTS, feed)
        mart.refresh_recent()
    replayed_df = revisions.replay_daily_refreshes(
        landed(COMPLAINTS, *INITIAL_RECORDS), union_by_name(batches)
    )
    assert_tables_equal(replayed_df.drop("refreshed_on"), mart.read())
    refreshed_rows = collect_sorted_rows(
        replayed_df.dropna(subset="refreshed_on"), "complaint_date", "refreshed_on"
    )
    last_refresh_by_day = {5: 2, 6: 2, 7: 3, 20: 3}
    assert refreshed_rows == [
        (may_day(day), date(2026, 6, refresh_day))
        for day, refresh_day in last_refresh_by_day.items()
    ]


def test_mart_is_built_only_after_successful_load(warehouse):
    interval = Interval(may(1), may(2))
    load_complaints_daily(
        warehouse, make_feed_batch(1, complaint("a", updated=may(1))), interval
    )
    assert not DailyMart(warehouse).table.exists()
    assert warehouse.signals.read().count() == 0

    feed = make_feed_batch(2, complaint("a"), complaint("b", None))
    report = load_complaints_daily(warehouse, feed, interval)
    assert DailyMart(warehouse).read().count() == 2
    assert collect_sorted_rows(
        report.where("NOT passed"), "model", "column_name", "failures"
    ) == [
        ("complaints_daily", "complaint_date", 1),
        ("landed_complaints", "created_date", 1),
    ]


def test_mart_is_always_published_but_ready_signal_requires_passing_checks(
    spark, warehouse
):
    valid_df = landed(COMPLAINTS, complaint("a"))
    report = build_warehouse(
        warehouse, {COMPLAINTS: valid_df.union(valid_df)}, "announced"
    )
    assert collect_sorted_rows(report.where("NOT passed"), "check_name") == [
        ("unique",),
        ("unique",),
    ]
    assert collect_sorted_rows(
        spark.table("announced.complaints_daily"), "complaint_count"
    ) == [(2,)]
    assert warehouse.signals.read().count() == 0

    build_warehouse(warehouse, {COMPLAINTS: valid_df}, "announced")
    assert spark.table("stage_complaints").count() == 1
    assert collect_sorted_rows(warehouse.signals.read(), "asset") == [
        ("complaints_daily",)
    ]
