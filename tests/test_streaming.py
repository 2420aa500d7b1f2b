"""Test streams with out-of-order batches, duplicate batches and failures between writes."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from martflow.jobs.end_to_end import start_refresh_stream
from martflow.jobs.ingest import apply_feed
from martflow.jobs.marts import CrossSourceMart, DailyMart
from martflow.jobs.transform import catch_up_and_check
from martflow.operators.reshape import union_by_name
from martflow.sinks.signals import Signal
from martflow.sinks.table import DatePartitionedTable
from martflow.sources.city import COMPLAINTS, CRASHES, NOISE
from martflow.sources.tables import FEED_SCHEMA, SCHEMAS
from martflow.streaming import landing
from martflow.streaming.batches import for_each_batch, read_inbox
from martflow.streaming.monitors import AlertDigest, ArrivalMonitor
from martflow.streaming.replay import replay
from martflow.streaming.triggers import on_signal
from tests.builders import (
    attempt,
    complaint,
    crash,
    make_df,
    may,
    may_day,
    make_feed_batch,
)
from tests.compare import collect_sorted_rows


class Inbox:
    def __init__(self, warehouse, name, schema=FEED_SCHEMA):
        self.folder = warehouse.folder / "inbox" / name
        self.stream = read_inbox(self.folder, schema, max_bytes_per_batch=1)

    def deliver(self, *batches):
        for batch in batches:
            batch.coalesce(1).write.mode("append").parquet(self.folder.path)


def run_with_summary_write_failure(monkeypatch, start_query):
    """Run a streaming query with a failure injected after its first write, then restart it."""

    def fail_write(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(DatePartitionedTable, "replace_days", fail_write)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_upsert_keeps_latest_delivery_in_any_order_and_overrides_later_landed_row(
    warehouse,
):
    table = warehouse.landing(NOISE)
    table.create(
        NOISE.last_deliveries(make_feed_batch(30, complaint("a"), complaint("b")))
    )
    inbox = Inbox(warehouse, "complaints")
    latest_batch = make_feed_batch(3, complaint("a", 3))
    inbox.deliver(latest_batch, make_feed_batch(2, complaint("a", 2)), latest_batch)
    landing.stream_upsert(warehouse, NOISE, inbox.stream).awaitTermination()
    event_days = collect_sorted_rows(table.read(), "unique_key", "event_day")
    assert event_days == [("a", may_day(3)), ("b", may_day(1))]
    assert warehouse.signals.read().count() == 3


def test_updated_record_is_removed_from_old_date_after_restart(warehouse, monkeypatch):
    inbox = Inbox(warehouse, "complaints")

    def start_query():
        return landing.stream_complaints_daily(warehouse, inbox.stream)

    inbox.deliver(make_feed_batch(1, complaint("a", 1)))
    start_query().awaitTermination()
    assert collect_sorted_rows(DailyMart(warehouse).read(), "complaint_date") == [
        (may_day(1),)
    ]
    inbox.deliver(make_feed_batch(2, complaint("a", 2)))
    run_with_summary_write_failure(monkeypatch, start_query)
    assert collect_sorted_rows(DailyMart(warehouse).read(), "complaint_date") == [
        (may_day(2),)
    ]


def test_either_source_refreshes_marts_while_other_is_idle(warehouse):
    complaints = Inbox(warehouse, "complaints")
    crashes = Inbox(warehouse, "crashes")
    streams = {COMPLAINTS.feed: complaints.stream, CRASHES.feed: crashes.stream}

    def refresh_counts(inbox, batch):
        inbox.deliver(batch)
        landing.stream_refresh_marts(warehouse, streams).awaitTermination()
        mart_df = CrossSourceMart(warehouse).read()
        return collect_sorted_rows(
            mart_df, "complaint_count", "crash_count", "noise_count"
        )

    assert refresh_counts(crashes, make_feed_batch(1, crash("a", 1))) == [
        (None, 1, None)
    ]
    assert refresh_counts(complaints, make_feed_batch(1, complaint("a", 2))) == [
        (0, 1, 0),
        (1, None, 1),
    ]
    assert DailyMart(warehouse).read().count() == 1
    assert warehouse.signals.counts() == {
        "complaints_daily": 2,
        "cross_source_daily": 2,
    }


def test_checks_only_rewritten_days_unless_previous_check_failed(warehouse):
    def ingest_and_check(fetched_on, *records):
        apply_feed(warehouse, COMPLAINTS, make_feed_batch(fetched_on, *records))
        rows_checked = (
            catch_up_and_check(warehouse, DailyMart(warehouse)).first().rows_checked
        )
        return rows_checked, warehouse.signals.counts()["complaints_daily"]

    assert ingest_and_check(1, complaint("a", 1), complaint("b", 2)) == (2, 1)
    assert ingest_and_check(2, complaint("undated", None)) == (1, 1)
    assert ingest_and_check(3, complaint("c", 3)) == (4, 1)


def test_signal_refreshes_both_marts_and_signals_those_passing_checks(spark, warehouse):
    def send_and_refresh(*signals):
        warehouse.signals.send(*signals)
        start_refresh_stream(warehouse, "signalled").awaitTermination()
        signal_counts = warehouse.signals.counts()
        return signal_counts["complaints_daily"], signal_counts["cross_source_daily"]

    apply_feed(
        warehouse,
        COMPLAINTS,
        make_feed_batch(1, complaint("a", 1), complaint("undated", None)),
    )
    assert send_and_refresh() == (0, 0)
    assert send_and_refresh(Signal(CRASHES.asset, row_count=0)) == (0, 1)
    assert send_and_refresh() == (0, 1)
    table_names = [
        "signalled.complaints_daily",
        "signalled.cross_source_daily",
        "stage_crashes",
    ]
    assert [spark.table(name).count() for name in table_names] == [2, 1, 0]


def test_late_alert_updates_its_window_without_double_counting(warehouse, monkeypatch):
    schema = SCHEMAS["task_attempts"]
    inbox = Inbox(warehouse, "attempts", schema)
    digest = AlertDigest(warehouse)
    inbox.deliver(
        make_df(schema, attempt(1, 5)), make_df(schema, attempt(1, 5), attempt(2, 3))
    )
    run_with_summary_write_failure(monkeypatch, lambda: digest.follow(inbox.stream))
    assert collect_sorted_rows(digest.read()) == [("job", may(2), 2, may(2, 0, 3), 1)]


def test_arrivals_are_deduplicated_across_batches_and_restarts(warehouse, monkeypatch):
    inbox = Inbox(warehouse, "crashes")
    monitor = ArrivalMonitor(warehouse)
    later_batch = make_feed_batch(9, crash("a", 1), crash("b", 2), "broken")
    inbox.deliver(later_batch, later_batch.union(make_feed_batch(8, crash(None, 1))))
    feeds = {CRASHES: inbox.stream}
    run_with_summary_write_failure(monkeypatch, lambda: monitor.follow(feeds))
    june_8 = datetime(2026, 6, 8)
    june_9 = datetime(2026, 6, 9)
    assert collect_sorted_rows(monitor.read().drop("feed_table")) == [
        (None, 1, june_9, june_9, False),
        (may_day(1), 2, june_8, june_9, False),
        (may_day(2), 1, june_9, june_9, True),
    ]


def test_subscriber_runs_once_for_any_subscribed_assets(warehouse):
    runs = []

    def send_and_count_runs(*assets):
        warehouse.signals.send(*map(Signal, assets))
        on_signal(
            warehouse, "test", ["a", "b"], lambda: runs.append(1)
        ).awaitTermination()
        return len(runs)

    assert send_and_count_runs("other") == 0
    assert send_and_count_runs("b") == 1
    assert send_and_count_runs() == 1
    assert send_and_count_runs("a", "b") == 2


def test_replay_delivers_each_row_exactly_once_across_batches(warehouse):
    feed = union_by_name(make_feed_batch(day, "{}", "{}") for day in range(1, 7))
    batches = []

    def collect_batch(batch):
        batches.append(collect_sorted_rows(batch))

    def start_queries(streams):
        return [for_each_batch(warehouse, "test", streams["feed"], collect_batch)]

    replay(warehouse.folder / "inbox", {"feed": feed}, "fetched_at", start_queries)
    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == collect_sorted_rows(feed)


def test_replay_splits_single_partition_into_multiple_files(spark, warehouse):
    feed = spark.range(25_000, numPartitions=1).selectExpr(
        "id", "TIMESTAMP_NTZ'2026-05-01' AS at"
    )
    replay(warehouse.folder / "inbox", {"feed": feed}, "at", lambda streams: [])
    inbox_df = spark.read.parquet((warehouse.folder / "inbox" / "feed").path)
    rows_per_file = collect_sorted_rows(
        inbox_df.groupBy("_metadata.file_name").count(), "count"
    )
    assert rows_per_file == [(5_000,), (10_000,), (10_000,)]
    assert collect_sorted_rows(inbox_df, "id") == collect_sorted_rows(feed, "id")
