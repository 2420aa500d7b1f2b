from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martflow.jobs.backfill import backfill
from martflow.jobs.ingest import NoUsableKeysError, LoadOutcome, ingest, ingest_all
from martflow.jobs.ledger import AuditedLoad
from martflow.jobs.routing import write_partitioned_by_field, validate_feed
from martflow.operators.intervals import Interval
from martflow.operators.reshape import union_by_name
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS, CRASHES, NOISE, TRIPS
from tests.builders import (
    complaint,
    crash,
    list_data_files,
    landed,
    may,
    may_day,
    make_feed_batch,
)
from tests.compare import assert_tables_equal, collect_sorted_rows

FIRST_DAY = Interval(may(1), may(2))


def signalled(warehouse, *columns):
    return collect_sorted_rows(warehouse.signals.read(), *(columns or ["asset"]))


def test_latest_delivery_in_interval_replaces_entire_row(warehouse):
    seed = landed(COMPLAINTS, complaint("a", closed_date=may(1, 11)), complaint("b"))
    feed = make_feed_batch(
        2,
        complaint("a", updated=may(1, 20), status="newer version, fetched first"),
        complaint("a", updated=may(1), status="reopened"),
        complaint("a", updated=may(2), status="outside"),
    )
    for _ in range(2):
        report = ingest(warehouse, COMPLAINTS, feed, FIRST_DAY, seed)
        assert (report.outcome, report.rows_keyed, report.rows_merged) == (
            LoadOutcome.LOADED,
            2,
            1,
        )
        stored_df = warehouse.landing(COMPLAINTS).records()
        assert collect_sorted_rows(stored_df, "status", "closed_date") == [
            (None, None),
            ("reopened", None),
        ]


@pytest.mark.parametrize(
    "source, updated, outcome",
    [
        (COMPLAINTS, may(1), LoadOutcome.STALE),
        (replace(COMPLAINTS, min_new_rows=2), may(1, 1), LoadOutcome.STALE),
        (replace(NOISE, soft_fail=True), may(1), LoadOutcome.SKIPPED),
    ],
)
def test_failed_freshness_gate_skips_load_and_signal(
    warehouse, source, updated, outcome
):
    feed = make_feed_batch(1, complaint("a", updated=updated))
    assert ingest(warehouse, source, feed, FIRST_DAY).outcome is outcome
    assert warehouse.landing(source).records().count() == 0
    assert signalled(warehouse) == []


def test_empty_load_emits_signal(warehouse):
    ingest(
        warehouse,
        NOISE,
        make_feed_batch(1, complaint("a", complaint_type="Litter")),
        FIRST_DAY,
    )
    assert signalled(warehouse, "asset", "row_count") == [("raw_noise", 0)]


def test_envelope_load_without_usable_keys_fails_before_writing(warehouse):
    feed = make_feed_batch(1, complaint(None))
    with pytest.raises(NoUsableKeysError, match="unique_key"):
        ingest(warehouse, NOISE, feed, FIRST_DAY, seed=landed(NOISE, complaint("a")))
    assert not Path(warehouse.folder.path).exists()
    assert ingest(warehouse, COMPLAINTS, feed, FIRST_DAY).outcome is LoadOutcome.LOADED


def test_ingest_all_isolates_source_failures(warehouse):
    blocked_source = replace(NOISE, name="blocked")
    Path(warehouse.landing(blocked_source).folder.create().path, "in the way").touch()
    feeds = {
        NOISE.feed: make_feed_batch(1, complaint("a")),
        TRIPS.feed: make_feed_batch(1, "{}").withColumn(
            "payload", F.raise_error("unreadable").cast("string")
        ),
    }
    expected = {
        blocked_source: LoadOutcome.FAILED,
        TRIPS: LoadOutcome.FAILED,
        CRASHES: LoadOutcome.INVALID,
        replace(NOISE, name="garbled", where_filter="?"): LoadOutcome.INVALID,
        replace(NOISE, name="keyless", key="number"): LoadOutcome.NO_KEYS,
        NOISE: LoadOutcome.LOADED,
    }
    reports = ingest_all(warehouse, list(expected), feeds, FIRST_DAY)
    assert {report.source: report.outcome for report in reports} == expected
    assert signalled(warehouse) == [("raw_noise",)]


def test_backfill_matches_sequential_daily_runs(spark, warehouse, tmp_path):
    feed = union_by_name(
        [
            make_feed_batch(
                1, complaint("a", updated=may(3, 1)), complaint("b", updated=may(1, 5))
            ),
            make_feed_batch(
                2, complaint("a", updated=may(1, 1)), complaint("b", updated=may(1, 4))
            ),
        ]
    )
    daily_warehouse = Warehouse.at(spark, tmp_path / "one_by_one")
    for day in (1, 2, 3):
        ingest(daily_warehouse, COMPLAINTS, feed, Interval(may(day), may(day + 1)))
    for _ in range(2):
        backfill(warehouse, COMPLAINTS, feed, may_day(1), may_day(3))
        assert_tables_equal(
            warehouse.landing(COMPLAINTS).read(),
            daily_warehouse.landing(COMPLAINTS).read(),
        )


def test_backfill_distinguishes_skipped_from_failed_days(warehouse):
    feed = make_feed_batch(
        1, crash("a", 1), crash(None, 2), crash("at the frontier", 4)
    )
    runs = backfill(warehouse, CRASHES, feed, may_day(1), may_day(5))
    outcomes = [report.outcome for report in runs.values()]
    assert outcomes == ["loaded", "no_keys", "loaded", "skipped", "skipped"]
    manifest = warehouse.manifest([CRASHES, NOISE]).drop("landed_at")
    assert collect_sorted_rows(manifest) == [
        ("crashes", may(1), may(2)),
        ("crashes", may(3), may(4)),
    ]
    assert collect_sorted_rows(
        warehouse.landing(CRASHES).records(), "collision_id"
    ) == [("a",)]


@pytest.mark.parametrize("table_was_written", [False, True])
def test_interrupted_load_resumes_with_correct_counts(warehouse, table_was_written):
    landing = warehouse.landing(CRASHES)
    landing.create(landed(CRASHES, crash("old", 1)))
    first_batch = make_feed_batch(2, crash("old", 2), crash("a", 2), crash("a", 2))
    feed = union_by_name(
        [
            first_batch,
            make_feed_batch(3, crash("b", 3)),
            make_feed_batch(4, "broken"),
            make_feed_batch(5, crash("b", 5)),
        ]
    )
    AuditedLoad(warehouse, CRASHES, first_batch).run()

    interrupted_load = AuditedLoad(warehouse, CRASHES, feed)
    interrupted_load.draft(through=datetime(2026, 6, 4))
    if table_was_written:
        interrupted_load.write_table()
    assert interrupted_load.ledger().count() == 1

    resumed_load = AuditedLoad(warehouse, CRASHES, feed)
    resumed_load.run()
    entries = [entry[1:] for entry in collect_sorted_rows(resumed_load.ledger())]
    assert entries == [(3, 1, 1, 2), (1, 1, 0, 3), (1, 0, 0, 3), (1, 0, 1, 3)]
    stored_rows = collect_sorted_rows(landing.records(), "collision_id", "freshness_at")
    assert stored_rows == [("a", may(2)), ("b", may(5)), ("old", may(2))]

    files = list_data_files(warehouse.folder.path)
    AuditedLoad(warehouse, CRASHES, feed).run()
    assert list_data_files(warehouse.folder.path) == files


def test_validation_routes_each_delivery_once_and_signals_only_if_all_valid(warehouse):
    valid_record = complaint("a")
    invalid_records = [
        "{",
        complaint(""),
        complaint("b", None),
        complaint("c", complaint_type=None),
    ]
    feed = make_feed_batch(1, valid_record, *invalid_records)
    accepted_df, quarantined_df = validate_feed(warehouse, COMPLAINTS, feed.union(feed))
    assert collect_sorted_rows(accepted_df, "delivery_id") == [(1000,)]
    reasons = [
        reason
        for _, reason in collect_sorted_rows(quarantined_df, "delivery_id", "reason")
    ]
    assert reasons == ["malformed", "no_key", "no_event_time", "no_type"]
    assert signalled(warehouse) == []

    accepted_df, quarantined_df = validate_feed(
        warehouse, COMPLAINTS, make_feed_batch(1, valid_record)
    )
    assert (accepted_df.count(), quarantined_df.count()) == (1, 0)
    assert signalled(warehouse) == [("validated_complaint_feed",)]


def test_partitioned_write_avoids_value_collisions_and_applies_updates(warehouse):
    types = [None, "", "__HIVE_DEFAULT_PARTITION__", "A/b", "a/b", "a/b ", "100%"]
    feed = make_feed_batch(
        1,
        *[complaint(str(key), complaint_type=value) for key, value in enumerate(types)]
    )
    stored_df = write_partitioned_by_field(
        warehouse.folder, COMPLAINTS, feed, "complaint_type"
    )
    assert [
        value
        for _, value in collect_sorted_rows(stored_df, "unique_key", "complaint_type")
    ] == types
    assert len(list(warehouse.folder.names())) == len(types)

    updated_feed = feed.union(make_feed_batch(2, complaint("0", complaint_type="")))
    stored_df = write_partitioned_by_field(
        warehouse.folder, COMPLAINTS, updated_feed, "complaint_type"
    )
    assert [
        value
        for _, value in collect_sorted_rows(stored_df, "unique_key", "complaint_type")
    ] == ["", *types[1:]]
