import pytest
from pyspark.sql import functions as F

from martflow.jobs.end_to_end import (
    LoadFailed,
    load_cross_source_daily,
    check_idempotency,
)
from martflow.jobs.ingest import apply_feed
from martflow.jobs.marts import CrossSourceMart, DailyMart
from martflow.models import cross_source, mart_checks, readouts
from martflow.models.activity import SOURCES, build_activity
from martflow.models.staging import stage_crashes
from martflow.sinks.landing import LandingTable
from martflow.sources.city import COMPLAINTS, CRASHES, NOISE
from martflow.sources.tables import SCHEMAS
from tests.builders import (
    complaint,
    crash,
    make_df,
    landed,
    may,
    may_day,
    make_feed_batch,
    fail_during_partition_swap,
)
from tests.compare import assert_tables_equal, collect_sorted_rows

CRASH_RECORDS = [
    *[crash("a", 1, injured=1), crash("b", 1, injured=2)],
    *[crash("c", 3, injured=1), crash("d", 3, injured=None)],
    crash("e", 4, borough="nowhere"),
]


def build_rollup(complaints=(), crashes=(), noise=()):
    records = {COMPLAINTS: complaints, CRASHES: crashes, NOISE: noise}
    tables = {source: landed(source, *rows) for source, rows in records.items()}
    return cross_source.build_dated_rollup(build_activity(tables))


def collect_by_day(df, *columns):
    return {
        day.day: tuple(values)
        for day, *values in collect_sorted_rows(df, "activity_date", *columns)
    }


def rebuilt(warehouse):
    activity_df = build_activity(
        {source: warehouse.landing(source).read() for source in SOURCES}
    )
    return cross_source.cross_source_daily(cross_source.build_dated_rollup(activity_df))


@pytest.fixture(scope="module")
def rollup():
    complaints = [*map(complaint, range(6)), complaint("x", 2), complaint("y", 5)]
    return build_rollup(
        complaints, CRASH_RECORDS, [complaint(0), complaint("ahead", 6)]
    )


@pytest.fixture(scope="module")
def mart(rollup):
    return cross_source.drop_metadata_columns(cross_source.cross_source_daily(rollup))


def test_distinguishes_zero_uncovered_and_unreported_values(mart):
    assert collect_by_day(mart, *mart.columns[2:]) == {
        1: (6, True, 2, 3, 0, True, 1, True, 3.0, 2.0),
        2: (1, True, 0, 0, 0, True, 0, True, None, None),
        3: (0, True, 2, None, 0, True, 0, True, 0.0, None),
        4: (0, True, 1, 0, 0, True, 0, True, 0.0, None),
        5: (1, True, None, None, None, False, 0, True, None, None),
        6: (None, False, None, None, None, False, None, False, None, None),
    }


def test_every_null_ratio_has_a_reason(mart):
    assert collect_by_day(readouts.injury_ratio_null_reason(mart), "null_reason") == {
        1: (None,),
        2: ("no_crashes",),
        3: ("severity_unreported",),
        4: ("no_injuries",),
        5: ("crashes_uncovered",),
        6: ("crashes_uncovered",),
    }


def test_empty_source_has_no_coverage():
    mart = cross_source.cross_source_daily(
        build_rollup(crashes=[crash("a", 1, injured=1)])
    )
    assert collect_by_day(mart, "c311_covered", "complaints_per_crash") == {
        1: (False, None)
    }
    reasons_df = readouts.injury_ratio_null_reason(mart)
    assert collect_by_day(reasons_df, "null_reason") == {1: ("complaints_uncovered",)}


def test_days_not_fully_loaded_in_manifest_are_uncovered(rollup):
    load_intervals = [
        ("crashes", may(1), may(2), may(9)),
        ("crashes", may(3, 1), may(5), may(9)),
    ]
    manifest_df = make_df(SCHEMAS["load_manifest"], *load_intervals)
    mart = cross_source.build_mart_from_manifest(rollup, manifest_df)
    assert collect_by_day(mart.where("crashes_covered"), "crash_count") == {
        1: (2,),
        4: (1,),
    }
    assert mart_checks.find_invariant_violations(mart).count() == 0


def test_coverage_regions_group_consecutive_days_with_same_state(mart):
    assert collect_sorted_rows(
        readouts.coverage_regions(mart, overlap_days=4, uncovered_days=1)
    ) == [
        (may_day(1), may_day(4), "overlap", 4, 1, False),
        (may_day(5), may_day(5), "complaints_only", 1, 1, True),
        (may_day(6), may_day(6), "neither", 1, 1, False),
    ]


def test_checks_pass_on_valid_mart(mart, rollup):
    crashes_df = stage_crashes(landed(CRASHES, *CRASH_RECORDS))
    report = mart_checks.cross_source_expectations().report(mart, "m")
    assert all(row.passed for row in report.collect())
    assert mart_checks.find_casualty_total_mismatches(mart, crashes_df).count() == 0
    verdicts = collect_sorted_rows(mart_checks.reconcile(mart, rollup), "verdict")
    assert set(verdicts) == {("match",), ("uncovered",)}


def test_checks_detect_nulls_filled_with_zero(mart, rollup):
    invalid_df = mart.fillna(0).where(
        F.col("activity_date").isin(may_day(3), may_day(5))
    )
    assert collect_sorted_rows(
        mart_checks.find_invariant_violations(invalid_df), "activity_date", "rule_name"
    ) == [
        (may_day(3), "complaints_per_person_injured"),
        (may_day(5), "complaints_per_crash"),
        (may_day(5), "complaints_per_person_injured"),
        (may_day(5), "crash_count"),
    ]
    crashes_df = stage_crashes(landed(CRASHES, *CRASH_RECORDS))
    casualty_mismatches_df = mart_checks.find_casualty_total_mismatches(
        invalid_df, crashes_df
    )
    assert collect_sorted_rows(casualty_mismatches_df) == [
        (may_day(3), "QUEENS", "persons_injured", 0, None)
    ]
    mismatches_df = mart_checks.reconcile(invalid_df, rollup).where(
        "verdict = 'mismatch'"
    )
    assert collect_by_day(mismatches_df, "source_name") == {5: ("crashes",)}


@pytest.fixture
def stored(warehouse):
    """Return a materialized mart whose complaints were loaded later than its crashes."""
    apply_feed(
        warehouse, COMPLAINTS, make_feed_batch(20, complaint("a", 5), complaint("b", 9))
    )
    crashes_df = make_feed_batch(1, crash("vague", 1, borough=None)).union(
        make_feed_batch(2, crash("last", 4))
    )
    apply_feed(warehouse, CRASHES, crashes_df)
    mart = CrossSourceMart(warehouse)
    mart.refresh_loaded()
    return mart


def test_refresh_includes_late_crashes_and_zero_fills_newly_covered_days(
    warehouse, stored
):
    assert collect_by_day(stored.read(), "crash_count")[5] == (None,)
    apply_feed(
        warehouse,
        CRASHES,
        make_feed_batch(3, crash("late", 1, borough=None), crash("newest", 6)),
    )
    stored.refresh_loaded()
    assert collect_by_day(stored.read(), "crash_count") == {
        1: (2,),
        4: (1,),
        5: (0,),
        6: (1,),
        9: (None,),
    }
    assert_tables_equal(stored.read(), rebuilt(warehouse))


def test_catch_up_repairs_stale_key_missed_by_watermark_refresh(warehouse, stored):
    apply_feed(
        warehouse, CRASHES, make_feed_batch(3, crash("vague", 1, borough="BRONX"))
    )
    stored.refresh_loaded()
    assert collect_by_day(
        stored.read().where("borough = 'Unknown'"), "crash_count"
    ) == {1: (1,)}
    stored.catch_up()
    assert_tables_equal(stored.read(), rebuilt(warehouse))


def test_refresh_finds_new_loads_without_full_table_scan(
    warehouse, stored, monkeypatch
):
    apply_feed(
        warehouse,
        CRASHES,
        make_feed_batch(3, crash("late", 2), crash("undated", 2, crash_date=None)),
    )
    warehouse.compact(CRASHES)
    requested_days = []
    original_read = LandingTable.read

    def spy_read(landing, days=None):
        requested_days.append(days)
        return original_read(landing, days)

    with monkeypatch.context() as patch:
        patch.setattr(LandingTable, "read", spy_read)
        stored.refresh_loaded()
    # Partitions for days 4, 5 and 9 contain rows loaded at the watermarks. Day 1 was loaded earlier.
    assert None not in requested_days and requested_days[-1] == set(
        map(may_day, [2, 4, 5, 9])
    )
    assert collect_by_day(stored.read(), "crash_count")[2] == (1,)


def test_refresh_includes_table_created_after_initial_build(warehouse, stored):
    apply_feed(warehouse, NOISE, make_feed_batch(3, complaint("a", 3)))
    stored.refresh_loaded()
    assert collect_by_day(stored.read(), "noise_count")[3] == (1,)


def test_refresh_restores_year_partition_after_interrupted_swap(warehouse, stored):
    apply_feed(warehouse, CRASHES, make_feed_batch(3, crash("late", 2)))
    fail_during_partition_swap(stored.refresh_loaded)
    assert stored.read().count() == 0
    CrossSourceMart(warehouse).refresh_loaded()
    assert_tables_equal(stored.read(), rebuilt(warehouse))
    assert not stored.table.write_broke_off()


def test_catch_up_includes_table_seeded_after_initial_build(warehouse, stored):
    warehouse.landing(NOISE).create(landed(NOISE, complaint("a", 5)))
    stored.catch_up()
    assert collect_by_day(stored.read(), "noise_count")[5] == (1,)


def test_repair_handles_coverage_end_date_moving_backward(warehouse, stored):
    feeds = {
        COMPLAINTS: make_feed_batch(
            21, complaint("a", 2), complaint("b", None), complaint("c", 2)
        )
    }
    repair_report = stored.apply_and_repair(feeds)
    assert collect_by_day(repair_report, "moved_out") == {2: (0,), 5: (1,), 9: (1,)}
    assert collect_by_day(stored.read(), "complaint_count") == {
        1: (0,),
        2: (2,),
        4: (None,),
    }
    assert_tables_equal(stored.read(), rebuilt(warehouse))


def test_stalled_source_does_not_block_other_sources_or_mart(warehouse):
    feeds = {
        COMPLAINTS.feed: make_feed_batch(1, complaint("a")),
        CRASHES.feed: make_feed_batch(1),
    }
    report = load_cross_source_daily(warehouse, feeds, may_day(1), may_day(2))
    counts = collect_by_day(
        CrossSourceMart(warehouse).read(), "complaint_count", "crash_count"
    )
    assert counts == {1: (1, None)}
    report.require_loads()
    assert all(row.passed for row in report.checks.collect())
    assert ("cross_source_daily",) in collect_sorted_rows(
        warehouse.signals.read(), "asset"
    )


@pytest.mark.parametrize(
    "source, counts", [(COMPLAINTS, (None, 1)), (CRASHES, (1, None))]
)
def test_failed_feed_is_reported_and_suppresses_ready_signal(warehouse, source, counts):
    crashes_df = make_feed_batch(1, crash("a", 1), crash("b", 2))
    feeds = {
        COMPLAINTS.feed: make_feed_batch(1, complaint("a")),
        CRASHES.feed: crashes_df,
    }
    failing_payload = F.raise_error("unreadable").cast("string")
    feeds[source.feed] = feeds[source.feed].withColumn("payload", failing_payload)
    report = load_cross_source_daily(warehouse, feeds, may_day(1), may_day(2))
    mart = CrossSourceMart(warehouse).read()
    assert collect_by_day(mart, "complaint_count", "crash_count") == {1: counts}
    with pytest.raises(LoadFailed, match=f"{source.name} .failed."):
        report.require_loads()
    assert warehouse.signals.counts()["cross_source_daily"] == 0


def test_idempotency_check_detects_non_idempotent_refresh(warehouse, monkeypatch):
    def non_idempotent_refresh(mart):
        mart.table.overwrite(
            mart.read().withColumn("closed_count", F.col("closed_count") + 1)
        )

    feeds = {COMPLAINTS.feed: make_feed_batch(1, complaint("a"))}
    apply_feed(warehouse, COMPLAINTS, feeds[COMPLAINTS.feed])
    DailyMart(warehouse).build()
    monkeypatch.setattr(DailyMart, "refresh_recent", non_idempotent_refresh)
    changed_df = check_idempotency(warehouse, feeds).where(
        "lost_or_changed + added_or_changed > 0"
    )
    assert collect_sorted_rows(changed_df) == [("complaints_daily", 1, 1, 1, 1)]
