"""Test plans on small inputs against hand-computed results. All records are synthetic."""

from datetime import datetime

import pytest

from martflow.plans import all_plans
from tests.awkward_tables import write_tables
from tests.builders import as_json, complaint, crash, may, may_day
from tests.compare import collect_sorted_rows

JUNE = datetime(2026, 6, 1)
# Deliberately malformed: a JSON object followed by text that mimics the end of a parser's wrapper.
JSON_INJECTION_PAYLOAD = (
    '{"trip_id":"x","tpep_pickup_datetime":"2026-05-02"},null],"closed":true} junk'
)
HIGH_PRECISION_PAYLOAD = (
    '{"unique_key":1.50,"latitude":40.123456789012345678901,"far":1e400}'
)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, *columns, options=None, **tables):
        data_dir = str(write_tables(tmp_path, tables))
        return collect_sorted_rows(
            all_plans()[name](spark, data_dir, **(options or {})), *columns
        )

    return run_plan


def feed(*payloads):
    return [
        (delivery_id, JUNE, as_json(payload))
        for delivery_id, payload in enumerate(payloads)
    ]


def trip(key, pickup="2026-05-02"):
    return f'{{"trip_id": {key}, "tpep_pickup_datetime": "{pickup}"}}'


def landed(*payloads):
    return [
        (str(n), may(1), as_json(payload), may(n + 1))
        for n, payload in enumerate(payloads)
    ]


def landed_complaint(key, created, closed=None, kind="Noise", borough="QUEENS"):
    return key, created, closed, kind, None, borough, None, None, None, None, "{}", JUNE


TRIPS = feed(
    trip("1.50"), trip("1.5"), trip("1e2"), trip('"1e2"'), JSON_INJECTION_PAYLOAD
)


def test_unquoted_key_preserves_original_text(run):
    assert run("trip_ingest", "trip_id", trip_feed=TRIPS) == [
        ("1.5",),
        ("1.50",),
        ("1e2",),
    ]
    assert run("check_unique_keys", "record_key", "row_count", trip_feed=TRIPS) == [
        ("1e2", 2)
    ]


def test_json_injection_payload_is_flagged_as_malformed(run):
    assert run("load_audit", "rows_malformed", "rows_keyed", trip_feed=TRIPS) == [
        (1, 4)
    ]
    assert (4, "malformed") in run(
        "validate_feeds", "delivery_id", "reason", trip_feed=TRIPS
    )


@pytest.mark.parametrize(
    "name, column", [("paged_extract", "payload"), ("page_files_ingest", "raw")]
)
def test_page_elements_preserve_numeric_precision(run, name, column):
    page = (1, 1, may(1), may(2), 0, 5, 200, JUNE, f"[{HIGH_PRECISION_PAYLOAD}]")
    assert run(name, "unique_key", column, api_pages=[page]) == [
        ("1.50", HIGH_PRECISION_PAYLOAD)
    ]


def test_unquoted_numbers_are_cast_and_audited_from_original_text(run):
    trips = landed(
        '{"passenger_count": 2.49999999999999999999}', '{"passenger_count": 3e10}', "{}"
    )
    counts = run("stage_trips", "trip_id", "passenger_count", landed_trips=trips)
    assert counts == [("0", 2), ("1", None), ("2", None)]
    cast_losses = run("cast_loss_audit", landed_trips=trips)
    assert ("landed_trips", "passenger_count", 1, 1, 1, "3e10") in cast_losses


def test_payload_field_profile_reports_per_field_stats(run):
    trips = landed({"a": "", "b": {"c": 1}}, {"a": 0.5}, {"a": None}, "broken")
    assert run("payload_field_profile", landed_trips=trips) == [
        ("landed_trips", "a", 3, 1, 0.75, may(1), may(3)),
        ("landed_trips", "b", 1, 1, 0.25, may(1), may(1)),
    ]


def test_noise_copy_drift_classifies_mismatches(run):
    originals = [
        landed_complaint("0", may(1)),
        landed_complaint("1", may(1), closed=may(2)),
        landed_complaint("2", may(1), kind="Litter"),
        landed_complaint("9", may(1)),
    ]
    copies = landed(*["{}"] * 4)
    assert run(
        "noise_copy_drift", landed_complaints=originals, landed_noise=copies
    ) == [
        ("1", "closing_differs", may(2), None),
        ("2", "retyped", None, None),
        ("3", "no_complaint", None, None),
        ("9", "no_copy", None, None),
    ]


def test_arrival_lag(run):
    crashes = feed(
        crash("a", 31), crash("b", 31), crash("c", 30), crash("d", 1), "broken"
    )
    assert run("arrival_lag", crash_feed=[*crashes, crashes[0]]) == [
        ("crash_feed", 1, 2, 0.5),
        ("crash_feed", 2, 1, 0.25),
        ("crash_feed", 31, 1, 0.0),
    ]


def test_monthly_totals_compute_medians_from_individual_complaints(run):
    resolutions = [("QUEENS", 10), ("QUEENS", 20), ("BRONX", 50)]
    rows = [
        landed_complaint(str(m), may(1), may(1, 0, m), borough=b)
        for b, m in resolutions
    ]
    columns = ("group_level", "borough", "complaint_count", "median_resolution_minutes")
    assert run("complaints_monthly_totals", *columns, landed_complaints=rows) == [
        *[(level, None, 3, 20.0) for level in (0, 1)],
        *[
            (level, *row)
            for level in (2, 3)
            for row in [("BRONX", 1, 50.0), ("QUEENS", 2, 15.0)]
        ],
    ]


def test_correlation_uses_only_days_covered_by_both_sources(run):
    complaints = [
        landed_complaint(str(n), may(day)) for n, day in enumerate([1, 2, 2, 3, 3, 3])
    ]
    crashes = landed(crash("a", 1), crash("b", 1), crash("c", 1), crash("d", 2))
    rows = run(
        "complaint_crash_correlation",
        landed_complaints=complaints,
        landed_crashes=crashes,
    )
    assert rows == [("QUEENS", 2, 3, 4, 0.75, -1.0)]


def test_trip_backfill_reports_every_hourly_interval(run):
    pickups = [("1", "00:30"), ("null", "01:30"), ("1", "02:30"), ("2", "03:00")]
    trips = feed(
        *(trip(key, f"2026-05-01T{pickup_time}:00") for key, pickup_time in pickups)
    )
    columns = (
        "interval_start",
        "outcome",
        "keys_inserted",
        "keys_replaced",
        "keys_final",
    )
    intervals = run(
        "trip_backfill", *columns, options={"last": may_day(1)}, trip_feed=trips
    )
    assert [interval[1:] for interval in intervals] == [
        ("loaded", 1, 0, 0),
        ("no_keys", 0, 0, 0),
        ("loaded", 0, 1, 1),
        *[("stale", 0, 0, 0)] * 21,
    ]


def test_version_history_falls_back_to_landed_row_without_deliveries(run):
    landed_rows = [landed_complaint(key, may(1, 10)) for key in ("idle", "moves")]
    deliveries = feed(complaint("moves", 1), complaint("moves", 2))
    columns = ("unique_key", "version_no", "complaint_date", "valid_to")
    tables = {"landed_complaints": landed_rows, "complaint_feed": deliveries}
    assert run("complaint_version_history", *columns, **tables) == [
        ("idle", 1, may_day(1), None),
        ("moves", 1, may_day(1), JUNE),
        ("moves", 2, may_day(2), None),
    ]
